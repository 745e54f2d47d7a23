"""Readers for the landed workshop exports.

``visit_records`` holds every landed CSV line unparsed; ``export_files`` logs each
upload and ``workshops`` lists the branches.  Reads always use a declared schema,
never inference, and all visit cells are read as text.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.text import null_missing_tokens
from ..schema import VISIT_TEXT_COLUMNS, VISIT_TEXT_SCHEMA

EXPORT_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("workshop_code", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

WORKSHOPS_SCHEMA = T.StructType(
    [
        T.StructField("workshop_code", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("service_bays", T.IntegerType()),
        T.StructField("closed_on", T.DateType()),
    ]
)


def table_path(source_dir: str, name: str) -> str:
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition when a scan has fewer splits than the cluster has cores.

    Cleaning costs CPU per cell, so a small table stored as one file would run in a
    single task.  Large inputs already have many splits and are left as they are:
    no shuffle is added at scale.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def read_visit_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed visit lines exactly as stored, under the declared all-text schema."""
    return spread(spark.read.schema(VISIT_TEXT_SCHEMA).parquet(path))


def null_visit_tokens(lines: DataFrame) -> DataFrame:
    """Turns the standard missing-value tokens of every text cell into null."""
    return lines.select(
        "file_id",
        "line_no",
        "received_at",
        *[null_missing_tokens(c).alias(c) for c in VISIT_TEXT_COLUMNS],
    )


def read_visit_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every landed line, repeats kept, with missing-value tokens as null."""
    return null_visit_tokens(read_visit_lines(spark, path))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_FILES_SCHEMA).parquet(path)


def read_workshops(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WORKSHOPS_SCHEMA).parquet(path)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file_id, line_no); copies of a landed line are identical.

    Lines meet by their identity, which no single customer or file dominates, before
    copies are dropped.  Text columns make Spark sort whole lines for that; dropping
    copies ahead of the shuffle as well would sort every split of the scan in memory,
    for the few copies that lie in the same one.
    """
    return df.repartition("file_id", "line_no").dropDuplicates(["file_id", "line_no"])
