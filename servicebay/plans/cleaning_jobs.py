"""Jobs that read, parse, filter and clean landed visit lines.

Every job takes a Spark session and the folder holding the landed tables, and
returns a DataFrame; jobs that produce a stage table also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parsing import parse_flag, parse_money, parse_plain_number, parse_visit_date
from ..functions.text import normalize_category
from ..operators.cleaning import clean_visits, numeric_medians, rejected_lines
from ..operators.typos import category_corrections, correct_categories, value_counts
from ..schema import CATEGORY_COLUMNS, CLEAN_VISIT_SCHEMA, FLAG_COLUMNS, MEASURE_COLUMNS, MONEY_COLUMNS
from ..session import materialize, stage_path
from ..sources.exports import distinct_lines
from ..sources.stage import read_stage_table, write_stage_table
from .inputs import cleaned_visits, visit_exports, visit_lines


def read_visit_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed lines under the declared text schema, missing tokens as null."""
    return visit_exports(spark, data_dir)


def dedupe_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (file_id, line_no): lines the loader landed twice appear once."""
    return distinct_lines(visit_lines(spark, data_dir))


def parse_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(visit_exports(spark, data_dir))
    return lines.select(
        "file_id",
        "line_no",
        F.col("Date").alias("raw_date"),
        parse_visit_date("Date").alias("visit_date"),
        parse_visit_date("Follow_Up_Date").alias("follow_up_date"),
    )


def parse_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(visit_exports(spark, data_dir))
    return lines.select("file_id", "line_no", *[parse_money(c).alias(c) for c in MONEY_COLUMNS])


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(visit_exports(spark, data_dir))
    return lines.select("file_id", "line_no", *[parse_plain_number(c).alias(c) for c in MEASURE_COLUMNS])


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(visit_exports(spark, data_dir))
    return lines.select("file_id", "line_no", *[normalize_category(c).alias(c) for c in CATEGORY_COLUMNS])


def parse_yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = distinct_lines(visit_exports(spark, data_dir))
    return lines.select("file_id", "line_no", *[parse_flag(c).alias(c) for c in FLAG_COLUMNS])


def drop_keyless_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a customer and a readable visit date; repeats kept."""
    return clean_visits(visit_exports(spark, data_dir)).select(
        "file_id", "line_no", "Customer_ID", F.col("Date").alias("visit_date")
    )


def impute_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and filled-null count of the six numeric columns over kept lines."""
    return numeric_medians(clean_visits(visit_exports(spark, data_dir)))


def quarantine_rejected_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines cleaning drops, with the reason; written to the quarantine table."""
    path = stage_path(spark, data_dir, "quarantine")
    write_stage_table(rejected_lines(visit_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def clean_service_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed, imputed visits; written as the cleaned-visits stage table."""
    path = stage_path(spark, data_dir, "cleaned_visits")
    write_stage_table(cleaned_visits(spark, data_dir), path)
    return read_stage_table(spark, path, CLEAN_VISIT_SCHEMA)


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the cleaned visits as a stage table and reads them back typed.

    Also reads an optional stage that was never written, which must come back
    empty with the declared schema; the empty read is unioned in, so it is part of
    what the job returns and checks.
    """
    path = stage_path(spark, data_dir, "roundtrip_cleaned_visits")
    write_stage_table(cleaned_visits(spark, data_dir), path)
    back = read_stage_table(spark, path, CLEAN_VISIT_SCHEMA)
    absent = read_stage_table(spark, stage_path(spark, data_dir, "never_written_stage"), CLEAN_VISIT_SCHEMA, optional=True)
    return back.unionByName(absent)


def correct_category_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misspelt categories and what they stand for; writes the cleaned visits with the corrections applied."""
    found = materialize(category_corrections(value_counts(normalize_categories(spark, data_dir), CATEGORY_COLUMNS)))
    corrected = correct_categories(cleaned_visits(spark, data_dir), found)
    write_stage_table(corrected.select(*CLEAN_VISIT_SCHEMA.names), stage_path(spark, data_dir, "corrected_visits"))
    return found
