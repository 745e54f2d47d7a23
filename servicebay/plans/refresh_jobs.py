"""The regular refresh: waiting exports join the landed lines, and every customer table is rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_service_records
from ..operators.customers import customer_features
from ..operators.segments import segment_customers
from ..operators.timeseries import demand_series
from ..schema import CLEAN_VISIT_SCHEMA, CUSTOMER_FEATURE_SCHEMA, SEGMENT_SCHEMA
from ..session import materialize, stage_path
from ..sources.exports import table_path
from ..sources.stage import read_stage_table, stage_table_exists, write_stage_table
from .csv_jobs import waiting_lines
from .inputs import segments_table, visit_exports


def take_in_uploads(files: DataFrame, folder: str) -> DataFrame:
    """The lines of all uploads taken in so far, those of ``files`` included, each upload once.

    New uploads form a batch, whose lines are written before the batch is recorded.  A run that stops in between
    leaves no record, and the next one writes the same batch again.
    """
    spark, record = files.sparkSession, f"{folder}/uploads"
    batches = 0
    if stage_table_exists(spark, record):
        taken = spark.read.parquet(record)
        batches = taken.agg(F.max("batch")).first()[0] + 1
        files = files.join(taken, "upload_id", "left_anti")
    if not files.isEmpty():
        files = materialize(files)
        write_stage_table(waiting_lines(files), f"{folder}/lines/{batches}")
        files.select("upload_id", F.lit(batches).alias("batch")).write.mode("append").parquet(record)
        batches += 1
    if not batches:
        return waiting_lines(files)
    return spark.read.parquet(*[f"{folder}/lines/{batch}" for batch in range(batches)])


def tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of ``after`` that are new or have another value tier than ``before``."""
    old = before.select(
        "Customer_ID",
        F.col("ltv_tier").alias("old_tier"),
        F.col("ltv_score").alias("old_score"),
        F.col("total_visits").alias("old_visits"),
    )
    joined = after.join(old, "Customer_ID", "left").filter(~F.col("ltv_tier").eqNullSafe(F.col("old_tier")))
    return joined.select(
        "Customer_ID",
        "old_tier",
        F.col("ltv_tier").alias("new_tier"),
        "old_score",
        F.col("ltv_score").alias("new_score"),
        F.coalesce(F.col("total_visits") - F.col("old_visits"), F.lit(0)).cast("long").alias("new_visits"),
    )


def refresh_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Takes the waiting exports in, rebuilds the tables from all lines and reports changed value tiers."""
    before = segments_table(spark, data_dir)
    waiting = take_in_uploads(spark.read.parquet(table_path(data_dir, "csv_exports")), stage_path(spark, data_dir, "refresh"))
    landed = visit_exports(spark, data_dir)
    lines = materialize(landed.unionByName(waiting.select(*landed.columns)))

    def stage(name: str, table: DataFrame, schema) -> DataFrame:
        path = stage_path(spark, data_dir, f"refresh/{name}")
        write_stage_table(table, path)
        return read_stage_table(spark, path, schema)

    visits = stage("cleaned_visits", clean_service_records(lines), CLEAN_VISIT_SCHEMA)
    write_stage_table(demand_series(visits), stage_path(spark, data_dir, "refresh/demand_series"))
    features = stage("customer_features", customer_features(visits), CUSTOMER_FEATURE_SCHEMA)
    after = stage("customer_segments", segment_customers(features), SEGMENT_SCHEMA)
    return tier_changes(before, after)
