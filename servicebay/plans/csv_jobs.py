"""From the branches' raw CSV exports, before any loader has landed them, to the value tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_service_records
from ..operators.customers import customer_features
from ..operators.segments import segment_customers, segment_summary
from ..operators.timeseries import demand_series
from ..schema import CLEAN_VISIT_SCHEMA, CUSTOMER_FEATURE_SCHEMA, SEGMENT_SCHEMA, VISIT_TEXT_COLUMNS
from ..session import materialize, stage_path
from ..sources.csv import parse_csv_files
from ..sources.exports import table_path
from ..sources.stage import read_stage_table, write_stage_table


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every waiting CSV export as text."""
    return parse_csv_files(spark.read.parquet(table_path(data_dir, "csv_exports")))


def waiting_lines(files: DataFrame) -> DataFrame:
    """The records of waiting uploads in the layout of landed lines.

    The upload and the record number take the place of the loader's file and line number.
    """
    return parse_csv_files(files, keep=("upload_id", "received_at")).select(
        F.col("upload_id").alias("file_id"), F.col("record_no").alias("line_no"), "received_at", *VISIT_TEXT_COLUMNS
    )


def run_csv_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans all waiting exports, writes every stage table and returns the tier summary.

    Another run overwrites every table.
    """
    records = waiting_lines(spark.read.parquet(table_path(data_dir, "csv_exports")))

    def stage(name: str, table: DataFrame, schema) -> DataFrame:
        path = stage_path(spark, data_dir, f"csv/{name}")
        write_stage_table(table, path)
        return read_stage_table(spark, path, schema) if schema else spark.read.parquet(path)

    visits = stage("cleaned_visits", clean_service_records(materialize(records)), CLEAN_VISIT_SCHEMA)
    stage("demand_series", demand_series(visits), None)
    features = stage("customer_features", customer_features(visits), CUSTOMER_FEATURE_SCHEMA)
    segments = stage("customer_segments", segment_customers(features), SEGMENT_SCHEMA)
    return stage("tier_summary", segment_summary(segments), None).orderBy("ltv_tier")
