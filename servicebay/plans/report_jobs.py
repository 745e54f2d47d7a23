"""Jobs for the dashboard reports and the approximate large-scale variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..operators.calibration import calibrate_scores
from ..operators.cleaning import clean_visits
from ..schema import NUMERIC_COLUMNS
from ..sources.exports import table_path
from .inputs import PROFILE_COLUMNS, churn_table, cleaned_visits, segments_of, segments_table, visit_exports


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview_kpis(cleaned_visits(spark, data_dir, ["Customer_ID", "Service_Cost", "Rating"]))


def monthly_visit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_volume(cleaned_visits(spark, data_dir, ["Date"]))


def top_service_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_service_types(cleaned_visits(spark, data_dir, ["Service_Type"]), 10)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(cleaned_visits(spark, data_dir, ["Rating"]))


def service_type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_type_list(cleaned_visits(spark, data_dir, ["Service_Type"]))


def service_type_history(spark: SparkSession, data_dir: str, service_type: str = "oil change") -> DataFrame:
    return reports.service_history(cleaned_visits(spark, data_dir, ["Date", "Service_Type"]), service_type)


def kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    visits = cleaned_visits(spark, data_dir, PROFILE_COLUMNS)
    return reports.kpi_snapshot(visits, segments_of(visits))


def approx_distinct_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_monthly_customers(cleaned_visits(spark, data_dir, ["Date", "Customer_ID"]))


def churn_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement of the stored churn scores between the last two runs, per value tier."""
    scores = spark.read.parquet(table_path(data_dir, "churn_scores"))
    return reports.score_drift(scores, segments_table(spark, data_dir))


def calibrate_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of the customers with a stored score left, run by run."""
    scores = spark.read.parquet(table_path(data_dir, "churn_scores"))
    return calibrate_scores(scores, churn_table(spark, data_dir))


def approx_cost_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians of the six numeric columns over kept lines, in one pass.

    ``percentile_approx`` keeps a bounded quantile sketch per partition; its rank
    error is about 1 / ``accuracy``.  Null counts are exact.
    """
    kept = clean_visits(visit_exports(spark, data_dir))
    row = kept.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}") for c in NUMERIC_COLUMNS],
        *[F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in NUMERIC_COLUMNS],
    )
    stacked = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m_{c}").cast("double").alias("median_est"),
                F.col(f"f_{c}").cast("long").alias("filled"),
            )
            for c in NUMERIC_COLUMNS
        ]
    )
    return row.select(F.inline(stacked))
