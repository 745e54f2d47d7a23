"""Shared plan fragments: from a data folder to cleaned visits, features and segments.

Each job reads the landed tables of one folder (``visit_records``,
``export_files``, ``workshops``) and derives everything else with Spark.  Where a
result is scanned several times (ranks, quantiles, model fits) it is materialized
once with a reliable checkpoint or written as a stage table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_service_records, clean_visits, collect_medians, impute_with, numeric_medians
from ..operators.customers import churn_label, customer_features, date_bounds, tenure_recency, visit_dates
from ..operators.segments import segment_customers
from ..operators.timeseries import demand_series
from ..schema import KEY_COLUMNS, NUMERIC_COLUMNS
from ..session import materialize
from ..sources.exports import (
    read_export_files,
    read_visit_exports,
    read_visit_lines,
    read_workshops,
    table_path,
)


def visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines exactly as stored."""
    return read_visit_lines(spark, table_path(data_dir, "visit_records"))


def visit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with missing-value tokens as null."""
    return read_visit_exports(spark, table_path(data_dir, "visit_records"))


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export_files(spark, table_path(data_dir, "export_files"))


def workshops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_workshops(spark, table_path(data_dir, "workshops"))


def cleaned_visits(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Cleaned visit records, optionally only ``columns`` of them.

    Naming the needed columns keeps the rest (free-text notes above all) out of the
    scan and the parse; the two keys are always kept, since they decide which rows
    survive.  Only numeric columns have gaps to fill: when some are asked for, the
    parsed lines are stored once, and the median pass and the output both read that
    copy.  Without numeric columns there is neither a pass nor a copy.  All columns
    together are not stored first: the medians come from a scan of the keys and the
    numeric columns, and the rest is parsed only as the result is written.
    """
    lines = visit_exports(spark, data_dir)
    if columns is not None:
        wanted = set(columns) | set(KEY_COLUMNS)
        lines = lines.select(*[c for c in lines.columns if c in wanted])
    kept = clean_visits(lines)
    if columns is None:
        narrow = clean_visits(lines.select(*KEY_COLUMNS, *NUMERIC_COLUMNS))
        return impute_with(kept, collect_medians(numeric_medians(narrow)))
    if not set(kept.columns) & set(NUMERIC_COLUMNS):
        return kept
    kept = materialize(kept)
    return impute_with(kept, collect_medians(numeric_medians(kept)))


# Columns each family of jobs reads from the cleaned visits.
PROFILE_COLUMNS = [
    "Customer_ID",
    "Date",
    "Service_Cost",
    "Rating",
    "Wait_Time_Mins",
    "Parts_Cost",
    "Labour_Cost",
    "Return_Visit",
    "Has_Insurance_Cover",
    "Promo_Code_Used",
]
DEMAND_COLUMNS = ["Date", "Service_Type"]
RECENCY_COLUMNS = ["Customer_ID", "Date"]


def churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure, recency and churn label per customer, from the two key columns alone."""
    visits = cleaned_visits(spark, data_dir, RECENCY_COLUMNS)
    bounds = date_bounds(visits)
    return churn_label(tenure_recency(visit_dates(visits), bounds), bounds)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialized customer features."""
    return materialize(customer_features(cleaned_visits(spark, data_dir, PROFILE_COLUMNS)))


def features_of_lines(lines: DataFrame) -> DataFrame:
    """Materialized customer features of some landed lines, with medians and churn threshold of their own."""
    return materialize(customer_features(clean_service_records(materialize(lines.select(*PROFILE_COLUMNS)))))


def segments_of(visits: DataFrame) -> DataFrame:
    """Materialized customer segments (features, LTV score and tier) of cleaned visits."""
    return materialize(segment_customers(materialize(customer_features(visits))))


def segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments_of(cleaned_visits(spark, data_dir, PROFILE_COLUMNS))


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialized demand series."""
    return materialize(demand_series(cleaned_visits(spark, data_dir, DEMAND_COLUMNS)))
