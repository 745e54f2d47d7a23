"""Jobs for customer features, churn labels and lifetime-value segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_visits
from ..operators.customers import (
    churn_label,
    churn_rate as churn_rate_of,
    customer_features,
    customer_profile as profile_of,
    date_bounds,
    tenure_recency as tenure_recency_of,
    visit_dates,
)
from ..operators.exports import current_versions, with_precedence
from ..operators.retention import retention_curves as retention_curves_of
from ..operators.returns import link_return_visits as link_return_visits_of
from ..operators.segments import (
    approx_tier_edges,
    assign_tiers,
    ltv_score,
    ltv_tier_counts as tier_counts_of,
    percentile_ranks as percentile_ranks_of,
    segment_listing as segment_listing_of,
    segment_summary as segment_summary_of,
    tier_edges,
    top_revenue_share as top_revenue_share_of,
)
from ..operators.splits import stratified_split
from ..schema import CHURN_FEATURES, CUSTOMER_FEATURE_SCHEMA, KEY_COLUMNS, SEGMENT_SCHEMA
from ..session import materialize, stage_path
from ..sources.stage import read_stage_table, write_stage_table
from .inputs import (
    PROFILE_COLUMNS,
    RECENCY_COLUMNS,
    churn_table,
    cleaned_visits,
    export_files,
    features_table,
    segments_table,
    visit_exports,
)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_of(cleaned_visits(spark, data_dir, PROFILE_COLUMNS))


def tenure_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_table(spark, data_dir).select("Customer_ID", "tenure_days", "days_since_last_visit")


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_table(spark, data_dir).select("Customer_ID", "days_since_last_visit", "churned")


def build_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feature table, written as a stage table and read back typed."""
    path = stage_path(spark, data_dir, "customer_features")
    write_stage_table(customer_features(cleaned_visits(spark, data_dir, PROFILE_COLUMNS)), path)
    return read_stage_table(spark, path, CUSTOMER_FEATURE_SCHEMA)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_of(churn_table(spark, data_dir))


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered eleven-double feature list (nulls as 0) and label per customer."""
    feats = customer_features(cleaned_visits(spark, data_dir, PROFILE_COLUMNS))
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CHURN_FEATURES])
    return feats.select("Customer_ID", vector.alias("features"), F.col("churned").alias("label"))


def churn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(materialize(churn_table(spark, data_dir).select("Customer_ID", "churned")), "churned")


def percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentile_ranks_of(features_table(spark, data_dir)).select("Customer_ID", "spend_rank", "visits_rank")


def ltv_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ltv_score(percentile_ranks_of(features_table(spark, data_dir))).select("Customer_ID", "ltv_score")


def ltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = materialize(ltv_score(percentile_ranks_of(features_table(spark, data_dir))).select("Customer_ID", "ltv_score"))
    return assign_tiers(scored, tier_edges(scored))


def approx_ltv_tier_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tier edges from sketches alone: neither ranks nor edges need a sort."""
    return approx_tier_edges(features_table(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments table (features, LTV score, tier), written as a stage table."""
    path = stage_path(spark, data_dir, "customer_segments")
    write_stage_table(segments_table(spark, data_dir), path)
    return read_stage_table(spark, path, SEGMENT_SCHEMA)


def top_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_revenue_share_of(segments_table(spark, data_dir))


def ltv_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_counts_of(segments_table(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tier summary, written as the tier-summary table."""
    path = stage_path(spark, data_dir, "tier_summary")
    write_stage_table(segment_summary_of(segments_table(spark, data_dir)), path)
    return spark.read.parquet(path).orderBy("ltv_tier")


def segment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_listing_of(segments_table(spark, data_dir))


def retention_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers of each first year stay."""
    visits = materialize(cleaned_visits(spark, data_dir, RECENCY_COLUMNS))
    bounds = date_bounds(visits)
    return retention_curves_of(materialize(churn_label(tenure_recency_of(visit_dates(visits), bounds), bounds)))


def link_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each return visit with the visit it follows, over the current version of every job card."""
    columns = ["Job_Card_No", *KEY_COLUMNS, "Vehicle_Type", "Return_Visit"]
    lines = visit_exports(spark, data_dir).select("file_id", "line_no", *columns)
    current = current_versions(with_precedence(lines, export_files(spark, data_dir)))
    return link_return_visits_of(materialize(clean_visits(current.select(*columns))))
