"""Per-customer features: profile aggregates, tenure, recency and the churn label.

One ``groupBy(Customer_ID)`` computes every aggregate with partial (map-side)
aggregation, so a fleet account holding a large share of all visits costs no more
than any other key.  Dataset-wide bounds (first and last visit) are a scalar
subquery, which keeps the plan a single lazy job without any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sums import exact_total

CUSTOMER_KEY = "Customer_ID"


def whole_days(start, end):
    """Whole days elapsed from ``start`` to ``end`` (rounded down: 23:00 to 01:00 is 0).

    The difference of two local times is an interval, so the session's time zone and its clock
    changes play no part.
    """
    return F.extract(F.lit("DAY"), end - start).cast("long")


def customer_profile(visits: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Twelve aggregates per customer over cleaned visits; repeated rows count.

    The total does not depend on the order in which partitions are added (it feeds a
    rank); an all-null sum is 0.
    """
    return visits.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_visits"),
        F.avg("Service_Cost").alias("avg_service_cost"),
        F.coalesce(exact_total("Service_Cost"), F.lit(0.0)).alias("total_spend"),
        F.avg("Rating").alias("avg_rating"),
        F.avg("Wait_Time_Mins").alias("avg_wait_time"),
        F.avg("Parts_Cost").alias("avg_parts_cost"),
        F.avg("Labour_Cost").alias("avg_labour_cost"),
        F.max("Date").alias("last_visit_date"),
        F.min("Date").alias("first_visit_date"),
        F.avg("Return_Visit").alias("return_visit_rate"),
        F.max("Has_Insurance_Cover").cast("int").alias("has_insurance"),
        F.max("Promo_Code_Used").cast("int").alias("used_promo"),
    )


def visit_dates(visits: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """First and last visit per customer: all that tenure, recency and churn labels need."""
    return visits.groupBy(key).agg(F.max("Date").alias("last_visit_date"), F.min("Date").alias("first_visit_date"))


def date_bounds(visits: DataFrame, date: str = "Date") -> Column:
    """The dataset's first and last visit as a struct scalar subquery (``first``, ``last``).

    Catalyst runs it once and hands the one-row result to every task, so attaching
    it to each customer needs no join.
    """
    return visits.agg(F.struct(F.min(date).alias("first"), F.max(date).alias("last")).alias("b")).scalar()


def tenure_recency(profile: DataFrame, bounds: Column) -> DataFrame:
    """Adds ``tenure_days`` and ``days_since_last_visit`` (against the dataset's last visit)."""
    return profile.withColumn(
        "tenure_days", whole_days(F.col("first_visit_date"), F.col("last_visit_date"))
    ).withColumn("days_since_last_visit", whole_days(F.col("last_visit_date"), bounds.getField("last")))


def churn_label(df: DataFrame, bounds: Column, fraction: float = 0.25) -> DataFrame:
    """``churned`` = 1 when recency is strictly above ``fraction`` of the span in whole days."""
    span_days = whole_days(bounds.getField("first"), bounds.getField("last"))
    threshold = span_days * F.lit(float(fraction))
    return df.withColumn("churned", (F.col("days_since_last_visit") > threshold).cast("int"))


FEATURE_COLUMNS = [
    "Customer_ID",
    "total_visits",
    "avg_service_cost",
    "total_spend",
    "avg_rating",
    "avg_wait_time",
    "avg_parts_cost",
    "avg_labour_cost",
    "last_visit_date",
    "first_visit_date",
    "return_visit_rate",
    "has_insurance",
    "used_promo",
    "tenure_days",
    "days_since_last_visit",
    "churned",
]


def customer_features(visits: DataFrame, churn_fraction: float = 0.25) -> DataFrame:
    """The 16-column, one-row-per-customer feature table."""
    bounds = date_bounds(visits)
    labelled = churn_label(tenure_recency(customer_profile(visits), bounds), bounds, churn_fraction)
    return labelled.select(*FEATURE_COLUMNS)


def churn_rate(features: DataFrame) -> DataFrame:
    """Customers, churned customers and their share (null with no customers)."""
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("churned"), F.lit(0)).cast("long").alias("churned_customers"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned_customers").cast("double"), F.col("customers")))
