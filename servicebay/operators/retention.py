"""How long customers stay, when many of them have not left yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .customers import whole_days


def retention_curves(features: DataFrame, churn_fraction: float = 0.25) -> DataFrame:
    """Product-limit survival curves of customers, by the year of their first visit.

    A customer labelled as churned left after ``tenure_days``.  The others may still leave, so each counts only for
    as long as it is known to have stayed: from its first visit to ``churn_fraction`` of the data's span before the
    last one, since a later absence does not yet make a churned customer.  Who came too late for that is left out.

    One row per year and distinct number of days.  Customers are counted per day first, so the running totals go
    over at most one row per day of the span and year.
    """
    bounds = features.agg(F.struct(F.min("first_visit_date").alias("first"), F.max("last_visit_date").alias("last"))).scalar()
    span = whole_days(bounds["first"], bounds["last"])
    known = F.floor(whole_days(F.col("first_visit_date"), bounds["last"]) - F.lit(float(churn_fraction)) * span)
    left = F.col("churned") == 1
    counts = (
        features.select(
            F.year("first_visit_date").alias("cohort_year"),
            F.when(left, F.col("tenure_days")).otherwise(known).cast("long").alias("days"),
            left.cast("long").alias("left"),
        )
        .filter("days >= 0")
        .groupBy("cohort_year", "days")
        .agg(F.count("*").alias("customers"), F.sum("left").alias("left_customers"))
    )
    later = Window.partitionBy("cohort_year").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("cohort_year").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stayed = 1 - F.col("left_customers") / F.col("at_risk")
    return counts.withColumn("at_risk", F.sum("customers").over(later)).select(
        "cohort_year", "days", "at_risk", "left_customers", F.product(stayed).over(earlier).alias("retained")
    )
