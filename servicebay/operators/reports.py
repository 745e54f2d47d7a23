"""Reporting tables behind the dashboard pages: headline figures, volumes, lists.

Each report is a function from DataFrames to a small DataFrame; the caller
displays it.  All are single aggregations (partial aggregation before the
shuffle) or bounded top-k selections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sums import exact_total
from ..schema import RISK_TIERS, VALUE_TIERS
from ..session import materialize
from .metrics import risk_tier
from .ordering import prefix_sums
from .segments import labelled_counts


def overview_kpis(visits: DataFrame) -> DataFrame:
    """Visits, exact distinct customers, mean service cost and mean rating."""
    return visits.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("Customer_ID").alias("customers"),
        F.avg("Service_Cost").alias("avg_service_cost"),
        F.avg("Rating").alias("avg_rating"),
    )


def monthly_volume(visits: DataFrame) -> DataFrame:
    """Visits per calendar month (first day of the month); empty months are absent."""
    return (
        visits.groupBy(F.trunc(F.to_date("Date"), "MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("month")
    )


def top_service_types(visits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null types (ties by type), ranked 1..k."""
    counts = visits.where(F.col("Service_Type").isNotNull()).groupBy("Service_Type").agg(
        F.count(F.lit(1)).alias("visits")
    )
    top = counts.orderBy(F.col("visits").desc(), F.col("Service_Type").asc()).limit(k)
    # At most k rows remain: ranking them needs no distribution.
    w = Window.orderBy(F.col("visits").desc(), F.col("Service_Type").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Service_Type", "visits")


def rating_distribution(visits: DataFrame) -> DataFrame:
    """Visits per non-null rating value, imputed values included."""
    return (
        visits.where(F.col("Rating").isNotNull())
        .groupBy("Rating")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("Rating")
    )


def service_type_list(visits: DataFrame, **kw) -> DataFrame:
    """Distinct non-null types with their 1-based position in binary order."""
    types = visits.where(F.col("Service_Type").isNotNull()).select("Service_Type").distinct()
    return prefix_sums(types, ["Service_Type"], out="_before", **kw).select(
        "Service_Type", (F.col("_before") + 1).cast("int").alias("position")
    )


def service_history(visits: DataFrame, service_type: str = "oil change") -> DataFrame:
    """Visits per exact ``Date`` value of one type; no filling, no truncation."""
    return (
        visits.where(F.col("Service_Type") == F.lit(service_type))
        .groupBy("Date")
        .agg(F.count(F.lit(1)).alias("visits"))
        .orderBy("Date")
    )


def insight_summary(visits: DataFrame, segments: DataFrame, top_risk: DataFrame) -> DataFrame:
    """One row of facts for the written insight.

    Revenue and rating come from visits, the most common type from
    :func:`top_service_types`, the high-value share from the segments and the
    spend at risk from the top churn-risk list.  Each part is a scalar subquery.
    """
    revenue = visits.agg(exact_total("Service_Cost")).scalar()
    rating = visits.agg(F.avg("Rating")).scalar()
    top_type = top_service_types(visits, 1).select("Service_Type").scalar()
    high = segments.agg(
        F.struct(
            F.count_if(F.col("ltv_tier") == "High value").alias("n"),
            exact_total(F.when(F.col("ltv_tier") == "High value", F.col("total_spend"))).alias("spend"),
            exact_total("total_spend").alias("total"),
        )
    ).scalar()
    risk_spend = top_risk.agg(
        F.coalesce(exact_total("total_spend"), F.lit(0.0))
    ).scalar()
    return visits.sparkSession.range(1).select(
        revenue.alias("total_revenue"),
        top_type.alias("top_service_type"),
        rating.alias("avg_rating"),
        (rating >= F.lit(4.0)).alias("rating_good"),
        high["n"].cast("long").alias("high_value_customers"),
        F.when(high["total"] != 0, F.coalesce(high["spend"], F.lit(0.0)) / high["total"] * F.lit(100.0)).alias(
            "high_value_revenue_pct"
        ),
        risk_spend.alias("top_risk_spend"),
    )


def kpi_snapshot(visits: DataFrame, segments: DataFrame) -> DataFrame:
    """High-value customers, mean spend per customer, return rate over visits."""
    seg = segments.agg(
        F.struct(
            F.count_if(F.col("ltv_tier") == "High value").cast("long").alias("n"),
            F.avg("total_spend").alias("spend"),
        )
    ).scalar()
    rate = visits.agg(F.avg("Return_Visit") if "Return_Visit" in visits.columns else F.lit(None).cast("double")).scalar()
    return visits.sparkSession.range(1).select(
        seg["n"].alias("high_value_customers"),
        seg["spend"].alias("avg_spend_per_customer"),
        rate.cast("double").alias("return_visit_rate"),
    )


def churn_risk_tiers(scored: DataFrame, probability: str = "churn_probability") -> DataFrame:
    """Adds ``risk_tier`` from the churn probability bands."""
    return scored.withColumn("risk_tier", risk_tier(probability))


def risk_tier_counts(tiered: DataFrame) -> DataFrame:
    """Customers per risk tier, empty tiers as 0, unbanded customers left out."""
    return labelled_counts(tiered.sparkSession, tiered, "risk_tier", RISK_TIERS)


def top_churn_risk(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest customers (probability descending, key ascending)."""
    return (
        scored.orderBy(F.col("churn_probability").desc(), F.col("Customer_ID").asc())
        .limit(k)
        .select("Customer_ID", "total_spend", "total_visits", "avg_rating", "churn_probability")
    )


def _round3(c):
    return F.rint(c * F.lit(1000.0)) / F.lit(1000.0)


def top_churn_risk_dashboard(scored: DataFrame, k: int = 15) -> DataFrame:
    """The longer dashboard list with recency; values rounded to 3 places, halves to even."""
    return (
        scored.orderBy(F.col("churn_probability").desc(), F.col("Customer_ID").asc())
        .limit(k)
        .select(
            "Customer_ID",
            _round3(F.col("total_spend")).alias("total_spend"),
            "total_visits",
            _round3(F.col("avg_rating")).alias("avg_rating"),
            "days_since_last_visit",
            _round3(F.col("churn_probability")).alias("churn_probability"),
        )
    )


def risk_by_value_tier(segments_scored: DataFrame) -> DataFrame:
    """Customers and spend per (value tier, risk tier), all nine cells, zeros kept."""
    spark = segments_scored.sparkSession
    grid = spark.createDataFrame(
        [(v, r, i * 3 + j) for i, v in enumerate(VALUE_TIERS) for j, r in enumerate(RISK_TIERS)],
        "ltv_tier string, risk_tier string, _ord int",
    )
    cells = (
        segments_scored.where(F.col("risk_tier").isNotNull())
        .groupBy("ltv_tier", "risk_tier")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            exact_total("total_spend").alias("spend"),
        )
    )
    return (
        grid.join(cells, ["ltv_tier", "risk_tier"], "left")
        .orderBy("_ord")
        .select(
            "ltv_tier",
            "risk_tier",
            F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
            F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"),
        )
    )


def customer_360(segments: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide row per customer: features, value tier, churn probability and risk tier."""
    joined = segments.join(scores.select("Customer_ID", "churn_probability"), "Customer_ID", "left")
    return joined.select(
        "Customer_ID",
        "total_visits",
        "total_spend",
        "days_since_last_visit",
        "churned",
        "ltv_score",
        "ltv_tier",
        "churn_probability",
        risk_tier("churn_probability").alias("risk_tier"),
    )


def _last_two_runs(scores: DataFrame) -> DataFrame:
    """One ``churn_probability`` per customer and run of the last two scoring days.

    Of several scores of a run the one stored last counts; failed scores (null) never do.
    """
    later = scores.agg(F.max("scored_on")).scalar()
    earlier = scores.where(F.col("scored_on") < later).agg(F.max("scored_on")).scalar()
    run = F.when(F.col("scored_on") == later, "later").when(F.col("scored_on") == earlier, "earlier")
    return (
        scores.where(F.col("churn_probability").isNotNull())
        .withColumn("run", run)
        .where(F.col("run").isNotNull())
        .groupBy("Customer_ID", "run")
        .agg(F.max_by("churn_probability", "score_id").alias("churn_probability"))
    )


def score_drift(scores: DataFrame, segments: DataFrame, **kw) -> DataFrame:
    """How the churn probabilities of each value tier moved between the last two scoring runs.

    One row per value tier and risk tier with both runs' customers and their shares of the
    value tier.  ``max_gap`` is the largest distance between the two runs' cumulative
    distributions in the value tier.
    """
    tiered = _last_two_runs(scores).join(segments.select("Customer_ID", "ltv_tier"), "Customer_ID")
    runs = ("earlier", "later")
    # One row per value tier and distinct probability serves both the bands and the distributions.
    counts = materialize(
        tiered.groupBy("ltv_tier", "churn_probability").agg(*[F.count_if(F.col("run") == r).alias(r) for r in runs])
    )
    ranked = counts
    for r in runs:
        ranked = prefix_sums(ranked, ["ltv_tier", "churn_probability"], weight=r, out=f"{r}_before", **kw)
    sizes = ranked.groupBy("ltv_tier").agg(
        *[F.sum(r).alias(f"{r}_all") for r in runs], *[F.min(f"{r}_before").alias(f"{r}_start") for r in runs]
    )
    upto = [F.try_divide(F.col(f"{r}_before") - F.col(f"{r}_start") + F.col(r), F.col(f"{r}_all")) for r in runs]
    gaps = ranked.join(sizes, "ltv_tier").groupBy("ltv_tier").agg(F.max(F.abs(upto[0] - upto[1])).alias("max_gap"))
    bands = counts.groupBy("ltv_tier", risk_tier("churn_probability").alias("risk_tier")).agg(
        *[F.sum(r).alias(f"{r}_customers") for r in runs]
    )
    grid = scores.sparkSession.createDataFrame(
        [(v, r) for v in VALUE_TIERS for r in RISK_TIERS], "ltv_tier string, risk_tier string"
    )
    customers = {r: F.coalesce(F.col(f"{r}_customers"), F.lit(0)).cast("long") for r in runs}
    return (
        grid.join(bands, ["ltv_tier", "risk_tier"], "left")
        .join(sizes, "ltv_tier", "left")
        .join(gaps, "ltv_tier", "left")
        .select(
            "ltv_tier",
            "risk_tier",
            *[customers[r].alias(f"{r}_customers") for r in runs],
            *[F.try_divide(customers[r], F.col(f"{r}_all")).alias(f"{r}_share") for r in runs],
            "max_gap",
        )
    )


def approx_monthly_customers(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact visits and HyperLogLog++ distinct customers per month (rsd ~1%)."""
    return (
        visits.groupBy(F.trunc(F.to_date("Date"), "MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.approx_count_distinct("Customer_ID", rsd).cast("long").alias("customers_est"),
        )
        .orderBy("month")
    )
