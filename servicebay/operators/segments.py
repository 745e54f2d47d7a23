"""Lifetime-value segmentation: percentile ranks, LTV score, value tiers and reports.

Ranks and quantiles use the exact distributed order helpers of
:mod:`servicebay.operators.ordering`; nothing is ranked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.sums import exact_total
from ..schema import VALUE_TIERS
from ..session import materialize
from .ordering import average_percentile_rank, interpolated_quantiles, prefix_sums

SPEND_WEIGHT = 0.6
VISIT_WEIGHT = 0.4
TIER_QUANTILES = (0.5, 0.8)
#: What the score ranks customers by.
RANKED = ("total_spend", "total_visits")


def percentile_ranks(features: DataFrame, **kw) -> DataFrame:
    """Adds ``spend_rank`` and ``visits_rank``: average-tie percentile ranks."""
    ranked = average_percentile_rank(features, "total_spend", "spend_rank", **kw)
    return average_percentile_rank(ranked, "total_visits", "visits_rank", **kw)


def approx_percentile_ranks(features: DataFrame, points: int = 500) -> DataFrame:
    """Adds ``spend_rank`` and ``visits_rank`` like :func:`percentile_ranks`, without a sort.

    One pass keeps a bounded quantile sketch of each column; a value's rank is the share of
    evenly spaced quantiles below it plus half the share equal to it, right to about
    1 / ``points``.
    """
    steps = [(i + 0.5) / points for i in range(points)]
    columns = {"spend_rank": "total_spend", "visits_rank": "total_visits"}
    # One row with two short arrays is attached to every customer.
    sketch = features.agg(*[F.percentile_approx(c, steps, 20 * points).alias(f"_{c}") for c in columns.values()])

    def rank(value: str) -> Column:
        below = F.size(F.filter(f"_{value}", lambda q: q < F.col(value)))
        equal = F.size(F.filter(f"_{value}", lambda q: q == F.col(value)))
        return F.when(F.col(value).isNotNull(), (below + equal / 2) / points)

    ranked = features.crossJoin(sketch).withColumns({name: rank(value) for name, value in columns.items()})
    return ranked.drop(*[f"_{c}" for c in columns.values()])


def ltv_score(
    ranked: DataFrame, spend_weight: float = SPEND_WEIGHT, visit_weight: float = VISIT_WEIGHT
) -> DataFrame:
    """Adds ``ltv_score`` = spend weight x spend rank + visit weight x visit rank (doubles)."""
    return ranked.withColumn(
        "ltv_score",
        F.lit(float(spend_weight)) * F.col("spend_rank") + F.lit(float(visit_weight)) * F.col("visits_rank"),
    )


def tier_edges(scored: DataFrame, quantiles=TIER_QUANTILES, **kw) -> DataFrame:
    """One row: ``customers`` and the interpolated score quantiles ``e0``, ``e1``, ..."""
    probs = {f"e{i}": float(q) for i, q in enumerate(quantiles)}
    return interpolated_quantiles(scored, "ltv_score", probs, **kw).withColumnRenamed("m", "customers")


def assign_tiers(scored: DataFrame, edges: DataFrame, labels=tuple(VALUE_TIERS)) -> DataFrame:
    """Adds ``ltv_tier``: right-closed bins; a score on an edge takes the lower tier.

    The edges are one row, attached as a scalar subquery (no join).
    """
    n_edges = len(labels) - 1
    edge_row = edges.select(F.struct(*[f"e{i}" for i in range(n_edges)]).alias("e")).scalar()
    tier = F.when(F.col("ltv_score") <= edge_row.getField("e0"), F.lit(labels[0]))
    for i in range(1, n_edges):
        tier = tier.when(F.col("ltv_score") <= edge_row.getField(f"e{i}"), F.lit(labels[i]))
    tier = tier.when(F.col("ltv_score").isNotNull(), F.lit(labels[-1]))
    return scored.withColumn("ltv_tier", tier)


def segment_customers(features: DataFrame, **kw) -> DataFrame:
    """Customer features plus ``ltv_score`` and ``ltv_tier``.

    Pass a materialized feature table: ranks and quantiles scan it several times.
    """
    scored = ltv_score(percentile_ranks(features, **kw)).drop("spend_rank", "visits_rank")
    scored = materialize(scored.select(*features.columns, "ltv_score"))
    return assign_tiers(scored, tier_edges(scored, **kw)).select(*features.columns, "ltv_score", "ltv_tier")


def top_revenue_share(segments: DataFrame, fraction: float = 0.2, **kw) -> DataFrame:
    """Share of all spend held by the top floor(fraction x n) customers by score.

    Order: score descending, then customer key ascending, so ties are broken the
    same way on every run.  Positions come from the distributed prefix helper.
    """
    positioned = prefix_sums(
        segments.select("Customer_ID", "ltv_score", "total_spend"),
        [("ltv_score", False), ("Customer_ID", True)],
        out="_pos",
        **kw,
    )
    k = segments.agg(F.floor(F.count(F.lit(1)) * F.lit(float(fraction))).cast("long")).scalar()
    sums = positioned.agg(
        F.coalesce(exact_total(F.when(F.col("_pos") < k, F.col("total_spend"))), F.lit(0.0)).alias("top_spend"),
        F.coalesce(exact_total("total_spend"), F.lit(0.0)).alias("total_spend"),
    )
    return sums.select(
        k.alias("top_customers"),
        "top_spend",
        "total_spend",
        F.when(F.col("total_spend") != 0, F.col("top_spend") / F.col("total_spend")).alias("share"),
    )


def labelled_counts(
    spark: SparkSession, df: DataFrame, label_col: str, labels, out: str = "customers", extra=None
) -> DataFrame:
    """Rows per label for a fixed label list, labels without rows as 0, in list order.

    ``extra`` maps further output names to aggregate Columns (summed per label, 0 if none).
    """
    extra = extra or {}
    grid = spark.createDataFrame([(lab, i) for i, lab in enumerate(labels)], f"{label_col} string, _ord int")
    counts = df.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(
        F.count(F.lit(1)).alias(out), *[agg.alias(name) for name, agg in extra.items()]
    )
    joined = grid.join(counts, label_col, "left")
    return joined.orderBy("_ord").select(
        label_col,
        F.coalesce(F.col(out), F.lit(0)).cast("long").alias(out),
        *[F.coalesce(F.col(name), F.lit(0)).alias(name) for name in extra],
    )


def ltv_tier_counts(segments: DataFrame) -> DataFrame:
    """Customers per value tier, empty tiers as 0."""
    return labelled_counts(segments.sparkSession, segments, "ltv_tier", VALUE_TIERS)


def _round_half_even(c, places: int):
    scale = 10.0**places
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Per present tier: customers, mean of per-customer mean cost, revenue, mean
    visits (each rounded to 2 places, halves to even) and revenue share in % (1 place;
    null when nobody spent anything).

    The share divides by the sum over the (at most three) tier rows, a window over
    the already-aggregated result.
    """
    per_tier = segments.groupBy("ltv_tier").agg(
        F.count(F.lit(1)).alias("customer_count"),
        _round_half_even(F.avg("avg_service_cost"), 2).alias("avg_spend"),
        _round_half_even(exact_total("total_spend"), 2).alias("total_revenue"),
        _round_half_even(F.avg("total_visits"), 2).alias("avg_visits"),
    )
    all_tiers = Window.partitionBy(F.lit(0))
    share = F.try_divide("total_revenue", F.sum("total_revenue").over(all_tiers)) * F.lit(100.0)
    return per_tier.withColumn("revenue_share_pct", _round_half_even(share, 1)).orderBy("ltv_tier")


def segment_listing(segments: DataFrame) -> DataFrame:
    """Customers with visits, spend, mean cost, tenure and tier; biggest spenders first."""
    return segments.select(
        "Customer_ID", "total_visits", "total_spend", "avg_service_cost", "tenure_days", "ltv_tier"
    ).orderBy(F.col("total_spend").desc(), F.col("Customer_ID").asc())


def approx_tier_edges(features: DataFrame, quantiles=TIER_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Score edges for very many customers without a global sort; each is a score that occurs.

    Sketched ranks give every customer an approximate score, and a sketch of these the approximate edges.
    The customer nearest to an edge stands for it.  Its exact score follows from how many customers
    spend and visit less than it does, and how many as much, counted in one pass.  ``percentile_approx`` keeps a
    bounded sketch per partition; the relative rank error is about 1 / ``accuracy`` for the edge and that
    of :func:`approx_percentile_ranks` for the score.
    """
    scored = ltv_score(approx_percentile_ranks(features))
    names = [f"edge_{int(round(q * 100))}" for q in quantiles]
    edges = scored.agg(
        F.struct(*[F.percentile_approx("ltv_score", float(q), accuracy).alias(n) for n, q in zip(names, quantiles)]).alias("e")
    ).scalar()
    nearest = scored.agg(
        F.struct(
            *[
                F.min_by(F.struct(*RANKED), F.struct(F.abs(F.col("ltv_score") - edges[n]), *RANKED)).alias(n)
                for n in names
            ]
        ).alias("n")
    ).scalar()

    def rank(name: str, column: str) -> Column:
        own = nearest[name][column]
        below, level = F.count_if(F.col(column) < own), F.count_if(F.col(column) == own)
        return (below + (level + 1) / 2) / F.count(column)

    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        *[(F.lit(SPEND_WEIGHT) * rank(n, RANKED[0]) + F.lit(VISIT_WEIGHT) * rank(n, RANKED[1])).alias(n) for n in names],
    )
