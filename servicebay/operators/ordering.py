"""Exact global order without a single-partition window.

Ranks, exact quantiles, top-fraction sums and seeded splits all need to know how
many rows come before a row in some global order.  A window without
``partitionBy`` would move every row to one task, so instead:

1. partition the rows by ranges of the key and store them with the number of their
   range (so reruns and lost tasks see the same ranges);
2. total the weights per range (one small aggregate, one row with a number per range);
3. run the running sum inside each range only, and add the range's offset.

The plan is the same for any number of ranges.

Ranges hold about ``rows_per_bucket`` rows each whatever the key distribution,
because the order is total: a value shared by many rows is split by the remaining
order columns.  Callers that rank values with ties first collapse them with a
``groupBy(value).count()``, whose partial aggregation keeps hot values cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

OrderSpec = Sequence["str | tuple[str, bool]"]

DEFAULT_ROWS_PER_BUCKET = 2_000_000
#: A value held by more rows than this is joined to its rank apart from the others.
HOT_VALUE_ROWS = 1_000_000


def _normalize(order: OrderSpec) -> list[tuple[str, bool]]:
    return [(o, True) if isinstance(o, str) else (o[0], bool(o[1])) for o in order]


def _sort_exprs(order: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]


def prefix_sums(
    df: DataFrame,
    order: OrderSpec,
    weight: str | None = None,
    out: str = "before",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds ``out``: the sum of ``weight`` (1 per row if None) over all rows strictly
    before each row in ``order``.

    ``order`` lists columns, each a name (ascending) or ``(name, ascending)``.  It
    must be total over non-null keys: no two rows may agree on every order column.
    The result does not depend on partitioning.  Runs a count, and above one bucket
    of rows stores them by range, before the final plan; pass a materialized input.
    """
    spec = _normalize(order)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    buckets = max(1, -(-df.count() // max(1, rows_per_bucket)))
    if buckets == 1:
        tagged, offset = df.withColumn("_bucket", F.lit(0)), F.lit(0).cast("long")
    else:
        ranges = df.repartitionByRange(buckets, *_sort_exprs(spec))
        tagged = materialize(ranges.withColumn("_bucket", F.spark_partition_id()))
        offset = _offsets(tagged, w, buckets)[F.col("_bucket")]
    win = Window.partitionBy("_bucket").orderBy(*_sort_exprs(spec)).rowsBetween(Window.unboundedPreceding, -1)
    return tagged.withColumn(out, F.coalesce(F.sum(w).over(win), F.lit(0).cast("long")) + offset).drop("_bucket")


def _offsets(tagged: DataFrame, weight: Column, buckets: int) -> Column:
    """The weight before each bucket: an array, in one row, as a scalar subquery."""
    totals = tagged.groupBy(F.col("_bucket").alias("id")).agg(F.sum(weight).alias("_t"))
    every = tagged.sparkSession.range(buckets).join(totals, "id", "left")
    in_order = F.array_sort(F.collect_list(F.struct("id", F.coalesce("_t", F.lit(0)).alias("t"))))
    running = F.aggregate(
        in_order,
        F.array(F.lit(0).cast("long")),
        lambda before, own: F.array_append(before, F.element_at(before, -1) + own["t"]),
    )
    return every.agg(running.alias("offsets")).scalar()


def value_counts_ranked(
    df: DataFrame, value: str, group: Sequence[str] = (), counted: str | None = None, **kw
) -> DataFrame:
    """Distinct non-null ``value`` per group with ``_c`` (rows holding it), ``_rel``
    (rows of the group with a smaller value) and ``_m`` (non-null rows of the group).

    ``counted`` names a count column when ``df`` already holds one row per
    (group, value); otherwise rows are counted here.
    """
    group = list(group)
    if counted:
        counts = df.where(F.col(value).isNotNull()).select(*group, value, F.col(counted).alias("_c"))
    else:
        counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
        # One row per distinct value: stored once, then counted, sampled and ranked
        # without recomputing the (possibly expensive) input plan.
        counts = materialize(counts)
    ranked = prefix_sums(counts, [*group, value], weight="_c", out="_before", **kw)
    stats = ranked.groupBy(*group).agg(F.min("_before").alias("_start"), F.sum("_c").alias("_m"))
    joined = ranked.join(stats, group) if group else ranked.crossJoin(stats)
    return joined.withColumn("_rel", F.col("_before") - F.col("_start")).drop("_before", "_start")


def order_statistics(
    df: DataFrame,
    value: str,
    positions: dict[str, Callable[[Column], Column]],
    group: Sequence[str] = (),
    **kw,
) -> DataFrame:
    """Per group, the non-null ``value`` at chosen 0-based ascending positions.

    ``positions`` maps an output name to a function of the group's non-null count
    ``m`` (a Column) that returns the wanted position.  Output: group columns,
    ``m`` and one column per name (null when the group has no values).
    """
    ranked = value_counts_ranked(df, value, group, **kw)
    picks = []
    for name, pos_of in positions.items():
        p = pos_of(F.col("_m"))
        hit = (F.col("_rel") <= p) & (p < F.col("_rel") + F.col("_c"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*group).agg(F.first("_m").alias("m"), *picks)


def exact_median(df: DataFrame, value: str, group: Sequence[str] = (), **kw) -> DataFrame:
    """Exact median per group (mean of the middle pair for an even count)."""
    stats = order_statistics(
        df,
        value,
        {
            "_lo": lambda m: F.floor((m - 1) / 2),
            "_hi": lambda m: F.ceil((m - 1) / 2),
        },
        group,
        **kw,
    )
    return stats.select(*group, "m", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def interpolated_quantiles(
    df: DataFrame, value: str, probs: dict[str, float], group: Sequence[str] = (), **kw
) -> DataFrame:
    """Linearly interpolated quantiles: at q, s_i + f (s_(i+1) - s_i) with (m-1) q = i + f."""
    positions: dict[str, Callable[[Column], Column]] = {}
    for name, q in probs.items():
        positions[f"_{name}_i"] = lambda m, q=q: F.floor((m - 1) * F.lit(q))
        positions[f"_{name}_j"] = lambda m, q=q: F.least(F.floor((m - 1) * F.lit(q)) + 1, m - 1)
    stats = order_statistics(df, value, positions, group, **kw)
    outs = []
    for name, q in probs.items():
        i, j = F.col(f"_{name}_i"), F.col(f"_{name}_j")
        pos = (F.col("m") - 1) * F.lit(q)
        frac = pos - F.floor(pos)
        outs.append((i + frac * (j - i)).alias(name))
    return stats.select(*group, "m", *outs)


def average_percentile_rank(
    df: DataFrame, value: str, out: str, hot_rows: int = HOT_VALUE_ROWS, **kw
) -> DataFrame:
    """Adds ``out``: the ascending rank of ``value`` with ties sharing the mean of
    their ranks, divided by the number of non-null values; null stays null.

    Values held by more than ``hot_rows`` rows, of which there can only be one per
    ``hot_rows`` rows, are few enough to be looked up where their rows lie; only the
    rows of other values are shuffled to meet their ranks.
    """
    rank = ((F.col("_rel") + (F.col("_c") + 1) / 2) / F.col("_m")).alias(out)
    ranked = materialize(value_counts_ranked(df, value, (), **kw).select(value, rank, "_c"))
    hot = ranked.where(F.col("_c") > hot_rows).drop("_c")
    if hot.isEmpty():
        return df.join(ranked.drop("_c"), on=value, how="left")
    spread = df.join(F.broadcast(hot), on=value)
    rest = df.join(F.broadcast(hot.select(value)), on=value, how="left_anti")
    return spread.unionByName(rest.join(ranked.drop("_c"), on=value, how="left"))
