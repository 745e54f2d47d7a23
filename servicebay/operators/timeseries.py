"""Daily demand series per service type: counts, gap filling, calendar, lag, rolling mean.

The dense grid has (days in span) x (service types) rows; it grows with the date
span and the type vocabulary, not with the number of visits.  Visits are reduced
to daily counts by a partially aggregated ``groupBy`` first, so a hot type or
day costs one counter per map task.  Lag and rolling mean share one window
(partitioned by type, ordered by day), i.e. one exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .ordering import order_statistics, prefix_sums

TYPE = "Service_Type"


def daily_type_counts(visits: DataFrame, date: str = "Date", key: str = TYPE) -> DataFrame:
    """``Service_Count`` per calendar day and non-null type; repeated rows count."""
    return (
        visits.where(F.col(key).isNotNull())
        .groupBy(F.to_date(F.col(date)).alias("Date"), F.col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("Service_Count"))
    )


def fill_calendar_gaps(
    daily: DataFrame, start: Column | str | None = None, end: Column | str | None = None, key: str = TYPE
) -> DataFrame:
    """Every type on every day of the global span of ``daily`` (or the given bounds),
    with count 0 where no visit happened.

    The grid is generated per type by ``explode(sequence(first, last))`` with the
    bounds as a scalar subquery, then merged with the counts by a sum over
    (day, type): one aggregation instead of a join.  The daily counts, which are
    small, are stored first: bounds, types and counts all read them.
    """
    daily = materialize(daily)
    bounds = daily.agg(F.struct(F.min("Date").alias("lo"), F.max("Date").alias("hi"))).scalar()
    lo = F.lit(start).cast("date") if isinstance(start, str) else (start if start is not None else bounds["lo"])
    hi = F.lit(end).cast("date") if isinstance(end, str) else (end if end is not None else bounds["hi"])
    types = daily.select(key).distinct()
    zeros = types.select(
        F.explode(F.sequence(lo, hi)).alias("Date"), F.col(key), F.lit(0).cast("long").alias("Service_Count")
    )
    counts = daily.where((F.col("Date") >= lo) & (F.col("Date") <= hi))
    merged = zeros.unionByName(counts.select("Date", key, F.col("Service_Count").cast("long")))
    return merged.groupBy("Date", key).agg(F.sum("Service_Count").cast("long").alias("Service_Count"))


def calendar_features(df: DataFrame, date: str = "Date") -> DataFrame:
    """Monday-0 ``day_of_week``, ``day_of_month``, ``month`` and ``is_weekend`` (Sat/Sun)."""
    dow = F.weekday(F.col(date))
    return (
        df.withColumn("day_of_week", dow.cast("int"))
        .withColumn("day_of_month", F.dayofmonth(F.col(date)).cast("int"))
        .withColumn("month", F.month(F.col(date)).cast("int"))
        .withColumn("is_weekend", dow.isin(5, 6).cast("int"))
    )


def _by_type(key: str = TYPE, date: str = "Date") -> Window:
    return Window.partitionBy(key).orderBy(date)


def lag_feature(df: DataFrame, n: int = 1, key: str = TYPE, date: str = "Date", out: str = "lag_1") -> DataFrame:
    """The count ``n`` days earlier for the same type (the grid is dense, so rows are days)."""
    return df.withColumn(out, F.lag("Service_Count", n).over(_by_type(key, date)).cast("double"))


def rolling_mean(df: DataFrame, n: int = 7, key: str = TYPE, date: str = "Date", out: str = "rolling_7") -> DataFrame:
    """Mean count over the up to ``n`` preceding days, the day itself excluded."""
    w = _by_type(key, date).rowsBetween(-n, -1)
    return df.withColumn(out, F.avg("Service_Count").over(w).cast("double"))


SERIES_COLUMNS = [
    "Date",
    "Service_Type",
    "Service_Count",
    "day_of_week",
    "day_of_month",
    "month",
    "is_weekend",
    "lag_1",
    "rolling_7",
]


def demand_series(visits: DataFrame, start=None, end=None) -> DataFrame:
    """The gap-free daily series with calendar, lag and rolling features; the first
    day of the span (no lag) is dropped."""
    grid = fill_calendar_gaps(daily_type_counts(visits), start, end)
    featured = rolling_mean(lag_feature(calendar_features(grid)))
    return featured.where(F.col("lag_1").isNotNull() & F.col("rolling_7").isNotNull()).select(*SERIES_COLUMNS)


def time_split(series: DataFrame, q: float = 0.8, date: str = "Date", **kw) -> DataFrame:
    """Adds ``cut_date`` and ``is_test`` (Date after the cut).

    The cut is the date at 0-based position round((n - 1) q), halves to even, of
    the row-wise sorted dates; found by the exact distributed order statistic.
    """
    cut = order_statistics(series.select(date), date, {"cut": lambda m: F.rint((m - 1) * F.lit(float(q)))}, **kw)
    cut_date = cut.select("cut").scalar()
    return series.withColumn("cut_date", cut_date).withColumn("is_test", F.col(date) > F.col("cut_date"))


def type_vocabulary(series: DataFrame, key: str = TYPE, **kw) -> DataFrame:
    """One row per distinct type: ``indicator_name`` ('svc_' + type) and 1-based
    ``position`` in binary (code point) order."""
    types = series.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = prefix_sums(types, [key], out="_before", **kw)
    return ranked.select(
        key,
        F.concat(F.lit("svc_"), F.col(key)).alias("indicator_name"),
        (F.col("_before") + 1).cast("int").alias("position"),
    )


def feature_names(vocabulary: list[str]) -> list[str]:
    """Ordered names of the demand model's inputs."""
    return ["day_of_week", "day_of_month", "month", "is_weekend", "lag_1", "rolling_7"] + [
        f"svc_{t}" for t in vocabulary
    ]


def collect_vocabulary(vocab: DataFrame, key: str = TYPE) -> list[str]:
    """The ordered type list; its size is the type vocabulary, not the data."""
    return [r[key] for r in vocab.orderBy("position").select(key).collect()]


def demand_features(series: DataFrame, vocabulary: list[str], key: str = TYPE, extra=()) -> DataFrame:
    """``features`` (calendar, lag, rolling, then one indicator per vocabulary type)
    and ``label`` (count as double) per series row; an unknown type has all-zero
    indicators.  ``extra`` columns are carried along."""
    base = [F.col(c).cast("double") for c in ("day_of_week", "day_of_month", "month", "is_weekend", "lag_1", "rolling_7")]
    indicators = [(F.col(key) == F.lit(t)).cast("double") for t in vocabulary]
    return series.select(
        "Date",
        key,
        *extra,
        F.array(*base, *indicators).alias("features"),
        F.col("Service_Count").cast("double").alias("label"),
    )
