"""Distributed exact order helpers against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from servicebay.operators.ordering import (
    average_percentile_rank,
    exact_median,
    interpolated_quantiles,
    order_statistics,
    prefix_sums,
)
from servicebay.operators.segments import approx_tier_edges, ltv_score, percentile_ranks


def test_prefix_sums_many_buckets_match_brute_force(spark):
    rnd = random.Random(7)
    # Many ties on the first key (a hot value holding a third of the rows), broken by the second.
    rows = [(rnd.choice([5] * 10 + list(range(20))), f"k{i:04d}", rnd.randint(1, 9)) for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string, w int").repartition(5)
    got = prefix_sums(df, [("a", False), ("b", True)], weight="w", out="before", rows_per_bucket=17)
    result = {r["b"]: r["before"] for r in got.collect()}
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    running, expected = 0, {}
    for a, b, w in ordered:
        expected[b] = running
        running += w
    assert result == expected


def test_prefix_sums_partitioning_independent(spark):
    df = spark.range(200).select(F.col("id"), (F.col("id") % 13).alias("g"))
    a = prefix_sums(df.repartition(3), ["g", "id"], rows_per_bucket=9).orderBy("id").collect()
    b = prefix_sums(df.repartition(11), ["g", "id"], rows_per_bucket=9).orderBy("id").collect()
    assert a == b


def test_median_even_odd_and_empty(spark):
    df = spark.createDataFrame(
        [("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 4.0), ("x", None), ("y", 5.0), ("y", 5.0), ("y", 9.0), ("z", None)],
        "g string, v double",
    )
    got = {r["g"]: r["median"] for r in exact_median(df, "v", ["g"]).collect()}
    assert got == {"x": 2.5, "y": 5.0}
    whole = exact_median(spark.createDataFrame([(None,)], "v double"), "v").collect()
    assert whole == [] or whole[0]["median"] is None


def test_interpolated_quantiles_match_numpy(spark):
    values = [random.Random(3).random() for _ in range(101)] + [0.5] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = interpolated_quantiles(df, "v", {"q50": 0.5, "q80": 0.8}, rows_per_bucket=10).first()
    assert abs(row["q50"] - np.quantile(values, 0.5)) < 1e-12
    assert abs(row["q80"] - np.quantile(values, 0.8)) < 1e-12


def test_nearest_rank_cut(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "d int")
    row = order_statistics(df, "d", {"cut": lambda m: F.rint((m - 1) * F.lit(0.8))}).first()
    assert row["cut"] == 3


def test_average_percentile_rank(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([50.0, 200.0, 200.0, 500.0, 600.0, None])], "i int, v double")
    got = [r["p"] for r in average_percentile_rank(df, "v", "p").orderBy("i").collect()]
    assert got == [0.2, 0.5, 0.5, 0.8, 1.0, None]


def test_approximate_edges_are_scores_even_with_ties(spark):
    # 1,003 made-up customers, a tenth of them level with each other in the middle.
    rnd = random.Random(5)
    rows = [(rnd.random() * 1000, rnd.randint(1, 40)) for _ in range(903)] + [(500.0, 20)] * 100
    features = spark.createDataFrame(rows, "total_spend double, total_visits long")
    scores = sorted(r["ltv_score"] for r in ltv_score(percentile_ranks(features)).collect())
    found = approx_tier_edges(features).first()
    assert found["customers"] == len(scores)
    for q, edge in ((0.5, found["edge_50"]), (0.8, found["edge_80"])):
        low, high = math.floor((q - 0.01) * (len(scores) - 1)), math.ceil((q + 0.01) * (len(scores) - 1))
        assert scores[low] <= edge <= scores[high]
