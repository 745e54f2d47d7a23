"""What a stored churn score is worth: the share of customers with such a score who left."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: Distinct scores in a range that one task pools.
RANGE_SCORES = 1_000_000


def pool_blocks(customers: list[int], churned: list[int]) -> list[int]:
    """Size of each block of neighbours after pooling those whose shares fall (adjacent violators).

    Shares are compared as products of whole numbers, so ties and order are exact.
    """
    blocks: list[tuple[int, int, int]] = []
    for n, k in zip(customers, churned):
        size = 1
        while blocks and blocks[-1][2] * n >= k * blocks[-1][1]:
            before, more_n, more_k = blocks.pop()
            size, n, k = size + before, n + more_n, k + more_k
        blocks.append((size, n, k))
    return [size for size, _, _ in blocks]


def _pool_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbers the blocks of each run inside one range of scores."""
    number = TaskContext.get().partitionId() << 33
    found = list(batches)
    if not found:
        return
    rows = pa.Table.from_batches(found)
    runs, customers, churned = (rows.column(c).to_pylist() for c in ("scored_on", "customers", "churned_customers"))
    blocks, start = [], 0
    while start < len(runs):
        stop = start
        while stop < len(runs) and runs[stop] == runs[start]:
            stop += 1
        for size in pool_blocks(customers[start:stop], churned[start:stop]):
            blocks += [number] * size
            number += 1
        start = stop
    yield from rows.append_column("block", pa.array(blocks, pa.int64())).to_batches()


def _pool_run(run: pa.Table) -> pa.Table:
    """The final share of every block of one run, its ranges taken together."""
    run = run.sort_by("block")
    customers, churned = run.column("customers").to_pylist(), run.column("churned_customers").to_pylist()
    shares, start = [], 0
    for size in pool_blocks(customers, churned):
        shares += [sum(churned[start : start + size]) / sum(customers[start : start + size])] * size
        start += size
    return pa.table(
        {"scored_on": run.column("scored_on"), "block": run.column("block"), "calibrated_probability": pa.array(shares, pa.float64())}
    )


def calibrate_scores(scores: DataFrame, labels: DataFrame, range_scores: int = RANGE_SCORES) -> DataFrame:
    """Per scoring run and distinct probability: customers, those who churned, and the corrected probability.

    The correction is the never-falling function of the score with the least squared error (isotonic
    regression).  Pooling neighbours gives the same blocks in any order, so ranges of scores are pooled side by side,
    and only their blocks meet per run.  Of a customer's several scores in a run the last stored one counts.
    """
    last = (
        scores.filter("churn_probability is not null and not isnan(churn_probability)")
        .groupBy("scored_on", "Customer_ID")
        .agg(F.max_by("churn_probability", "score_id").alias("churn_probability"))
    )
    counts = materialize(
        last.join(labels.select("Customer_ID", "churned"), "Customer_ID")
        .groupBy("scored_on", "churn_probability")
        .agg(F.count("*").alias("customers"), F.sum(F.col("churned").cast("long")).alias("churned_customers"))
    )
    ranges = counts.count() // range_scores + 1
    pooled = materialize(
        counts.repartitionByRange(ranges, "scored_on", "churn_probability")
        .sortWithinPartitions("scored_on", "churn_probability")
        .mapInArrow(
            _pool_ranges,
            "scored_on date, churn_probability double, customers long, churned_customers long, block long",
        )
    )
    blocks = (
        pooled.groupBy("scored_on", "block")
        .agg(F.sum("customers").alias("customers"), F.sum("churned_customers").alias("churned_customers"))
        .groupBy("scored_on")
        .applyInArrow(_pool_run, "scored_on date, block long, calibrated_probability double")
    )
    return pooled.join(blocks, ["scored_on", "block"]).select(
        "scored_on", "churn_probability", "customers", "churned_customers", "calibrated_probability"
    )
