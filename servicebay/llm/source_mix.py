"""Mixing sources to target weights without sorting documents.

A document's place in its source is a 60-bit hash of its id and text.  A source takes every
document a whole number of times, and once more those whose hash lies below its threshold.  The
threshold comes from histograms: words summed by source and by the leading bits of the hash; the
bucket in which the running sum passes the budget is the only one that is split further, by the
next bits, until it holds a single hash.  Each histogram is aggregated before its shuffle, so a
source with a third of all rows costs no more than its buckets.

The mix is then a comparison per row against a table with one row per source.

Defined cases: a null text has no words and is taken like any text without words; a null source is
a source of its own, ordered last; rows that repeat id and text are taken or left together; a
source without words has the target 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .texts import text_or_empty, unused_name, word_count

HASH_BITS = 60
LEVEL_BITS = 12


def document_hash(id_col: str, text_col: str, seed: int) -> Column:
    """Place of a document between 0 and 2^60, the same in every run."""
    key = F.xxhash64(F.lit(seed), F.col(id_col), text_or_empty(text_col))
    return F.shiftrightunsigned(key, 64 - HASH_BITS)


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Adds ``target``, in words, to a table with one row per source (``source``, ``source_size``).

    Sources in code-point order get ``weights`` in turn and divide ``share`` of all words by them.
    A target stops at ``max_repeats`` times its source; what it leaves goes to the others by weight.
    So every target is the smaller of its limit and ``level * weight``, for one common level, which
    is found by going through the sources in the order in which they reach their limits: it rises as
    long as the next source is full before it, and falls from the first source that is not.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(everything) - full) / open_weight
    return (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
        .withColumn("_limit", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("_level", level)
        .withColumn("_fits", F.col("_level") * F.col("_weight") <= F.col("_limit"))
        .withColumn("_common", F.max(F.when(F.col("_fits"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit"))))
        .drop("_weight", "_limit", "_level", "_fits", "_common")
    )


def source_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: ``rounds`` in which it is taken whole, and the hash ``threshold`` of the rest.

    ``sized`` has ``source``, ``size`` and ``place`` per document.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    edges = targets.withColumn("rounds", rounds.cast("long")).select(
        F.col("source").alias("edge_source"),
        "source_size",
        "target",
        "rounds",
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("need"),
        F.lit(0).cast("long").alias("bucket"),
    )
    kept = ["edge_source", "source_size", "target", "rounds", "need"]
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = F.col("source").eqNullSafe(F.col("edge_source")) & (
            F.shiftright("place", shift + LEVEL_BITS) == F.col("bucket")
        )
        sums = (
            sized.join(edges, inside)
            .groupBy(*kept, F.shiftright("place", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        order = Window.partitionBy("edge_source").orderBy("bucket")
        before = F.sum("words").over(order) - F.col("words")
        # The last bucket that begins within the budget holds the threshold.
        edges = (
            sums.withColumn("before", before)
            .filter("before <= need")
            .withColumn("last", F.max("bucket").over(Window.partitionBy("edge_source")))
            .filter("bucket = last")
            .withColumn("need", F.col("need") - F.col("before"))
            .select(*kept, "bucket", "words")
        )
    nearer = F.when(F.col("need") * 2 > F.col("words"), F.col("bucket") + 1).otherwise(F.col("bucket"))
    return edges.select("edge_source", "source_size", "target", "rounds", nearer.alias("threshold"))


def _mixed(docs: DataFrame, id_col: str, text_col: str, source_col: str, options: dict) -> tuple[DataFrame, DataFrame]:
    """The stored sizes of all documents and the stored table of thresholds."""
    seed = options.pop("seed", 0)
    sized = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            document_hash(id_col, text_col, seed).alias("place"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, materialize(source_thresholds(sized, source_targets(sources, **options)))


def _copies(place: Column) -> Column:
    return F.col("rounds") + F.when(place < F.col("threshold"), 1).otherwise(0)


def mix_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """Per document: id, ``size``, ``source_size``, ``target`` of its source and the words ``taken``."""
    sized, thresholds = _mixed(docs, id_col, text_col, source_col, options)
    return sized.join(thresholds, F.col("source").eqNullSafe(F.col("edge_source")), "left").select(
        F.col("doc_id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("size") * _copies(F.col("place"))).cast("long").alias("taken"),
        "source",
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The rows of the mix with all columns of ``docs``; a document taken twice is there twice.

    The thresholds are applied to the rows where they lie: texts are not shuffled.
    """
    seed = options.get("seed", 0)
    _, thresholds = _mixed(docs, id_col, text_col, source_col, options)
    names = {c: unused_name(docs, c) for c in ("edge_source", "rounds", "threshold")}
    edges = thresholds.select(*[F.col(c).alias(n) for c, n in names.items()])
    place = document_hash(id_col, text_col, seed)
    copies = F.col(names["rounds"]) + F.when(place < F.col(names["threshold"]), 1).otherwise(0)
    turn = unused_name(docs, "turn")
    return (
        docs.join(edges, docs[source_col].eqNullSafe(F.col(names["edge_source"])))
        .withColumn(turn, F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select(*docs.columns)
    )
