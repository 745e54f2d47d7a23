"""Quality of a text by logistic regression over hashed word n-grams.

A text is cut into runs of letters, of digits and of other marks.  Single runs and neighbouring pairs are
hashed into ``BUCKETS`` features, so punctuation and habits of writing count even where words are new.
So do runs that soon come again: pairs with a distance and "the same" in place of words.
Each feature's value is its count over the root of the text's number of features.

Weights are learned with follow-the-regularised-leader updates (McMahan et al., "Ad Click Prediction"):
every text moves the weights of its own features once, by steps that shrink with what a feature has seen.
The updates follow one another, so they run in a single task.  It streams at most about ``LEARNED_ROWS``
labelled texts, chosen by a hash of their ids, ``PASSES`` times; their features are made in parallel.
Scoring is a sparse dot product per text, with the weights sent to every task.

Defined cases: a text that is null or has no runs gets the score of the constant alone; rows without a
label are not learned from; repeated rows count each time; when nothing was learned every score is 0.5; an
empty table gives an empty result; only the text decides a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shards import SpanHashes, mixed
from .texts import text_or_empty

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: A run that was there at most so many runs ago is a feature of its own, whatever it says.
REPEAT_DISTANCE = 3
LEARNED_ROWS = 20_000
PASSES = 3
#: Step size, its damping, and the pull of weights to zero, absolute and squared.
ALPHA, BETA, LAMBDA_1, LAMBDA_2 = 0.5, 1.0, 0.05, 0.1

_KIND = np.full(256, 3, np.uint8)
_KIND[[32, *range(9, 14)]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts end to end, and the number of them in each text."""
    encoded = [t.encode() for t in texts.to_pylist()]
    data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind, prepend=0)) if len(data) else np.empty(0, np.int64)
    begin = edges[kind[edges] > 0]
    end = np.append(edges, len(data))[np.searchsorted(edges, begin, "right")]
    runs = SpanHashes(data).of(begin, end)
    last = np.cumsum([len(t) + 1 for t in encoded])
    of_text = np.searchsorted(last, begin, "right")
    same_text = of_text[:-1] == of_text[1:]
    hashed, of_feature = [runs, mixed(mixed(runs[:-1]) ^ runs[1:])[same_text]], [of_text, of_text[:-1][same_text]]
    for back in range(1, REPEAT_DISTANCE + 1):
        again = (runs[back:] == runs[:-back]) & (of_text[back:] == of_text[:-back])
        hashed.append(np.full(again.sum(), mixed(np.array([back], np.uint64))[0]))
        of_feature.append(of_text[back:][again])
    hashed, of_feature = np.concatenate(hashed), np.concatenate(of_feature)
    order = np.argsort(of_feature, kind="stable")
    return (hashed[order] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.bincount(of_feature, minlength=len(texts))


def _slices(column: pa.Array, rows: int = 256) -> Iterator[pa.Array]:
    for start in range(0, len(column), rows):
        yield column.slice(start, rows)


def _counted(text: Column) -> Column:
    """The distinct features of a text and their values."""

    @F.arrow_udf("struct<buckets: array<int>, values: array<float>>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for part in _slices(texts):
            found, counts = _features(part)
            for own in np.split(found, np.cumsum(counts)[:-1]):
                buckets, times = np.unique(own, return_counts=True)
                rows.append({"buckets": buckets, "values": times / np.sqrt(max(len(own), 1))})
        return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]))

    return counted(text)


class Learner:
    """Follow-the-regularised-leader state: per weight, the sum of its gradients and of their squares.

    The constant is the last weight; it is not pulled to zero.
    """

    def __init__(self) -> None:
        self._gradients = np.zeros(BUCKETS + 1)
        self._squares = np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull = np.where(at < BUCKETS, LAMBDA_1, 0)
        leader = self._gradients[at]
        beyond = np.sign(leader) * np.maximum(np.abs(leader) - pull, 0)
        return -beyond / ((BETA + np.sqrt(self._squares[at])) / ALPHA + np.where(at < BUCKETS, LAMBDA_2, 0))

    def update(self, buckets: np.ndarray, values: np.ndarray, label: float) -> None:
        at, values = np.append(buckets, BUCKETS), np.append(values, 1.0)
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-weights @ values)) - label) * values
        before = self._squares[at]
        after = before + slope * slope
        self._gradients[at] += slope - (np.sqrt(after) - np.sqrt(before)) / ALPHA * weights
        self._squares[at] = after


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learner = Learner()
    for batch in batches:
        features = batch.column("features")
        for i, label in enumerate(batch.column("label").to_pylist()):
            row = features[i]
            learner.update(row["buckets"].values.to_numpy(), row["values"].values.to_numpy(), label)
    weights = learner.weights(np.arange(BUCKETS + 1)).astype("<f4")
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()])], ["weights"])


def learn_quality(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> np.ndarray:
    """Weights learned from the texts whose ids ``labels`` marks with 1 (good) or 0.

    At most about ``LEARNED_ROWS`` labels are used, so they go to the documents, which stay where they are.
    """
    marks = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("labelled"), F.col(label_col).cast("double").alias("label"), F.xxhash64(id_col).alias("order")
    )
    share = min(1.0, LEARNED_ROWS / max(marks.count(), 1))
    chosen = marks.filter(F.pmod("order", F.lit(1 << 30)) <= share * (1 << 30))
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    turns = (
        texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
        .select("label", "order", _counted(F.col("text")).alias("features"))
        .withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
        .repartition(1)
        .sortWithinPartitions("turn", F.xxhash64("turn", "order"), "label", "features.buckets")
    )
    learned = turns.select("label", "features").mapInArrow(_learn, "weights binary").first()
    return np.frombuffer(learned[0], "<f4") if learned else np.zeros(BUCKETS + 1, np.float32)


def quality_score(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> Column:
    """Probability from 0 to 1 that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for part in _slices(texts):
            buckets, counts = _features(part)
            sums = np.bincount(np.repeat(np.arange(len(part)), counts), shared.value[buckets], len(part))
            found.append(1 / (1 + np.exp(-sums / np.sqrt(np.maximum(counts, 1)) - shared.value[BUCKETS])))
        return pa.array(np.concatenate(found))

    return score(text_or_empty(text_col))
