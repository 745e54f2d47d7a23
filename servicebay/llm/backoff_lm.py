"""Log-probability of whole texts under a smoothed n-gram model of the corpus itself.

The model is a weighted backoff automaton.  Its states are the word sequences seen in training, up to
``ORDER - 1`` words.  From a state there is an arc for every word seen after it.  Any other word takes
the failure arc to the state without its first word, down to the empty state, which has an arc for every
known word and one for all others, as likely as all first sightings.  A state seen ``n`` times gives its
failure arc ``k / (n + k)``, where ``k`` is the number of different words to expect after so many sightings:
little once the state is well known.  An arc used ``c`` times weighs ``(c + k * p) / (n + k)``, where ``p`` is
the word's probability one state down.  So the probabilities after every state add up to one.

A text is read once from left to right.  The state after a word is the longest sequence of last words that
training has seen; the next word leaves it by failure arcs until an arc exists, and the weights on the way
add up to the log-probability.

The automaton grows with the corpus, so no machine holds it.  Documents are dealt into shards of
bounded size, and each shard gets the counts of the whole corpus for the n-grams of its own texts
(see ``shards``): exactly the slice of the automaton that these texts run through.

Tokens are words in lower case (ASCII letters only) and one end per text.  Words are known by 64-bit
hashes and n-grams by 56-bit ones.

Defined cases: a null or empty text is its end alone; rows are scored one by one, and repeated rows
count as often as they occur; without training texts every text has the log-probability 0; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shards import COUNTS, TOTALS, SpanHashes, add_up, count_rows, mixed, own_totals
from .texts import text_or_empty

ORDER = 3
#: Different words expected after a state seen ``n`` times: ``NEW_WORDS * n ** GROWTH`` (Heaps' law), at most ``MOST_NEW``.
NEW_WORDS, GROWTH, MOST_NEW = 3.0, 0.8, 1000
SHARD_TOKENS = 2_000_000
_END = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens end to end, and the position of each text's end token."""
    lower = pc.ascii_lower(texts)
    sizes = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(" ".join(lower.to_pylist()).encode() + b" ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    words = SpanHashes(data).of(begin, end)
    per_text = np.diff(np.searchsorted(begin, np.cumsum(sizes + 1)), prepend=0)
    ends = np.cumsum(per_text + 1) - 1
    found = np.full(len(words) + len(sizes), _END, np.uint64)
    is_word = np.ones(len(found), bool)
    is_word[ends] = False
    found[is_word] = words
    return found, ends


def _by_batch(texts: pa.ChunkedArray, rows: int = 512) -> tuple[np.ndarray, np.ndarray]:
    found, ends, before = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for chunk in texts.chunks:
        for start in range(0, len(chunk), rows):
            own, own_ends = tokens(chunk.slice(start, rows))
            found.append(own)
            ends.append(own_ends + before)
            before += len(own)
    return np.concatenate(found), np.concatenate(ends)


def _levels(found: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: the n-gram that ends at each token, and where there is one."""
    starts = np.concatenate([[0], ends[:-1] + 1])
    depth = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    gram = found
    for order in range(ORDER):
        if order:
            gram = np.concatenate([found[:1], mixed(gram[:-1] + np.uint64(order)) ^ found[1:]])
        yield mixed(gram) & ~np.uint64(0xFF), depth >= order


def _list_grams(buckets: int):
    """Lists a shard's distinct n-grams; each length has a range of buckets of its own."""

    def list_grams(shard: pa.Table) -> pa.Table:
        found, ends = _by_batch(shard.column("text"))
        learn = np.repeat(shard.column("learn").to_numpy(), np.diff(ends, prepend=-1))
        name, lists = shard.column("shard")[0].as_py(), []
        for order, (grams, inside) in enumerate(_levels(found, ends)):
            keys, place = np.unique(grams[inside], return_inverse=True)
            counts = np.bincount(place[learn[inside]], minlength=len(keys))
            lists.append(count_rows(name, keys, counts, buckets, order * (buckets + 1)))
        return pa.concat_tables(lists)

    return list_grams


def _traverse(train_tokens: int, known_words: int):
    def traverse(shard: pa.Table, slices: pa.Table) -> pa.Table:
        found, ends = _by_batch(shard.column("text"))
        totals, seen = own_totals(slices), []
        for grams, inside in _levels(found, ends):
            keys, place = np.unique(grams[inside], return_inverse=True)
            counts = np.zeros(len(found))
            counts[inside] = totals[: len(keys)][place]
            totals = totals[len(keys) :]
            seen.append(counts)
        # The weight of the arc by which each token is reached from the state with no, one, ... words.
        arc = np.where(seen[0] > 0, seen[0], known_words or 1) / (train_tokens + known_words or 1)
        score = np.log10(arc)
        for words in range(1, ORDER):
            state = np.concatenate([[0], seen[words - 1][:-1]])
            state[ends[:-1] + 1] = 0  # a text begins in the empty state
            new = np.minimum(NEW_WORDS * np.maximum(state, 1) ** GROWTH, MOST_NEW)
            arc = (seen[words] + new * arc) / (state + new)
            failure = np.log10(new / (state + new))
            # A state without this arc is left by its failure arc; a sequence never seen is no state.
            score = np.where(seen[words] > 0, np.log10(arc), score + failure)
        starts = np.concatenate([[0], ends[:-1] + 1])
        base = np.log10((seen[0] + 1) / (train_tokens + known_words + 1))
        return pa.table(
            {
                "id": shard.column("id"),
                "learn": shard.column("learn"),
                "n_tokens": np.diff(ends, prepend=-1),
                "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts),
                "score": np.add.reduceat(score, starts),
            }
        )

    return traverse


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, ends = _by_batch(pa.chunked_array([batch.column("text")]))
        learn = np.repeat(batch.column("learn").to_numpy(zero_copy_only=False), np.diff(ends, prepend=-1))
        words, place = np.unique(found, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(words.view(np.int64)),
                pa.array(np.bincount(place[learn], minlength=len(words)), pa.int64()),
                pa.array(np.bincount(place, minlength=len(words)), pa.int64()),
            ],
            ["word", "learned", "read"],
        )


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every row of ``docs`` by a model of the rows for which ``learn`` is true.

    Returns the id, ``learn``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single words
    with one added to every count) and ``score``; both scores are base-10 logarithms.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"), text_or_empty(text_col).alias("text")
    )
    words = (
        texts.select("learn", "text")
        .mapInArrow(_count_words, "word long, learned long, read long")
        .groupBy("word")
        .agg(F.sum("learned").alias("learned"), F.sum("read").alias("read"))
    )
    sizes = words.agg(F.sum("learned"), F.count_if(F.col("learned") > 0), F.sum("read")).first()
    train_tokens, known_words, all_tokens = (int(n or 0) for n in sizes)
    shards = all_tokens // SHARD_TOKENS + 1
    by_shard = texts.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards))).groupBy("shard")
    counts = by_shard.applyInArrow(_list_grams(shards), COUNTS).groupBy("bucket").applyInArrow(add_up, TOTALS)
    scored = by_shard.cogroup(counts.groupBy("shard")).applyInArrow(
        _traverse(train_tokens, known_words),
        f"id {dict(texts.dtypes)['id']}, learn boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(train_tokens).cast("long"))
