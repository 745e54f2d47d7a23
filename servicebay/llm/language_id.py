"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of one, two and three letters of every labelled text, hashed into
``BUCKETS`` columns, and sums them by language.  The log-probabilities have one column per language
and come in tables of at most ``TABLE_LANGUAGES`` of them, so that each table sent to the tasks has a
fixed upper size.  Texts are scored in batches: their n-grams pick rows of every table, which are added
up, and all languages are compared.

Defined cases: a text that is null or has no letter gets ``und`` and the score 0, as does every text
when nothing was learned; rows without a label are not learned from; repeated rows count each time;
an empty table gives an empty result; only the text decides a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .texts import text_or_empty

ORDERS = 3
BUCKETS = 1 << 14
TABLE_LANGUAGES = 256
#: Numbers picked from a table at once.
PICKED = 1 << 24
UNKNOWN = "und"
_MIX = np.uint32(0x9E3779B1)


def _letters(text: str | Column) -> Column:
    """The words of a text in lower case, with one space between and around them; else null."""
    only = F.regexp_replace(F.lower(text_or_empty(text)), r"[^\p{L}\p{M}]+", " ")
    return F.when(F.regexp_like(text_or_empty(text), F.lit(r"\p{L}")), F.concat(F.lit(" "), F.btrim(only), F.lit(" ")))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams that begin at each character, by order, and where each text begins.

    An n-gram that would reach into the next text gets the bucket ``BUCKETS``, which counts nothing.
    """
    chars = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    found = np.empty((ORDERS, len(chars)), np.int32)
    key = np.zeros(len(chars), np.uint32)
    for order in range(ORDERS):
        key = (key + np.uint32(order + 1)) * _MIX
        key[: len(chars) - order] ^= chars[order:]
        mixed = key * _MIX
        mixed ^= mixed >> np.uint32(15)
        found[order] = (mixed * _MIX) >> np.uint32(32 - 14)
        for back in range(1, order + 1):
            found[order][np.maximum(ends - back, 0)] = BUCKETS
    return found, np.concatenate([[0], ends[:-1]])


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def _listed(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, own in counts.items():
        used = np.flatnonzero(own[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(own[used], pa.int64())],
            ["lang", "bucket", "grams"],
        )


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in _slices(batch):
            found, starts = _grams(part.column("letters"))
            languages, which = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
            of_char = np.repeat(which, np.diff(np.append(starts, found.shape[1])))
            for i, language in enumerate(languages):
                own = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                own += np.bincount(found[:, of_char == i].ravel(), minlength=BUCKETS + 1)
            if len(counts) > TABLE_LANGUAGES:
                yield from _listed(counts)
                counts = {}
    yield from _listed(counts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Tables with a row per bucket and a last row of zeros, and a column for each of the next languages.
    log_chances: list[np.ndarray]


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Counts all rows that have a label and a letter."""
    rows = docs.select(_letters(text_col).alias("letters"), F.col(lang_col).alias("lang"))
    sums = materialize(
        rows.filter("lang is not null and letters is not null")
        .mapInArrow(_count_grams, "lang string, bucket int, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
    )
    languages = sorted(row["lang"] for row in sums.select("lang").distinct().collect())
    tables = []
    for start in range(0, len(languages), TABLE_LANGUAGES):
        own = languages[start : start + TABLE_LANGUAGES]
        found = sums.filter(F.col("lang").between(own[0], own[-1])).toArrow()
        counts = np.zeros((BUCKETS + 1, len(own)))
        column = np.searchsorted(np.array(own, object), np.array(found.column("lang").to_pylist(), object))
        counts[found.column("bucket").to_numpy(), column] = found.column("grams").to_numpy()
        smoothed = counts + 0.5
        chances = np.log(smoothed / smoothed[:BUCKETS].sum(axis=0, keepdims=True))
        chances[BUCKETS] = 0
        tables.append(chances.astype(np.float32))
    return LanguageModel(languages, tables)


def _totals(table: np.ndarray, found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log-probability of each text, by begin, in each language of a table."""
    total = np.zeros((len(starts), table.shape[1]))
    width = max(1, PICKED // found.shape[1])
    for first in range(0, table.shape[1], width):
        some = slice(first, first + width)
        for order in found:
            total[:, some] += np.add.reduceat(table[:, some][order], starts, axis=0, dtype=np.float64)
    return total


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct of ``lang`` and ``score``, the posterior probability of that language."""
    shared = [docs.sparkSession.sparkContext.broadcast(table) for table in model.log_chances]
    languages = np.array(model.languages, object)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(letters: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in _slices(pa.RecordBatch.from_arrays([letters], ["letters"])):
            found, starts = _grams(part.column("letters"))
            total = np.concatenate([_totals(table.value, found, starts) for table in shared], axis=1)
            best = total.argmax(axis=1)
            names += languages[best].tolist()
            scores += (1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    # A text without letters is scored as a space, and the score is not used.
    letters = _letters(text_col)
    return F.when(letters.isNull(), unknown).otherwise(predict(F.coalesce(letters, F.lit(" "))))
