"""Misspelt categories and the frequent values that they stand for."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

#: A value is corrected only to one with so many times its lines.
TIMES_LINES = 10
MAX_EDITS = 2
#: Characters that a value needs for each edit.
CHARS_PER_EDIT = 5
#: Characters at the beginning of a value by which the index finds it.
INDEXED_CHARS = 12


def value_counts(categories: DataFrame, columns: list[str]) -> DataFrame:
    """``lines`` per ``column_name`` and non-null ``value``."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return categories.select(cells.alias("cell")).select("cell.*").filter("value is not null").groupBy("column_name", "value").agg(
        F.count("*").alias("lines")
    )


def _less_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    return F.when(
        F.length(text) > 0,
        F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
        ),
    ).otherwise(F.array(text))


def _index_keys(value: Column) -> Column:
    """What is left of the value's beginning after up to ``MAX_EDITS`` deletions.

    Two values within that many edits of each other have such a key in common.
    """
    keys = F.array(F.substring(value, F.lit(1), F.lit(INDEXED_CHARS)))
    for _ in range(MAX_EDITS):
        keys = F.array_union(keys, F.flatten(F.transform(keys, _less_one)))
    return keys


def edit_distance(one: str, other: str, most: int = MAX_EDITS) -> int:
    """Insertions, deletions, replacements and swaps of neighbours between two texts, none edited twice.

    More than ``most`` count as ``most + 1``; only places that near to each other are compared.
    """
    if abs(len(one) - len(other)) > most:
        return most + 1
    far = most + 1
    before, last = {}, {j: j for j in range(most + 1)}
    for i, a in enumerate(one, 1):
        own = {0: i} if i <= most else {}
        for j in range(max(1, i - most), min(len(other), i + most) + 1):
            b = other[j - 1]
            cost = min(last.get(j, far) + 1, own.get(j - 1, far) + 1, last.get(j - 1, far) + (a != b))
            if i > 1 and j > 1 and a == other[j - 2] and one[i - 2] == b:
                cost = min(cost, before.get(j - 2, far) + 1)
            own[j] = min(cost, far)
        before, last = last, own
    return last.get(len(other), far)


def _distance(one: str, other: str) -> Column:
    @F.pandas_udf("int")
    def distance(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([edit_distance(a, b) for a, b in zip(left, right)], dtype="int32")

    return distance(one, other)


def category_corrections(counts: DataFrame) -> DataFrame:
    """``column_name``, ``value``, ``corrected`` and ``lines`` for every value that a frequent one corrects.

    Only values that share an index key are compared.  The nearest correction counts, then the one with most lines, then
    the first in binary order.  A correction that is itself corrected is replaced by its own, so that none of
    the results needs another.
    """
    counts = materialize(counts)
    keyed = counts.withColumn("key", F.explode(_index_keys(F.col("value"))))
    frequent = keyed.select("column_name", "key", F.col("value").alias("corrected"), F.col("lines").alias("most"))
    pairs = (
        keyed.filter(F.length("value") >= CHARS_PER_EDIT)
        .join(frequent, ["column_name", "key"])
        .filter(F.col("most") >= TIMES_LINES * F.col("lines"))
        .select("column_name", "value", "lines", "corrected", "most")
        .distinct()
        .withColumn("edits", _distance("value", "corrected"))
        .filter((F.col("edits") <= MAX_EDITS) & (F.length("value") >= CHARS_PER_EDIT * F.col("edits")))
    )
    best = F.min_by("corrected", F.struct("edits", -F.col("most"), "corrected"))
    found = materialize(pairs.groupBy("column_name", "value", "lines").agg(best.alias("corrected")))
    while True:
        further = found.select("column_name", F.col("value").alias("corrected"), F.col("corrected").alias("final"))
        joined = materialize(found.join(further, ["column_name", "corrected"], "left"))
        found = joined.select("column_name", "value", F.coalesce("final", "corrected").alias("corrected"), "lines")
        if joined.filter("final is not null").isEmpty():
            return found


def correct_categories(visits: DataFrame, corrections: DataFrame) -> DataFrame:
    """``visits`` with the corrections in place of the values they correct."""
    columns = [r[0] for r in corrections.select("column_name").distinct().collect() if r[0] in visits.columns]
    for name in columns:
        own = corrections.filter(F.col("column_name") == name).select(F.col("value").alias(name), F.col("corrected").alias("_corrected"))
        visits = visits.join(own, name, "left").withColumn(name, F.coalesce("_corrected", name)).drop("_corrected")
    return visits
