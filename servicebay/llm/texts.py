"""Shared pieces of the corpus operators: what a word is, and safe column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a maximal run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(text: str | Column) -> Column:
    """The whole text; a missing one counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: str | Column) -> Column:
    """The words of a text, in order; an empty array when it has none."""
    return F.filter(F.split(text_or_empty(text), SPACE), lambda w: w != "")


def word_count(text: str | Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def unused_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have, so that extra columns cannot clash."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name
