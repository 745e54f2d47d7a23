"""Typed parsers for visit cells: dates, money, plain numbers and yes/no flags.

Each parser maps a text column to a typed column and returns null for anything it
cannot read, so one malformed cell never fails a job (ANSI mode stays safe).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS, strip_whitespace

# Accepted visit-date layouts (whole cell), day before month in the first two; an
# optional " H:mm" / " HH:mm" 24-hour time may follow.  Codes order the fields.
_TIME = r"( [0-9]{1,2}:[0-9]{2})?\z"
DATE_LAYOUTS = {
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}" + _TIME,
    "d-M-yyyy": r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}" + _TIME,
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + _TIME,
}
_YEAR_FIRST = {"yyyy-MM-dd"}

MONEY_NULL_TOKENS = ["na", "n/a", "none", "", "nan"]
MONEY_SUFFIX_SCALE = {"k": 1_000.0, "m": 1_000_000.0}

# Optional sign, digits with an optional fraction (or a dot and digits), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FLAG_TRUE = ["yes", "y", "true", "1"]
FLAG_FALSE = ["no", "n", "false", "0"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_fields(c: Column | str, layouts: list[str] | None = None) -> Column:
    """The heavy half of date parsing: which layout matched and the cell's fields.

    Returns a struct (``year_first`` boolean, null when no layout matches; ``parts``
    the cell split on its separators).  Split from :func:`date_from_fields` so that
    a projection computes it once per cell.
    """
    c = _col(c)
    chosen = layouts or list(DATE_LAYOUTS)
    year_first = None
    for name in chosen:
        flag = F.lit(name in _YEAR_FIRST)
        year_first = F.when(c.rlike(DATE_LAYOUTS[name]), flag) if year_first is None else year_first.when(
            c.rlike(DATE_LAYOUTS[name]), flag
        )
    return F.struct(year_first.alias("year_first"), F.split(c, "[-/ :]").alias("parts"))


def date_from_fields(fields: Column) -> Column:
    """``timestamp_ntz`` from :func:`date_fields`; impossible dates or times are null."""
    parts, year_first = fields["parts"], fields["year_first"]

    def part(i: int) -> Column:
        return F.try_element_at(parts, F.lit(i)).try_cast("int")

    year = F.when(year_first, part(1)).otherwise(part(3))
    day = F.when(year_first, part(3)).otherwise(part(1))
    hour = F.coalesce(part(4), F.lit(0))
    minute = F.coalesce(part(5), F.lit(0))
    return F.when(year_first.isNotNull(), F.try_make_timestamp_ntz(year, part(2), day, hour, minute, F.lit(0)))


def parse_visit_date(c: Column | str, layouts: list[str] | None = None) -> Column:
    """Parses a whole cell in one of the day-first layouts into ``timestamp_ntz``.

    Impossible calendar dates or times and any other text give null.  ``layouts``
    picks and orders the accepted layouts (default: all of :data:`DATE_LAYOUTS`).
    """
    return date_from_fields(date_fields(c, layouts))


# A decimal number (digits with at most one dot, at least one digit) that is not
# followed by another digit or dot, then optional white space and a k/m multiplier.
MONEY_PATTERN = rf"^([0-9]+\.?[0-9]*|\.[0-9]+)(?![0-9.]){WHITESPACE_CLASS}*([km])?"


def money_text(c: Column | str) -> Column:
    """Trimmed, lower-cased money text without ``,`` ``₦`` ``$``; null for empty tokens."""
    text = F.lower(strip_whitespace(_col(c)))
    return F.when(~text.isin(MONEY_NULL_TOKENS), F.translate(text, ",₦$", ""))


def money_from_text(text: Column) -> Column:
    """The leading number of :func:`money_text` times its k/m multiplier; else null.

    A number too large for a double is null too, so that it cannot spoil an average.
    """
    number = F.regexp_extract(text, MONEY_PATTERN, 1)
    suffix = F.regexp_extract(text, MONEY_PATTERN, 2)
    scale = F.when(suffix == "k", F.lit(MONEY_SUFFIX_SCALE["k"])).when(
        suffix == "m", F.lit(MONEY_SUFFIX_SCALE["m"])
    ).otherwise(F.lit(1.0))
    value = number.try_cast("double") * scale
    return F.when(value != F.lit(float("inf")), value)


def parse_money(c: Column | str) -> Column:
    """Reads free-form money text as a double.

    Trim and lower-case; drop ``,`` ``₦`` ``$``; the text must start with a decimal
    number (digits and at most one dot), optionally followed by white space and a
    ``k`` or ``m`` multiplier.  Whatever follows is ignored; anything else is null.
    """
    return money_from_text(money_text(c))


def parse_plain_number(c: Column | str) -> Column:
    """A decimal or exponent number, surrounding white space ignored; else null.

    Text such as ``5d``, ``inf``, ``NaN``, ``1_000`` or ``4,5`` that a plain cast
    would accept or misread is null, and so is an overflow to infinity.
    """
    text = strip_whitespace(_col(c))
    value = F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def _flag_map() -> Column:
    pairs = [(t, 1) for t in FLAG_TRUE] + [(t, 0) for t in FLAG_FALSE]
    return F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(v))])


def parse_flag(c: Column | str) -> Column:
    """Yes/no text to 1, 0 or null, ignoring case and surrounding white space.

    One constant-map lookup per cell keeps the generated code small.
    """
    return F.try_element_at(_flag_map(), F.lower(strip_whitespace(_col(c)))).cast("int")
