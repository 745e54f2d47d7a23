"""Column expressions for text cells: missing tokens, white space, categories, headers.

All of these are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that a CSV export uses for "no value"; compared exactly, case and spaces count.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]

# Normalised category text that still means "no value".
CATEGORY_NULL_TOKENS = ["", "n/a", "nan", "-nan", "null"]

# Every character Python's str.isspace() accepts: ASCII controls \t..\r, the
# separators 0x1C-0x1F, NEL and all Unicode space separators (no-break space included).
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_tokens(c: Column | str) -> Column:
    """The cell, or null when it is one of the standard missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(MISSING_TOKENS), c)


def strip_whitespace(c: Column | str) -> Column:
    """Removes leading and trailing white space, Unicode spaces included.

    A character-set trim, not a regular expression: it runs per cell in codegen.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_category(c: Column | str) -> Column:
    """Trims, lower-cases and collapses every white-space run to one space.

    Results that are empty or spell a missing value become null; typos are kept.
    Every white-space character becomes a plain space by ``translate`` (a
    character map, no regular expression); runs of spaces then collapse to one.
    """
    spaced = F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    text = F.regexp_replace(F.lower(F.btrim(spaced, F.lit(" "))), " {2,}", " ")
    return F.when(~text.isin(CATEGORY_NULL_TOKENS), text)


def normalize_header(c: Column | str) -> Column:
    """Cleans a raw header cell into a column name: strip, spaces to '_', drop '?'."""
    name = F.replace(strip_whitespace(c), F.lit(" "), F.lit("_"))
    return F.replace(name, F.lit("?"), F.lit(""))


def normalize_header_name(raw: str) -> str:
    """Python twin of :func:`normalize_header` for schema-level renames."""
    return raw.strip().replace(" ", "_").replace("?", "")
