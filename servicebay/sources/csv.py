"""Reading raw headed CSV exports as they come from a branch.

All cells are read as text (no inference), header cells are cleaned into column
names (strip, spaces to ``_``, ``?`` removed, case kept) and the standard
missing-value tokens become null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_header, normalize_header_name, null_missing_tokens
from ..schema import VISIT_TEXT_COLUMNS

# A cell in double quotes, in which two quotes stand for one.
_QUOTED = r'"(?:[^"]++|"")*+"'
# Quoted cells, other text and carriage returns that do not end a line.
_RECORD = rf'(?:{_QUOTED}|[^"\r\n]++|\r(?!\n)|")++'
_CELL = rf",({_QUOTED}|[^,]*+)"


def read_visit_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Reads CSV files that share one header; unknown columns pass through.

    Free-text notes hold line breaks, so each file is read in one task.  ``multi_line=False``
    splits large files over tasks; it is only right for files without line breaks in cells.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .csv(path)
    )
    named = raw.toDF(*[normalize_header_name(c) for c in raw.columns])
    return named.select(*[null_missing_tokens(c).alias(c) for c in named.columns])


def _cells(record: Column) -> Column:
    """The cells of one record, without their quotes."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), F.lit(1))
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"') & c.endswith('"') & (F.length(c) > 1),
            F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(c),
    )


def parse_csv_files(
    files: DataFrame,
    keep: Sequence[str] = ("upload_id",),
    content: str = "content",
    columns: Sequence[str] = tuple(VISIT_TEXT_COLUMNS),
) -> DataFrame:
    """The records of whole CSV files that a table holds as text, one row per record.

    Files may differ in their headers.  A cell goes to the column of ``columns`` that its cleaned
    header cell names, ignoring case; columns a file lacks are null.  ``other_cells`` lists the cells
    under other names, under a name an earlier header cell took, and beyond the header (with a null
    name).  ``record_no`` counts from 1 in each file; empty lines and a byte-order mark are skipped.
    """
    text = F.regexp_replace(F.col(content), r"^\x{FEFF}", "")
    lines = files.select(*keep, F.regexp_extract_all(text, F.lit(_RECORD), F.lit(0)).alias("_lines"))
    headed = lines.select(
        *keep,
        F.transform(_cells(F.get("_lines", F.lit(0))), normalize_header).alias("_names"),
        F.posexplode(F.slice("_lines", F.lit(2), F.greatest(F.size("_lines"), F.lit(1)))).alias("_at", "_line"),
    )
    records = headed.select(
        *keep,
        (F.col("_at") + 1).cast("int").alias("record_no"),
        "_names",
        F.transform("_names", F.lower).alias("_keys"),
        F.transform(_cells(F.col("_line")), null_missing_tokens).alias("_cells"),
    )
    known = F.array(*[F.lit(c.lower()) for c in columns])

    def is_other(i: Column) -> Column:
        key = F.get("_keys", i)
        return key.isNull() | ~F.array_contains(known, key) | (F.array_position("_keys", key) != i + 1)

    places = F.sequence(F.lit(0), F.greatest(F.size("_names"), F.size("_cells")) - 1)
    other = F.transform(
        F.filter(places, is_other),
        lambda i: F.struct(F.get("_names", i).alias("column_name"), F.get("_cells", i).alias("value")),
    )
    cells = [F.get("_cells", (F.array_position("_keys", F.lit(c.lower())) - 1).cast("int")).alias(c) for c in columns]
    return records.select(*keep, "record_no", *cells, other.alias("other_cells"))
