"""File-level checks and current-version merging of the landed exports.

* Header cleaning and the per-file reconciliation (declared against landed lines,
  repeated lines, unknown header cells) work on one row per file or per header
  cell; visit lines are first reduced to per-file counts by a partially
  aggregated ``groupBy``.
* Branch consistency joins visits to their file's branch; the upload log grows
  with the data, so that join is left to the optimizer (broadcast only when AQE
  measures it small), while the fixed 12-row branch table is broadcast.
* The current version per job card is a ``max_by`` aggregation on a total
  precedence order: associative, so partial aggregation applies, re-applying a
  file changes nothing and the order of application does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_header
from ..schema import VISIT_TEXT_COLUMNS


def export_headers(files: DataFrame) -> DataFrame:
    """One row per header cell: position, raw text, cleaned name and whether the
    visit schema knows it (null cells clean to null and are unknown)."""
    cells = files.select("file_id", F.posexplode_outer("header").alias("_pos", "raw_header")).where(
        F.col("_pos").isNotNull()
    )
    name = normalize_header(F.col("raw_header"))
    return cells.select(
        "file_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        name.alias("column_name"),
        F.coalesce(name.isin(VISIT_TEXT_COLUMNS), F.lit(False)).alias("known"),
    )


def validate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per upload: landed and repeated lines, lines missing against the declared
    count, unknown header cells and overall validity."""
    landed = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("line_no").alias("landed_lines")
    )
    unknown = export_headers(files).groupBy("file_id").agg(F.count_if(~F.col("known")).alias("unknown_headers"))
    report = (
        files.select("file_id", "workshop_code", "declared_rows")
        .join(landed, "file_id", "left")
        .join(unknown, "file_id", "left")
        .select(
            "file_id",
            "workshop_code",
            "declared_rows",
            F.coalesce(F.col("landed_lines"), F.lit(0)).cast("long").alias("landed_lines"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.coalesce(F.col("landed_lines"), F.lit(0)))
            .cast("long")
            .alias("repeated_lines"),
            F.coalesce(F.col("unknown_headers"), F.lit(0)).cast("long").alias("unknown_headers"),
        )
        .withColumn("missing_lines", (F.col("declared_rows") - F.col("landed_lines")).cast("long"))
        .withColumn("is_valid", (F.col("missing_lines") == 0) & (F.col("unknown_headers") == 0))
    )
    return report.select(
        "file_id",
        "workshop_code",
        "declared_rows",
        "landed_lines",
        "repeated_lines",
        "missing_lines",
        "unknown_headers",
        "is_valid",
    )


def workshop_consistency(visits: DataFrame, files: DataFrame, workshops: DataFrame) -> DataFrame:
    """Per branch: cleaned visit lines, location text naming another branch, and
    visits dated before opening or after closing.

    Lines are counted per upload, location text and day before they meet the upload log.
    """
    counts = visits.groupBy("file_id", "Workshop_Location", F.to_date("Date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    tagged = counts.join(files.select("file_id", "workshop_code"), "file_id")
    # Twelve branches, fixed: safe to broadcast.
    joined = tagged.join(F.broadcast(workshops), "workshop_code")

    def lines(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")))

    per_branch = joined.groupBy("workshop_code").agg(
        F.sum("_n").alias("lines"),
        lines(F.col("Workshop_Location") != F.lower("location_name")).alias("location_mismatches"),
        lines(F.col("_day") < F.col("opened_on")).alias("before_opening"),
        lines(F.col("_day") > F.col("closed_on")).alias("after_closing"),
    )
    return (
        workshops.select("workshop_code")
        .join(per_branch, "workshop_code", "left")
        .select(
            "workshop_code",
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in ("lines", "location_mismatches", "before_opening", "after_closing")
            ],
        )
    )


PRECEDENCE = ["_period_end", "_file_received_at", "file_id", "line_no"]


def with_precedence(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of known uploads with a job card, tagged with their file's period end
    and arrival (the precedence of a version)."""
    meta = files.select(
        "file_id", F.col("period_end").alias("_period_end"), F.col("received_at").alias("_file_received_at")
    )
    return lines.where(F.col("Job_Card_No").isNotNull()).join(meta, "file_id")


def current_versions(tagged: DataFrame, key: str = "Job_Card_No") -> DataFrame:
    """One row per ``key``: the version with the latest period end, then later file
    arrival, larger file id and larger line number."""
    cols = [c for c in tagged.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(*PRECEDENCE))
    return tagged.groupBy(key).agg(best.alias("_v")).select(key, "_v.*").select(*tagged.columns)


def upsert_versions(current: DataFrame | None, incoming: DataFrame, key: str = "Job_Card_No") -> DataFrame:
    """Merges incoming tagged lines into the current table by the same precedence."""
    merged = incoming if current is None else current.unionByName(incoming)
    return current_versions(merged, key)


def visit_columns(df: DataFrame) -> DataFrame:
    return df.select("file_id", "line_no", "received_at", *VISIT_TEXT_COLUMNS)
