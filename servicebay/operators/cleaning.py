"""Cleaning of landed visit lines into typed visit records.

One projection parses every column, one filter drops lines without a readable
visit date or customer, and the exact medians of the six numeric columns, taken
over the kept lines, fill their nulls.  Repeated lines are kept: each landed line
is a visit for the reports that count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (
    date_fields,
    date_from_fields,
    money_from_text,
    money_text,
    parse_flag,
    parse_plain_number,
    parse_visit_date,
)
from ..functions.text import normalize_category, null_missing_tokens
from ..schema import (
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
)
from ..session import materialize
from .ordering import order_statistics

def parse_columns(visits: DataFrame, date_layouts: list[str] | None = None) -> DataFrame:
    """Gives every known column its type; unknown columns pass through unchanged.

    The input holds text cells with missing-value tokens already null.  Column
    roles follow :mod:`servicebay.schema`; a role column that is absent is skipped.
    Dates and money are parsed in two projections (text fields first, values
    second) so each regular expression runs once per cell.  The twelve category
    and eight flag columns are each normalised by one ``transform`` over an array
    of the row's cells, which keeps the generated code of the stage small enough
    for the JIT compiler.
    """
    cats = [c for c in CATEGORY_COLUMNS if c in visits.columns]
    flags = [c for c in FLAG_COLUMNS if c in visits.columns]
    prepared, final = [], []
    for c in visits.columns:
        if c in DATE_COLUMNS:
            prepared.append(date_fields(c, date_layouts).alias(c))
            final.append(date_from_fields(F.col(c)).alias(c))
        elif c in MONEY_COLUMNS:
            prepared.append(money_text(c).alias(c))
            final.append(money_from_text(F.col(c)).alias(c))
        elif c in MEASURE_COLUMNS:
            prepared.append(parse_plain_number(c).alias(c))
            final.append(F.col(c))
        elif c in cats:
            final.append(F.col("_cats")[cats.index(c)].alias(c))
        elif c in flags:
            final.append(F.col("_flags")[flags.index(c)].alias(c))
        else:
            prepared.append(F.col(c))
            final.append(F.col(c))
    if cats:
        prepared.append(F.transform(F.array(*cats), normalize_category).alias("_cats"))
    if flags:
        prepared.append(F.transform(F.array(*flags), parse_flag).alias("_flags"))
    return visits.select(*prepared).select(*final)


def keep_keyed(parsed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drops rows lacking any key (by default the visit date or the customer)."""
    return parsed.dropna(how="any", subset=keys or ["Date", "Customer_ID"])


def rejected_lines(raw: DataFrame, date_layouts: list[str] | None = None) -> DataFrame:
    """Landed lines that cleaning drops, with the reason, cells exactly as landed.

    ``raw`` holds the lines as stored (before missing tokens), so the quarantine
    keeps what the branch sent.  Together with :func:`keep_keyed` every line is
    accounted for once.
    """
    no_date = parse_visit_date(null_missing_tokens("Date"), date_layouts).isNull()
    no_customer = null_missing_tokens("Customer_ID").isNull()
    reason = (
        F.when(no_date & no_customer, F.lit("missing_both"))
        .when(no_date, F.lit("missing_date"))
        .when(no_customer, F.lit("missing_customer"))
    )
    return raw.select(
        "file_id",
        "line_no",
        reason.alias("reason"),
        F.col("Date").alias("raw_date"),
        F.col("Customer_ID").alias("raw_customer_id"),
    ).where(F.col("reason").isNotNull())


def numeric_medians(kept: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact median and null count of each numeric column over the kept rows.

    The columns are stacked into one long (column_name, value) table and counted
    per distinct value, nulls included, in a single pass; that small table is
    stored once and serves both the null counts and the distributed
    order-statistics pass for all six medians.
    """
    cols = [c for c in (columns or NUMERIC_COLUMNS) if c in kept.columns]
    stacked = kept.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    counts = materialize(stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    stats = order_statistics(
        counts,
        "value",
        {"_lo": lambda m: F.floor((m - 1) / 2), "_hi": lambda m: F.ceil((m - 1) / 2)},
        group=["column_name"],
        counted="n",
    ).select("column_name", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))
    filled = counts.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("filled")
    )
    names = kept.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    return (
        names.join(filled, "column_name", "left")
        .join(stats, "column_name", "left")
        .orderBy("_ord")
        .select("column_name", F.col("median").cast("double"), F.coalesce(F.col("filled"), F.lit(0)).cast("long").alias("filled"))
    )


def impute_with(kept: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fills each numeric null with its column's median (literals in the plan)."""
    out = []
    for c in kept.columns:
        if c in medians and medians[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(float(medians[c]))).alias(c))
        else:
            out.append(F.col(c))
    return kept.select(*out)


def collect_medians(medians: DataFrame) -> dict[str, float | None]:
    """The six medians as a dict: one small row per column, safe to collect."""
    return {r["column_name"]: r["median"] for r in medians.collect()}


def clean_visits(visits: DataFrame, date_layouts: list[str] | None = None) -> DataFrame:
    """Parsed and key-filtered visits, before median imputation."""
    return keep_keyed(parse_columns(visits, date_layouts))


def clean_service_records(visits: DataFrame, date_layouts: list[str] | None = None) -> DataFrame:
    """Typed, cleaned visit records with numeric nulls filled by exact medians.

    ``visits``: landed lines as text with missing tokens null.  Runs one
    distributed median pass over the kept rows, then returns the lazy imputed plan.
    """
    kept = clean_visits(visits, date_layouts)
    medians = collect_medians(numeric_medians(kept))
    return impute_with(kept, medians).select(*[c for c in visits.columns if c in kept.columns])
