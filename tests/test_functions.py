"""Cell parsers on hand-made cells, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicebay.functions.parsing import parse_flag, parse_money, parse_plain_number, parse_visit_date
from servicebay.functions.text import normalize_category, normalize_header, normalize_header_name, null_missing_tokens


def _apply(spark, fn, values, out_type="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_missing_tokens_exact(spark):
    cells = ["", "NA", "N/A", "n/a", "NaN", "-nan", "None", "<NA>", "#N/A N/A", "-1.#QNAN", " NA", "na", "none", "x"]
    assert _apply(spark, null_missing_tokens, cells) == [None] * 10 + [" NA", "na", "none", "x"]


def test_headers():
    assert normalize_header_name(" Service Cost ") == "Service_Cost"
    assert normalize_header_name("Return Visit?") == "Return_Visit"
    assert normalize_header_name("Return Visit ?") == "Return_Visit_"


def test_header_column(spark):
    cells = [" Service Cost ", "Return Visit?", "Return Visit ?", "RATING", "\tDate ", None]
    assert _apply(spark, normalize_header, cells) == [
        "Service_Cost",
        "Return_Visit",
        "Return_Visit_",
        "RATING",
        "Date",
        None,
    ]


def test_dates(spark):
    cells = [
        "03/04/2024",
        "3/4/2024",
        "2024-04-03",
        "3-4-2024 7:05",
        "03/04/2024 23:59",
        "31/02/2024",
        "00/00/0000",
        "soon",
        "TBD",
        " 03/04/2024",
        "03/04/2024 24:00",
        "2024/04/03",
        None,
    ]
    got = _apply(spark, parse_visit_date, cells)
    d = dt.datetime
    assert got == [
        d(2024, 4, 3),
        d(2024, 4, 3),
        d(2024, 4, 3),
        d(2024, 4, 3, 7, 5),
        d(2024, 4, 3, 23, 59),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_dates_single_layout(spark):
    got = _apply(spark, lambda c: parse_visit_date(c, ["d/M/yyyy"]), ["03/04/2024", "2024-04-03"])
    assert got == [dt.datetime(2024, 4, 3), None]


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("30k", 30000.0),
        ("30 k", 30000.0),
        ("5,000", 5000.0),
        ("5000 naira", 5000.0),
        ("₦2.5M", 2500000.0),
        (".5k", 500.0),
        ("₦45,000", 45000.0),
        ("45.5 K", 45500.0),
        ("1.2M", 1200000.0),
        ("$45,000", 45000.0),
        ("10k-15k", 10000.0),
        ("20 min", 20000000.0),
        ("1e3", 1.0),
        ("45.", 45.0),
        (" 45k\t", 45000.0),
        ("N/A", None),
        ("free", None),
        ("-500", None),
        ("NGN 5000", None),
        ("$ 40", None),
        ("1.2.3", None),
        ("none", None),
        (".", None),
        ("١٢٣", None),  # Arabic-Indic digits, made up for the test: only ASCII digits count
        (None, None),
    ],
)
def test_money(spark, cell, expected):
    assert _apply(spark, parse_money, [cell]) == [expected]


def test_measures(spark):
    cells = ["4", "4.5", "-1", "1e3", "45.0", " 7 ", "1e2", ".5", "five", "5d", "1,000", "inf", "NaN", "1_000", "4 stars", "1e999"]
    assert _apply(spark, parse_plain_number, cells) == [
        4.0,
        4.5,
        -1.0,
        1000.0,
        45.0,
        7.0,
        100.0,
        0.5,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_categories(spark):
    cells = [" Oil\tCHANGE ", "oil chnage", "  ", "N/a", "Null", "na", "NONE", "In  Stock", "-NaN", None]
    assert _apply(spark, normalize_category, cells) == [
        "oil change",
        "oil chnage",
        None,
        None,
        None,
        "na",
        "none",
        "in stock",
        None,
        None,
    ]


def test_flags(spark):
    cells = ["Yes", " y ", "TRUE", "1", "No", "n", "false", "0", "n/a", "maybe", "1.0", "", " YES\t", None]
    assert _apply(spark, parse_flag, cells) == [1, 1, 1, 1, 0, 0, 0, 0, None, None, None, None, 1, None]
