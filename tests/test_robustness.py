"""Cells, amounts and tables that once could stop a job or drop data unnoticed.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from nine_visits import nine_visits
from servicebay.functions.parsing import parse_money, parse_visit_date
from servicebay.operators.customers import customer_profile, whole_days
from servicebay.operators.ordering import average_percentile_rank
from servicebay.operators.reports import rating_distribution, service_history, service_type_list
from servicebay.operators.segments import approx_percentile_ranks, percentile_ranks, segment_summary
from servicebay.plans.cleaning_sql import CLEANED_VISITS_SQL
from servicebay.plans.incremental import incremental_clean_load
from servicebay.plans.inputs import cleaned_visits
from servicebay.plans.oracle import compare_rows, duckdb_rows
from servicebay.schema import SEGMENT_SCHEMA
from servicebay.sources.csv import parse_csv_files, read_visit_csv


@pytest.mark.parametrize("ending", ["\n", "\r", " ", "\u0085"])
def test_date_with_a_line_end_is_not_a_date(spark, ending):
    df = spark.createDataFrame([(f"03/04/2024{ending}",), ("03/04/2024",)], "cell string")
    assert [r[0] for r in df.select(parse_visit_date("cell")).collect()] == [None, dt.datetime(2024, 4, 3)]


def test_money_beyond_a_double_is_null(spark):
    df = spark.createDataFrame([("9" * 400,), ("45k",)], "cell string")
    assert [r[0] for r in df.select(parse_money("cell")).collect()] == [None, 45_000.0]


@pytest.mark.parametrize(
    ("costs", "total"), [([100.0, 200.0, 1e25], 1e25 + 300), ([0.00004] * 3, 0.00012), ([1e-14, 1.0], 1.0 + 1e-14)]
)
def test_spend_keeps_very_large_and_very_small_amounts(spark, costs, total):
    visits = nine_visits(spark).limit(1).drop("Service_Cost")
    visits = visits.withColumn("Service_Cost", F.explode(F.array(*[F.lit(c) for c in costs])))
    assert customer_profile(visits).first()["total_spend"] == pytest.approx(total, rel=1e-15)


def test_days_do_not_depend_on_clock_changes(spark):
    # 23.5 hours across the night in which New York's clocks go forward.
    times = [(dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 10, 11, 30))]
    df = spark.createDataFrame(times, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(whole_days(F.col("a"), F.col("b"))).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tier_summary_without_revenue(spark):
    row = dict.fromkeys(SEGMENT_SCHEMA.names) | {"Customer_ID": "A", "total_visits": 1, "total_spend": 0.0, "ltv_tier": "Low value"}
    summary = segment_summary(spark.createDataFrame([tuple(row.values())], SEGMENT_SCHEMA)).first()
    assert (summary["total_revenue"], summary["revenue_share_pct"]) == (0.0, None)


def test_ranks_over_many_ranges_with_one_hot_value(spark):
    values = [float(i) for i in range(3000)] + [500.5] * 3000
    df = spark.createDataFrame(list(enumerate(values)), "id long, value double")
    ranked = average_percentile_rank(df, "value", "rank", hot_rows=100, rows_per_bucket=10).collect()
    assert len(ranked) == 6000
    got = {r["value"]: r["rank"] for r in ranked}
    assert got[500.0] == 501 / 6000 and got[501.0] == 3502 / 6000 and got[2999.0] == 1.0
    assert got[500.5] == (501 + 3001 / 2 - 0.5 + 0.5) / 6000


def test_approximate_ranks_are_close(spark):
    rows = [(i, float(i * i % 1009), i % 7) for i in range(2000)]
    features = spark.createDataFrame(rows, "id long, total_spend double, total_visits long")
    exact = {r["id"]: r for r in percentile_ranks(features).collect()}
    for r in approx_percentile_ranks(features).collect():
        assert r["spend_rank"] == pytest.approx(exact[r["id"]]["spend_rank"], abs=0.005)
        assert r["visits_rank"] == pytest.approx(exact[r["id"]]["visits_rank"], abs=0.005)


def test_lines_that_land_late_are_loaded(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/visit_records.parquet")
    one = lines.agg(F.min(F.struct("file_id", "line_no")).alias("k")).first()["k"]
    late = (F.col("file_id") == one["file_id"]) & (F.col("line_no") == one["line_no"])
    data, state = str(tmp_path / "data"), str(tmp_path / "state")
    lines.where(~late).write.parquet(f"{data}/visit_records.parquet")
    first = incremental_clean_load(spark, data, state_dir=state).count()
    lines.where(late).write.mode("append").parquet(f"{data}/visit_records.parquet")
    final = incremental_clean_load(spark, data, state_dir=state).collect()
    _, expected = duckdb_rows(CLEANED_VISITS_SQL, small_dir)
    assert first <= len(final) and compare_rows(final, expected) == []
    assert incremental_clean_load(spark, data, state_dir=state).count() == len(final)


def test_without_numeric_columns_no_medians_are_taken(spark, small_dir):
    visits = cleaned_visits(spark, small_dir, ["Date"])
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Customer_ID:string,Date:string>" in plan
    assert set(visits.columns) == {"Customer_ID", "Date"}


def test_csv_note_with_a_line_break_is_one_record(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('Customer_ID,Mechanic Notes\nC-1,"two\nlines"\nC-2,one\n')
    assert [tuple(r) for r in read_visit_csv(spark, str(path)).collect()] == [("C-1", "two\nlines"), ("C-2", "one")]


def test_csv_files_with_their_own_headers(spark):
    content = '﻿ Return Visit? ,DATE,Bay No,Date\r\nyes,"1/2/2025",4,x,extra\r\n\r\n"a ""b"", c\r\nd",N/A\r\n'
    files = spark.createDataFrame([(7, content), (8, ""), (9, None)], "upload_id long, content string")
    rows = parse_csv_files(files, columns=["Date", "Return_Visit", "Rating"]).orderBy("record_no").collect()
    assert [tuple(r)[:5] for r in rows] == [
        (7, 1, "1/2/2025", "yes", None),
        (7, 2, None, 'a "b", c\r\nd', None),
    ]
    assert [tuple(c) for c in rows[0]["other_cells"]] == [("Bay_No", "4"), ("Date", "x"), (None, "extra")]
    assert [tuple(c) for c in rows[1]["other_cells"]] == [("Bay_No", None), ("Date", None)]


def test_small_reports_on_nine_visits(spark):
    visits = nine_visits(spark).withColumn("Rating", F.when(F.col("line_no") < 6, 4.0).when(F.col("line_no") < 9, 2.5))
    assert [tuple(r) for r in rating_distribution(visits).collect()] == [(2.5, 3), (4.0, 5)]
    assert sorted(tuple(r) for r in service_type_list(visits).collect()) == [("brake", 1), ("oil", 2)]
    days = [(r["Date"].day, r["visits"]) for r in service_history(visits, "oil").collect()]
    assert days == [(1, 2), (3, 2), (6, 1)]


def test_intermediate_tables_end_with_the_application(tmp_path):
    code = (
        "from pyspark.sql import SparkSession\n"
        "from servicebay.session import materialize\n"
        "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.checkpoint.dir', '{tmp_path}').getOrCreate()\n"
        "print('rows', materialize(s.range(3)).count())\n"
        "s.stop()\n"
    )
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, cwd=os.getcwd())
    assert "rows 3" in done.stdout
    assert [name for _, _, names in os.walk(tmp_path) for name in names if name.endswith(".parquet")] == []


def test_churn_backtest_rows_look_back_and_ahead(spark):
    from servicebay.plans.backtest_jobs import churn_rows_at

    cut = F.lit(dt.datetime(2024, 1, 3)).cast("timestamp_ntz")
    rows = churn_rows_at(nine_visits(spark), cut, F.lit(5)).collect()
    # Visits by the 3rd: A twice, B, C and E once; by the 8th B and E have come back, A only on the 9th.
    assert {r["Customer_ID"]: (r["features"][0], r["churned"]) for r in rows} == {
        "A": (2.0, 1),
        "B": (1.0, 0),
        "C": (1.0, 1),
        "E": (1.0, 0),
    }


def test_score_drift_between_the_last_two_runs(spark):
    from servicebay.operators.reports import score_drift

    days = [dt.date(2024, m, 1) for m in (1, 2, 3)]
    scores = [(1, days[0], "A", 0.9), (2, days[1], "A", 0.1), (3, days[1], "B", 0.2), (4, days[1], "B", 0.5)]
    scores += [(5, days[2], "A", 0.8), (6, days[2], "B", 0.5), (7, days[2], "B", None), (8, days[2], "X", 0.5)]
    table = spark.createDataFrame(scores, "score_id long, scored_on date, Customer_ID string, churn_probability double")
    segments = spark.createDataFrame([("A", "Low value"), ("B", "Low value")], "Customer_ID string, ltv_tier string")
    got = {(r["ltv_tier"], r["risk_tier"]): tuple(r)[2:] for r in score_drift(table, segments).collect()}
    assert len(got) == 9
    assert got["Low value", "Low risk"] == (1, 0, 0.5, 0.0, 0.5)
    assert got["Low value", "High risk"] == (0, 1, 0.0, 0.5, 0.5)
    assert got["High value", "Low risk"] == (0, 0, None, None, None)
