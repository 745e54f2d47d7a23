"""Plan shape: no Python in the hot path, no single-task windows, pruned scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from servicebay.operators.ordering import prefix_sums, value_counts_ranked
from servicebay.plans import report_jobs
from servicebay.plans.inputs import features_table
from servicebay.plans.inputs import visit_exports
from servicebay.operators.cleaning import clean_visits
from servicebay.sources.exports import distinct_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_in_the_jvm(spark, small_dir):
    plan = _plan(clean_visits(visit_exports(spark, small_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    visits = clean_visits(visit_exports(spark, small_dir).select("Customer_ID", "Date", "Service_Cost"))
    read_schema = _plan(visits).split("ReadSchema:")[-1].split("\n")[0]
    assert "Service_Cost" in read_schema and "Mechanic_Notes" not in read_schema


def test_ranks_do_not_use_single_partition_windows(spark, small_dir):
    # Above one bucket of rows, every window runs per key range, never in one task.
    ranked = value_counts_ranked(features_table(spark, small_dir), "total_spend", rows_per_bucket=50)
    windows = [line for line in _plan(ranked).splitlines() if "Window [" in line]
    assert windows and all("windowspecdefinition(_bucket" in line for line in windows)


def test_reports_are_partial_aggregates(spark, small_dir):
    plan = _plan(report_jobs.monthly_visit_volume(spark, small_dir))
    assert "partial_count" in plan


def test_the_plan_does_not_grow_with_the_number_of_ranges(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("g"))
    few, many = (_plan(prefix_sums(rows, ["g", "id"], rows_per_bucket=n)) for n in (100, 1))
    assert abs(len(few) - len(many)) < 100


def test_repeated_lines_are_dropped_without_sorting_the_scan(spark):
    lines = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "a")], "file_id long, line_no int, note string")
    before_exchange = _plan(distinct_lines(lines)).split("Exchange", 1)[1]
    assert "Sort" not in before_exchange
    assert sorted(tuple(r) for r in distinct_lines(lines).collect()) == [(1, 1, "a"), (1, 2, "a")]
