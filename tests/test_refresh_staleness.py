"""Jobs that compare what is known now with an earlier state."""

from __future__ import annotations

from collections import Counter

from servicebay.plans import refresh_jobs
from servicebay.plans.csv_jobs import waiting_lines
from servicebay.plans.inputs import features_of_lines, visit_exports
from servicebay.operators.segments import segment_customers


def _segments(lines) -> dict:
    return {r["Customer_ID"]: r for r in segment_customers(features_of_lines(lines)).collect()}


def test_refresh_reports_changed_tiers_and_takes_each_upload_once(spark, small_dir):
    first = Counter(tuple(r) for r in refresh_jobs.refresh_customer_tiers(spark, small_dir).collect())
    again = Counter(tuple(r) for r in refresh_jobs.refresh_customer_tiers(spark, small_dir).collect())
    landed = visit_exports(spark, small_dir)
    waiting = waiting_lines(spark.read.parquet(f"{small_dir}/csv_exports.parquet"))
    before, after = _segments(landed), _segments(landed.unionByName(waiting.select(*landed.columns)))
    expected = Counter()
    for customer, new in after.items():
        old = before.get(customer)
        if old is None or old["ltv_tier"] != new["ltv_tier"]:
            visits = new["total_visits"] - old["total_visits"] if old else 0
            expected[customer, old and old["ltv_tier"], new["ltv_tier"], old and old["ltv_score"], new["ltv_score"], visits] += 1
    assert first == again == expected and expected


def test_uploads_of_a_later_day_form_a_second_batch(spark, small_dir, tmp_path):
    files = spark.read.parquet(f"{small_dir}/csv_exports.parquet")
    some = files.filter("upload_id % 2 = 0")
    assert refresh_jobs.take_in_uploads(some, str(tmp_path)).count() == waiting_lines(some).count()
    assert refresh_jobs.take_in_uploads(files, str(tmp_path)).count() == waiting_lines(files).count()
    assert refresh_jobs.take_in_uploads(files.limit(0), str(tmp_path)).count() == waiting_lines(files).count()
