"""Customer features, churn labels and value tiers on the nine hand-worked visits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from servicebay.operators.customers import churn_rate, customer_features, whole_days
from servicebay.operators.segments import (
    ltv_tier_counts,
    segment_customers,
    segment_listing,
    segment_summary,
    top_revenue_share,
)
from servicebay.session import materialize

from nine_visits import nine_visits


@pytest.fixture(scope="module")
def features(spark):
    return materialize(customer_features(nine_visits(spark)))


@pytest.fixture(scope="module")
def segments(spark, features):
    return materialize(segment_customers(features))


def test_profile_tenure_recency_churn(features):
    got = {r["Customer_ID"]: r for r in features.collect()}
    expect = {
        "A": (3, 600.0, 8, 0, 0),
        "B": (2, 200.0, 6, 2, 0),
        "C": (1, 200.0, 0, 7, 1),
        "D": (1, 50.0, 0, 3, 1),
        "E": (2, 500.0, 5, 1, 0),
    }
    for key, (visits, spend, tenure, recency, churned) in expect.items():
        r = got[key]
        assert (r["total_visits"], r["total_spend"], r["tenure_days"]) == (visits, spend, tenure)
        assert (r["days_since_last_visit"], r["churned"]) == (recency, churned)
    assert got["A"]["avg_rating"] is None and got["A"]["has_insurance"] is None


def test_churn_rate(features):
    row = churn_rate(features).first()
    assert (row["customers"], row["churned_customers"], row["churn_rate"]) == (5, 2, 0.4)


def test_whole_days_rounds_down(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(whole_days(F.col("a"), F.col("b")).alias("d")).first()["d"] == 0


def test_ltv_scores_and_tiers(segments):
    got = {r["Customer_ID"]: (round(r["ltv_score"], 10), r["ltv_tier"]) for r in segments.collect()}
    assert got == {
        "A": (1.0, "High value"),
        "B": (0.58, "Low value"),
        "C": (0.42, "Low value"),
        "D": (0.24, "Low value"),
        "E": (0.76, "Medium value"),
    }


def test_top_revenue_share(segments):
    row = top_revenue_share(segments).first()
    assert row["top_customers"] == 1
    assert row["share"] == pytest.approx(600 / 1550)


def test_tier_counts_and_summary(segments):
    assert [(r[0], r[1]) for r in ltv_tier_counts(segments).collect()] == [
        ("Low value", 3),
        ("Medium value", 1),
        ("High value", 1),
    ]
    shares = {r["ltv_tier"]: r["revenue_share_pct"] for r in segment_summary(segments).collect()}
    assert shares == {"High value": 38.7, "Low value": 29.0, "Medium value": 32.3}


def test_listing_order(segments):
    assert [r["Customer_ID"] for r in segment_listing(segments).collect()] == ["A", "E", "B", "C", "D"]


def test_all_null_spend_sums_to_zero(spark):
    visits = nine_visits(spark).withColumn("Service_Cost", F.lit(None).cast("double"))
    row = customer_features(visits).where(F.col("Customer_ID") == "A").first()
    assert row["total_spend"] == 0.0 and row["avg_service_cost"] is None
