"""Demand series, splits and evaluation metrics on hand-worked inputs."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from servicebay.operators.metrics import (
    baseline_comparison,
    classification_report,
    confusion_matrix,
    regression_metrics,
    risk_tier,
    roc_auc,
    roc_curve,
)
from servicebay.operators.timeseries import (
    collect_vocabulary,
    daily_type_counts,
    demand_features,
    demand_series,
    fill_calendar_gaps,
    time_split,
    type_vocabulary,
)

from nine_visits import nine_visits


def test_demand_series_nine_visits(spark):
    series = demand_series(nine_visits(spark))
    rows = {(r["Date"].day, r["Service_Type"]): r for r in series.collect()}
    assert len(rows) == 16
    oil_counts = [rows[(d, "oil")]["Service_Count"] for d in range(2, 10)]
    brake_counts = [rows[(d, "brake")]["Service_Count"] for d in range(2, 10)]
    assert oil_counts == [0, 2, 0, 0, 1, 0, 0, 0]
    assert brake_counts == [1, 0, 0, 0, 0, 1, 0, 1]
    assert [rows[(d, "oil")]["lag_1"] for d in range(2, 10)] == [2, 0, 2, 0, 0, 1, 0, 0]
    oil_roll = [Fraction(rows[(d, "oil")]["rolling_7"]).limit_denominator(100) for d in range(2, 10)]
    assert oil_roll == [2, 1, Fraction(4, 3), 1, Fraction(4, 5), Fraction(5, 6), Fraction(5, 7), Fraction(3, 7)]
    brake_roll = [Fraction(rows[(d, "brake")]["rolling_7"]).limit_denominator(100) for d in range(2, 10)]
    assert brake_roll == [0, Fraction(1, 2), Fraction(1, 3), Fraction(1, 4), Fraction(1, 5), Fraction(1, 6), Fraction(2, 7), Fraction(2, 7)]
    assert [rows[(d, "oil")]["day_of_week"] for d in range(2, 10)] == [1, 2, 3, 4, 5, 6, 0, 1]
    assert rows[(6, "oil")]["is_weekend"] == 1 and rows[(8, "oil")]["is_weekend"] == 0


def test_grid_is_dense_and_preserves_counts(spark):
    visits = nine_visits(spark)
    grid = fill_calendar_gaps(daily_type_counts(visits))
    assert grid.count() == 9 * 2
    assert grid.agg(F.sum("Service_Count")).first()[0] == 8


def test_time_split_cut(spark):
    split = time_split(demand_series(nine_visits(spark)))
    cut = {r["cut_date"] for r in split.collect()}
    assert cut == {dt.date(2024, 1, 8)}
    assert split.where("is_test").count() == 2


def test_vocabulary_and_features(spark):
    series = demand_series(nine_visits(spark))
    vocab = collect_vocabulary(type_vocabulary(series))
    assert vocab == ["brake", "oil"]
    row = demand_features(series, vocab).where("Service_Type = 'oil'").orderBy("Date").first()
    assert row["features"][-2:] == [0.0, 1.0] and len(row["features"]) == 8


def test_regression_and_baseline(spark):
    df = spark.createDataFrame([(0, -0.5), (0, 0.5), (0, 0.0), (3, 2.0)], "y int, p double")
    raw = regression_metrics(df, "y", "p").first()
    assert raw["mae"] == pytest.approx(0.5)
    clipped = df.withColumn("p", F.greatest("p", F.lit(0.0)))
    c = regression_metrics(clipped, "y", "p").first()
    assert c["mae"] == pytest.approx(0.375) and c["rmse"] == pytest.approx(0.3125**0.5)
    b = baseline_comparison(clipped, "y", "p").first()
    assert b["baseline_mae"] == pytest.approx(0.75)
    assert b["baseline_mae_exact"] == pytest.approx(1.125)
    assert b["improvement_pct"] == pytest.approx(50.0)


@pytest.fixture(scope="module")
def scored(spark):
    rows = list(zip(range(6), [0, 0, 1, 1, 0, 1], [0.0, 0.4, 0.4, 0.7, 0.8, 0.9]))
    return spark.createDataFrame(rows, "k int, y int, p double").withColumn("pred", (F.col("p") > 0.5).cast("int"))


def test_auc_and_curve(scored):
    row = roc_auc(scored, "y", "p", rows_per_bucket=2).first()
    assert row["auc"] == pytest.approx(13 / 18)
    curve = sorted(
        ((r["fpr"], r["tpr"]) for r in roc_curve(scored, "y", "p", rows_per_bucket=2).collect()),
    )
    expected = [(0, 0), (0, 1 / 3), (1 / 3, 1 / 3), (1 / 3, 2 / 3), (2 / 3, 1), (1, 1)]
    assert [x for point in curve for x in point] == pytest.approx([x for point in expected for x in point])


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "y int, p double")
    assert roc_auc(df, "y", "p").first()["auc"] is None


def test_confusion_and_report(scored):
    cells = {(r[0], r[1]): r[2] for r in confusion_matrix(scored, "y", "pred").collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    report = {r["label"]: r for r in classification_report(scored, "y", "pred").collect()}
    for label in ("0", "1", "macro avg", "weighted avg"):
        assert report[label]["precision"] == pytest.approx(2 / 3)
        assert report[label]["f1"] == pytest.approx(2 / 3)
    assert report["accuracy"]["f1"] == pytest.approx(2 / 3) and report["accuracy"]["precision"] is None


def test_risk_tiers(scored):
    tiers = [r[0] for r in scored.orderBy("k").select(risk_tier("p")).collect()]
    assert tiers == [None, "Low risk", "Low risk", "Medium risk", "High risk", "High risk"]
