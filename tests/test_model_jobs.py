"""Predictions, evaluations and driver ranking of small saved models, worked out again from their rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from servicebay.plans import model_jobs
from servicebay.session import stage_path

SMALL = {"maxIter": 4, "maxDepth": 3}


@pytest.fixture(scope="module")
def demand(spark, small_dir):
    model_jobs.fit_demand_model(spark, small_dir, SMALL)
    rows = model_jobs.predict_demand(spark, small_dir).collect()
    return sorted(rows, key=lambda r: (r["Service_Type"], r["Date"]))


@pytest.fixture(scope="module")
def churn(spark, small_dir):
    model_jobs.fit_churn_model(spark, small_dir, SMALL)
    return model_jobs.score_churn(spark, small_dir).collect()


def _table(spark, data_dir, name):
    return spark.read.parquet(stage_path(spark, data_dir, name))


def test_predictions_are_those_of_the_saved_model_never_below_zero(spark, small_dir, demand):
    model, rows, _ = model_jobs.demand_model(spark, small_dir)
    test = [r for r in rows.collect() if r["is_test"]]
    expected = {(r["Date"], r["Service_Type"]): max(model.predict(Vectors.dense(list(r["features"]))), 0.0) for r in test}
    assert len(expected) == len(demand)
    assert {(r["Date"], r["Service_Type"]): r["prediction"] for r in demand} == pytest.approx(expected)


def test_demand_evaluation(spark, small_dir, demand):
    found = model_jobs.evaluate_demand_model(spark, small_dir).first().asDict()
    actual, predicted = (np.array([r[c] for r in demand], float) for c in ("Service_Count", "prediction"))
    mae, base = np.abs(actual - predicted).mean(), np.abs(actual - math.trunc(actual.mean())).mean()
    assert found == pytest.approx(
        {
            "test_rows": len(actual),
            "rmse": math.sqrt(((actual - predicted) ** 2).mean()),
            "mae": mae,
            "baseline_mae": base,
            "baseline_mae_exact": np.abs(actual - actual.mean()).mean(),
            "improvement_pct": (base - mae) / base * 100 if base else None,
        }
    )
    chart = _table(spark, small_dir, "actual_vs_predicted").orderBy("idx").collect()
    assert [tuple(r) for r in chart] == [
        (i, r["Date"], r["Service_Type"], r["Service_Count"], r["prediction"]) for i, r in enumerate(demand[:60])
    ]


def test_churn_evaluation(spark, small_dir, churn):
    found = model_jobs.evaluate_churn_model(spark, small_dir).first()
    good = [r["churn_probability"] for r in churn if r["churned"] == 0]
    left = [r["churn_probability"] for r in churn if r["churned"] == 1]
    cells = Counter((r["churned"], r["predicted"]) for r in churn)
    precision = cells[1, 1] / max(cells[1, 1] + cells[0, 1], 1)
    recall = cells[1, 1] / len(left)
    wins = sum((a > b) + (a == b) / 2 for a in left for b in good)
    assert (found["customers"], found["positives"]) == (len(churn), len(left))
    assert found["auc"] == pytest.approx(wins / len(left) / len(good))
    assert found["accuracy"] == pytest.approx((cells[0, 0] + cells[1, 1]) / len(churn))
    assert (found["precision_1"] or 0, found["recall_1"]) == (pytest.approx(precision), pytest.approx(recall))
    assert found["f1_1"] == pytest.approx(2 * precision * recall / (precision + recall) if precision + recall else 0)
    confusion = {(r["actual"], r["predicted"]): r["customers"] for r in _table(spark, small_dir, "churn_confusion").collect()}
    assert confusion == {(a, p): cells[a, p] for a in (0, 1) for p in (0, 1)}
    risky = [r["churn_probability"] for r in _table(spark, small_dir, "top_churn_risk").collect()]
    assert sorted(risky, reverse=True) == sorted((r["churn_probability"] for r in churn), reverse=True)[:10]
    assert _table(spark, small_dir, "churn_roc").count() == len({r["churn_probability"] for r in churn}) + 1


def test_drivers_are_ranked_by_mean_absolute_contribution(spark, small_dir, churn):
    sizes = defaultdict(list)
    for r in model_jobs.explain_churn_contributions(spark, small_dir).collect():
        sizes[r["feature"]].append(abs(r["contribution"]))
    means = {f: float(np.mean(v)) for f, v in sizes.items()}
    found = sorted(model_jobs.rank_churn_drivers(spark, small_dir).collect(), key=lambda r: r["rank"])
    assert {r["feature"]: r["mean_abs_contribution"] for r in found} == pytest.approx(means)
    assert [r["rank"] for r in found] == list(range(1, len(means) + 1))
    assert [(-r["mean_abs_contribution"], r["feature"]) for r in found] == sorted((-r["mean_abs_contribution"], r["feature"]) for r in found)
