"""Model invariants and exact tree Shapley values."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from servicebay.operators.models import fit_classifier, fit_regressor, predict_probability, predict_regression
from servicebay.sources.models import load_model, save_model

SMALL_CHURN = dict(maxIter=5, stepSize=0.3, maxDepth=3, seed=42, minInstancesPerNode=5, maxBins=32)


@pytest.fixture(scope="module")
def churn_data(spark):
    rnd = np.random.default_rng(0)
    rows = []
    for i in range(600):
        x = rnd.normal(size=4)
        label = int(x[0] + 0.5 * x[1] > 0.2)
        rows.append((f"C-{i:09d}", [float(v) for v in x], label))
    return spark.createDataFrame(rows, "Customer_ID string, features array<double>, label int")


@pytest.fixture(scope="module")
def churn_model(spark, churn_data, tmp_path_factory):
    model = fit_classifier(churn_data, SMALL_CHURN)
    path = str(tmp_path_factory.mktemp("models") / "churn")
    save_model(spark, model, "classification", ["a", "b", "c", "d"], path)
    return model, path


def test_probabilities_and_reload(spark, churn_data, churn_model):
    model, path = churn_model
    first = predict_probability(model, churn_data).select("Customer_ID", "churn_probability", "predicted")
    back, kind, features, _ = load_model(spark, path)
    assert kind == "classification" and features == ["a", "b", "c", "d"]
    second = predict_probability(back, churn_data).select("Customer_ID", F.col("churn_probability").alias("p2"))
    joined = first.join(second, "Customer_ID")
    assert joined.where("churn_probability < 0 or churn_probability > 1").count() == 0
    assert joined.where("churn_probability != p2").count() == 0
    assert joined.where("predicted != cast(churn_probability > 0.5 as int)").count() == 0


def _log_odds(model, spark, x):
    df = spark.createDataFrame([(str(i), [float(v) for v in row]) for i, row in enumerate(x)], "Customer_ID string, features array<double>")
    probs = [r["churn_probability"] for r in predict_probability(model, df).orderBy(F.col("Customer_ID").cast("int")).collect()]
    return np.array([math.log(p / (1 - p)) for p in probs])


def _tree_value(tree, node, x, subset):
    """Path-dependent expectation of one tree given the features in ``subset``."""
    n = tree[node]
    if n["leftChild"] < 0:
        return n["prediction"]
    f = n["split"]["featureIndex"]
    thr = n["split"]["leftCategoriesOrThreshold"][0]
    left, right = tree[n["leftChild"]], tree[n["rightChild"]]
    if f in subset:
        return _tree_value(tree, left["id"] if x[f] <= thr else right["id"], x, subset)
    cover = n["rawCount"]
    return (left["rawCount"] * _tree_value(tree, left["id"], x, subset) + right["rawCount"] * _tree_value(tree, right["id"], x, subset)) / cover


def test_demand_model_learns_weekday_signal(spark):
    rows = []
    for day in range(700):
        dow = day % 7
        count = 5.0 if dow >= 5 else 1.0
        rows.append(([float(dow), float(day % 28 + 1), float(day // 28 % 12 + 1), float(dow >= 5), count, count], count))
    df = spark.createDataFrame(rows, "features array<double>, label double")
    model = fit_regressor(df, dict(maxIter=10, stepSize=0.3, maxDepth=3, seed=42, minInstancesPerNode=5, maxBins=32))
    pred = {r["features"][3]: r["raw_prediction"] for r in predict_regression(model, df).select("features", "raw_prediction").collect()}
    assert pred[1.0] > pred[0.0] + 2


class _OneMore:
    """Stands in for a fitted model: predicts yesterday's count plus one."""

    def copy(self):
        return self

    setFeaturesCol = setPredictionCol = lambda self, name: self

    def transform(self, df):
        return df.withColumn("_pred", vector_to_array("_vec")[4] + 1)


def test_forecasts_feed_the_next_day(spark):
    from servicebay.operators.models import forecast_ahead, forecast_from

    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = [(day, kind, first + i, float(first + i - 1)) for kind, first in (("a", 5), ("b", 0)) for i, day in enumerate(days)]
    series = spark.createDataFrame(rows, "Date date, Service_Type string, Service_Count long, lag_1 double")
    ahead = {(r["Service_Type"], r["horizon"]): r["prediction"] for r in forecast_ahead(_OneMore(), ["a", "b"], series, 3).collect()}
    assert ahead == {("a", 1): 8, ("a", 2): 9, ("a", 3): 10, ("b", 1): 3, ("b", 2): 4, ("b", 3): 5}
    # The span's first day, the 1st, is an origin too; its count is the lag of the 2nd.
    found = forecast_from(_OneMore(), ["a", "b"], series, F.col("Date") == dt.date(2024, 1, 1), 2).collect()
    assert {(r["Service_Type"], r["Date"].day, r["prediction"]) for r in found} == {("a", 2, 5), ("a", 3, 6), ("b", 2, 0), ("b", 3, 1)}


def test_recursive_forecast_shape(spark, small_dir):
    from servicebay.operators.models import forecast_ahead
    from servicebay.plans.model_jobs import demand_inputs
    from servicebay.plans.inputs import series_table

    rows, vocabulary = demand_inputs(spark, small_dir)
    model = fit_regressor(rows.where(~F.col("is_test")), dict(maxIter=3, stepSize=0.3, maxDepth=3, seed=42, minInstancesPerNode=20, maxBins=32))
    series = series_table(spark, small_dir)
    last = series.agg(F.max("Date")).first()[0]
    out = forecast_ahead(model, vocabulary, series, horizon=7).collect()
    assert len(out) == 7 * len(vocabulary)
    assert {(r["Date"] - last).days for r in out} == set(range(1, 8))
    assert all(r["horizon"] == (r["Date"] - last).days and r["prediction"] >= 0 for r in out)
