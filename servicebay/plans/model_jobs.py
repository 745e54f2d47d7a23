"""Jobs that train, save, reload, score, evaluate and explain the two models.

Models are saved under the stage folder of the input data with their ordered
feature lists.  Jobs that only need a model load the saved one and train it only
when none exists, so a session fits each model once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import (
    baseline_comparison,
    classification_report,
    confusion_matrix,
    regression_metrics,
    roc_auc,
    roc_curve,
)
from ..operators.models import (
    clipped,
    fit_classifier,
    fit_regressor,
    forecast_ahead,
    predict_probability,
    predict_regression,
)
from ..operators.reports import customer_360 as customer_360_of
from ..operators.reports import top_churn_risk
from ..operators.splits import stratified_split
from ..operators.timeseries import collect_vocabulary, demand_features, feature_names, time_split, type_vocabulary
from ..operators.treeshap import build_explainer, explain
from ..schema import CHURN_FEATURES
from ..session import materialize, stage_path
from ..sources.models import load_model, model_exists, save_model
from ..sources.stage import write_stage_table
from .inputs import features_table, segments_table, series_table


# ---------------------------------------------------------------- demand model


def demand_inputs(spark: SparkSession, data_dir: str):
    """(feature rows with ``is_test``, vocabulary) for the demand model, materialized."""
    series = series_table(spark, data_dir)
    vocabulary = collect_vocabulary(type_vocabulary(series))
    rows = demand_features(time_split(series), vocabulary, extra=("Service_Count", "is_test"))
    return materialize(rows), vocabulary


def _demand_path(spark: SparkSession, data_dir: str) -> str:
    return stage_path(spark, data_dir, "models/demand")


# Models fitted by this application, by the place they were saved at.
_FITTED: dict[tuple[str, str], object] = {}


def _remember(spark: SparkSession, path: str, model):
    _FITTED[spark.sparkContext.applicationId, path] = model
    return model


def _original(spark: SparkSession, path: str):
    """The model saved at ``path`` as it was before saving, if this application fitted it."""
    return _FITTED.get((spark.sparkContext.applicationId, path))


def fit_demand_model(spark: SparkSession, data_dir: str, params: dict | None = None):
    """Fits on the training days and saves the model with its feature list."""
    rows, vocabulary = demand_inputs(spark, data_dir)
    model = _remember(spark, _demand_path(spark, data_dir), fit_regressor(rows.where(~F.col("is_test")), params))
    save_model(spark, model, "regression", feature_names(vocabulary), _demand_path(spark, data_dir), vocabulary)
    return model, rows, vocabulary


def demand_model(spark: SparkSession, data_dir: str):
    """The saved demand model (fitted first if none is saved) and its inputs."""
    path = _demand_path(spark, data_dir)
    if not model_exists(spark, path):
        return fit_demand_model(spark, data_dir)
    model, _, _, vocabulary = load_model(spark, path)
    series = series_table(spark, data_dir)
    rows = materialize(demand_features(time_split(series), vocabulary, extra=("Service_Count", "is_test")))
    return model, rows, vocabulary


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the demand regressor and reports unclipped hold-out RMSE and MAE."""
    model, rows, _ = fit_demand_model(spark, data_dir)
    test = predict_regression(model, rows.where(F.col("is_test")))
    metrics = regression_metrics(test, "label", "raw_prediction")
    train_rows = rows.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar()
    return metrics.select(
        train_rows.alias("train_rows"), F.col("rows").alias("test_rows"), "rmse", "mae"
    )


def _demand_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows, _ = demand_model(spark, data_dir)
    test = predict_regression(model, rows.where(F.col("is_test")))
    return test.select("Date", "Service_Type", "Service_Count", clipped(F.col("raw_prediction")).alias("prediction"))


def predict_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out days with the saved model's prediction, floored at zero."""
    return _demand_predictions(spark, data_dir)


def actual_vs_predicted_rows(predictions: DataFrame, n: int = 60) -> DataFrame:
    """The first ``n`` hold-out rows by (type, date) with a 0-based index."""
    first = predictions.orderBy("Service_Type", "Date").limit(n)
    # At most n rows remain, so a global window over them is cheap.
    w = Window.orderBy("Service_Type", "Date")
    return first.select(
        (F.row_number().over(w) - 1).cast("int").alias("idx"),
        "Date",
        "Service_Type",
        F.col("Service_Count").alias("actual"),
        F.col("prediction").alias("predicted"),
    )


def demand_error_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the saved demand model per service type, beside the type's mean count."""
    error = F.col("prediction") - F.col("Service_Count")
    return _demand_predictions(spark, data_dir).groupBy("Service_Type").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("Service_Count").alias("mean_count"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def write_top_churn_risk(spark: SparkSession, data_dir: str, scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest customers of ``scored``, written as the top churn-risk table."""
    path = stage_path(spark, data_dir, "top_churn_risk")
    write_stage_table(top_churn_risk(scored, k), path)
    return spark.read.parquet(path)


def evaluate_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped hold-out error against the mean baselines; writes the metrics table
    and the first 60 hold-out rows for the forecast chart."""
    preds = materialize(_demand_predictions(spark, data_dir))
    errors = regression_metrics(preds, "Service_Count", "prediction")
    base = baseline_comparison(preds, "Service_Count", "prediction")
    result = errors.select(F.col("rows").alias("test_rows"), "rmse", "mae").crossJoin(
        base.select("baseline_mae", "baseline_mae_exact", "improvement_pct")
    )
    write_stage_table(result, stage_path(spark, data_dir, "demand_metrics"))
    write_stage_table(actual_vs_predicted_rows(preds), stage_path(spark, data_dir, "actual_vs_predicted"))
    return spark.read.parquet(stage_path(spark, data_dir, "demand_metrics"))


def forecast_next_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven days past the data, each forecast feeding the next day's lag and mean."""
    model, _, vocabulary = demand_model(spark, data_dir)
    return forecast_ahead(model, vocabulary, series_table(spark, data_dir), horizon=7)


# ----------------------------------------------------------------- churn model


def churn_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: features array (nulls as 0), label and ``is_test``, materialized."""
    return churn_rows(features_table(spark, data_dir))


def churn_rows(feats: DataFrame) -> DataFrame:
    split = stratified_split(feats, "churned")
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CHURN_FEATURES])
    return materialize(
        split.select(
            "Customer_ID",
            vector.alias("features"),
            F.col("churned").alias("label"),
            "is_test",
            "total_spend",
            "total_visits",
            "avg_rating",
            "days_since_last_visit",
        )
    )


def _churn_path(spark: SparkSession, data_dir: str) -> str:
    return stage_path(spark, data_dir, "models/churn")


def fit_churn_model(spark: SparkSession, data_dir: str, params: dict | None = None):
    rows = churn_inputs(spark, data_dir)
    model = _remember(spark, _churn_path(spark, data_dir), fit_classifier(rows.where(~F.col("is_test")), params))
    save_model(spark, model, "classification", CHURN_FEATURES, _churn_path(spark, data_dir))
    return model, rows


def churn_model(spark: SparkSession, data_dir: str):
    path = _churn_path(spark, data_dir)
    if not model_exists(spark, path):
        return fit_churn_model(spark, data_dir)
    model, _, _, _ = load_model(spark, path)
    return model, churn_inputs(spark, data_dir)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the churn classifier on the training customers; reports hold-out AUC
    and accuracy and writes the hold-out class report."""
    model, rows = fit_churn_model(spark, data_dir)
    test = materialize(predict_probability(model, rows.where(F.col("is_test"))))
    write_stage_table(
        classification_report(test, "label", "predicted"), stage_path(spark, data_dir, "churn_holdout_report")
    )
    auc = roc_auc(test, "label", "churn_probability").select("positives", "auc")
    counts = test.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    train_rows = rows.where(~F.col("is_test")).agg(F.count(F.lit(1))).scalar()
    return counts.crossJoin(auc).select(
        train_rows.alias("train_rows"),
        "test_rows",
        F.col("positives").alias("positives_test"),
        "auc",
        "accuracy",
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = churn_model(spark, data_dir)
    return predict_probability(model, rows)


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability and predicted class."""
    return _scored(spark, data_dir).select(
        "Customer_ID", F.col("label").alias("churned"), "churn_probability", "predicted"
    )


def evaluate_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics over all customers; writes the top-10 risk list, confusion matrix
    and ROC points."""
    scored = materialize(_scored(spark, data_dir))
    write_stage_table(top_churn_risk(scored, 10), stage_path(spark, data_dir, "top_churn_risk"))
    write_stage_table(confusion_matrix(scored, "label", "predicted"), stage_path(spark, data_dir, "churn_confusion"))
    write_stage_table(roc_curve(scored, "label", "churn_probability"), stage_path(spark, data_dir, "churn_roc"))
    report = classification_report(scored, "label", "predicted")
    positive = report.where(F.col("label") == "1").select(
        F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"), F.col("f1").alias("f1_1")
    )
    accuracy = report.where(F.col("label") == "accuracy").select(F.col("f1").alias("accuracy"))
    auc = roc_auc(scored, "label", "churn_probability")
    return (
        auc.crossJoin(accuracy)
        .crossJoin(positive)
        .select(
            (F.col("positives") + F.col("negatives")).alias("customers"),
            "positives",
            "auc",
            "accuracy",
            "precision_1",
            "recall_1",
            "f1_1",
        )
    )


def explain_churn_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tree Shapley contributions (log-odds) of each feature for hold-out customers."""
    _, rows = churn_model(spark, data_dir)
    explainer = build_explainer(spark, f"{_churn_path(spark, data_dir)}/model", len(CHURN_FEATURES), scale=2.0)
    return explain(rows.where(F.col("is_test")), explainer, CHURN_FEATURES)


def rank_churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features by mean absolute contribution, rank 1 the largest."""
    means = explain_churn_contributions(spark, data_dir).groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution")
    )
    # One row per model feature (eleven): a global window over them is cheap.
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_360_of(segments_table(spark, data_dir), score_churn(spark, data_dir))


# ------------------------------------------------------------------ round trip


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves both models (replacing earlier copies), reloads them and counts rows
    whose reloaded prediction differs from the fitted model's.

    The originals are models that this application fitted, never reloaded copies, so a loss
    on saving shows; they are fitted here when there are none.
    """
    dpath = _demand_path(spark, data_dir)
    if _original(spark, dpath) is None:
        fit_demand_model(spark, data_dir)
    _, drows, vocabulary = demand_model(spark, data_dir)
    demand = _original(spark, dpath)
    save_model(spark, demand, "regression", feature_names(vocabulary), dpath, vocabulary)
    demand_back, _, dfeatures, _ = load_model(spark, dpath)
    dtest = drows.where(F.col("is_test"))
    before = predict_regression(demand, dtest).select("Date", "Service_Type", F.col("raw_prediction").alias("a"))
    after = predict_regression(demand_back, dtest).select("Date", "Service_Type", F.col("raw_prediction").alias("b"))
    dcmp = before.join(after, ["Date", "Service_Type"], "full").agg(
        F.count(F.lit(1)).alias("rows_compared"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("mismatches")
    )

    cpath = _churn_path(spark, data_dir)
    if _original(spark, cpath) is None:
        fit_churn_model(spark, data_dir)
    _, crows = churn_model(spark, data_dir)
    churn = _original(spark, cpath)
    save_model(spark, churn, "classification", CHURN_FEATURES, cpath)
    churn_back, _, cfeatures, _ = load_model(spark, cpath)
    c1 = predict_probability(churn, crows).select("Customer_ID", F.col("churn_probability").alias("a"))
    c2 = predict_probability(churn_back, crows).select("Customer_ID", F.col("churn_probability").alias("b"))
    ccmp = c1.join(c2, "Customer_ID", "full").agg(
        F.count(F.lit(1)).alias("rows_compared"), F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("mismatches")
    )
    return dcmp.select(
        F.lit("demand").alias("model"), F.array(*[F.lit(f) for f in dfeatures]).alias("features"), "*"
    ).unionByName(
        ccmp.select(F.lit("churn").alias("model"), F.array(*[F.lit(f) for f in cfeatures]).alias("features"), "*")
    )
