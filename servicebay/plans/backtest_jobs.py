"""Tests of both models on what was known at an earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.customers import customer_features, date_bounds, whole_days
from ..operators.metrics import roc_auc
from ..operators.models import fit_classifier, forecast_from, predict_probability
from ..operators.timeseries import time_split
from ..schema import CHURN_FEATURES
from ..session import materialize, stage_path
from ..sources.models import save_model
from ..sources.stage import write_stage_table
from .inputs import PROFILE_COLUMNS, cleaned_visits, series_table
from .model_jobs import demand_model


def week_ahead_errors(forecasts: DataFrame, series: DataFrame, horizon: int = 7) -> DataFrame:
    """Error per day ahead; ``baseline_mae`` is that of always forecasting the mean count.

    ``forecasts`` has one row per origin, type and day ahead, few enough for one aggregation each.
    """
    pairs = materialize(forecasts.join(series.select("Date", "Service_Type", "Service_Count"), ["Date", "Service_Type"]))
    error = F.col("prediction") - F.col("Service_Count")
    errors = pairs.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("Service_Count").alias("mean_count"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    baseline = (
        pairs.join(errors.select("horizon", "mean_count"), "horizon")
        .groupBy("horizon")
        .agg(F.avg(F.abs(F.col("Service_Count") - F.col("mean_count"))).alias("baseline_mae"))
    )
    days = series.sparkSession.range(1, horizon + 1).select(F.col("id").cast("int").alias("horizon"))
    joined = days.join(errors, "horizon", "left").join(baseline, "horizon", "left")
    return joined.withColumn("forecasts", F.coalesce("forecasts", F.lit(0)).cast("long"))


def backtest_week_ahead_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the week-ahead forecast's error grows with each day ahead, over all hold-out origins."""
    model, _, vocabulary = demand_model(spark, data_dir)
    series = series_table(spark, data_dir)
    cut = time_split(series).agg(F.first("cut_date")).scalar()
    last = series.agg(F.date_sub(F.max("Date"), 7)).scalar()
    origins = (F.col("Date") >= cut) & (F.col("Date") <= last)
    return week_ahead_errors(forecast_from(model, vocabulary, series, origins), series)


def churn_rows_at(visits: DataFrame, cut, window_days) -> DataFrame:
    """Per customer known at ``cut``: the churn features as of then, and whether no visit followed.

    ``churned`` is 1 when the customer has no visit after ``cut`` and up to ``window_days`` later.
    """
    features = customer_features(visits.where(F.col("Date") <= cut))
    until = cut + F.make_dt_interval(window_days)
    back = visits.where((F.col("Date") > cut) & (F.col("Date") <= until)).select("Customer_ID").distinct()
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CHURN_FEATURES])
    return features.join(back.withColumn("_back", F.lit(1)), "Customer_ID", "left").select(
        "Customer_ID", vector.alias("features"), F.col("_back").isNull().cast("int").alias("churned")
    )


def backtest_churn_model(spark: SparkSession, data_dir: str, params: dict | None = None) -> DataFrame:
    """Trains on the customers known two windows before the data ends, tests on those of one window.

    A window is a quarter of the data's span, the time after which a customer counts as churned.
    Saves the model with its feature list and writes AUC and accuracy over the returned rows.
    """
    visits = cleaned_visits(spark, data_dir, PROFILE_COLUMNS)
    bounds = date_bounds(visits)
    span = whole_days(bounds["first"], bounds["last"])
    window = F.floor(span * F.lit(0.25)).cast("int")
    row = spark.range(1).select(bounds["last"].alias("last"), window.alias("window")).first()
    last, days = F.lit(row["last"]).cast("timestamp_ntz"), F.lit(row["window"])
    train, test = (
        materialize(churn_rows_at(visits, last - F.make_dt_interval(days * windows), days)) for windows in (2, 1)
    )
    model = fit_classifier(train.withColumnRenamed("churned", "label"), params)
    save_model(spark, model, "classification", CHURN_FEATURES, stage_path(spark, data_dir, "models/churn_backtest"))
    scored = materialize(predict_probability(model, test))
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("churned")).cast("double")).alias("accuracy"))
    metrics = roc_auc(scored, "churned", "churn_probability").crossJoin(accuracy)
    write_stage_table(metrics, stage_path(spark, data_dir, "churn_backtest_metrics"))
    return scored.select("Customer_ID", "features", "churned", "churn_probability")
