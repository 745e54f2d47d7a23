"""Gradient-boosted tree models for daily demand and customer churn (MLlib).

Training is MLlib's distributed GBT (per-iteration histogram aggregation over the
cluster); the input is cached for the iterations and the prediction-error RDD is
checkpointed every ``checkpointInterval`` trees so a long fit keeps a short
lineage.  Scoring is a JVM-side ``transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, materialize
from .timeseries import calendar_features

# Default model sizes: tree count, learning rate and depth per model, with at least
# 20 rows per leaf and 255 histogram bins.
DEMAND_PARAMS = dict(maxIter=300, stepSize=0.05, maxDepth=6, seed=42, minInstancesPerNode=20, maxBins=255)
CHURN_PARAMS = dict(maxIter=200, stepSize=0.05, maxDepth=5, seed=42, minInstancesPerNode=20, maxBins=255)


def _vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("_vec", array_to_vector(F.col(features)))


ROWS_PER_TRAINING_PARTITION = 500_000


def _training_frame(train: DataFrame, features: str, label: str) -> DataFrame:
    """Vectors and label, cached, in partitions of about 500k rows.

    Every boosting iteration runs one Spark job per tree level; with few rows per
    task the job overhead dominates, so small inputs are packed into fewer tasks
    while large ones keep (or gain) parallelism.
    """
    data = _vectors(train, features).select("_vec", F.col(label).cast("double").alias(label))
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_TRAINING_PARTITION))
    current = data.rdd.getNumPartitions()
    data = data.coalesce(parts) if parts < current else data.repartition(parts)
    return data.persist()


def fit_regressor(train: DataFrame, params: dict | None = None, features: str = "features", label: str = "label"):
    """Fits a GBT regressor on an array<double> feature column."""
    ensure_checkpoint_dir(train.sparkSession)
    est = GBTRegressor(featuresCol="_vec", labelCol=label, checkpointInterval=10, **(params or DEMAND_PARAMS))
    data = _training_frame(train, features, label)
    try:
        return est.fit(data)
    finally:
        data.unpersist()


def fit_classifier(train: DataFrame, params: dict | None = None, features: str = "features", label: str = "label"):
    """Fits a binary GBT classifier on an array<double> feature column."""
    ensure_checkpoint_dir(train.sparkSession)
    est = GBTClassifier(featuresCol="_vec", labelCol=label, checkpointInterval=10, **(params or CHURN_PARAMS))
    data = _training_frame(train, features, label)
    try:
        return est.fit(data)
    finally:
        data.unpersist()


def predict_regression(model, df: DataFrame, features: str = "features", out: str = "raw_prediction") -> DataFrame:
    """Adds the model's raw output ``out``."""
    model = model.copy().setFeaturesCol("_vec").setPredictionCol("_pred")
    return model.transform(_vectors(df, features)).withColumnRenamed("_pred", out).drop("_vec")


def predict_probability(model, df: DataFrame, features: str = "features", out: str = "churn_probability") -> DataFrame:
    """Adds the probability of class 1 and ``predicted`` (1 above 0.5)."""
    model = (
        model.copy()
        .setFeaturesCol("_vec")
        .setProbabilityCol("_prob")
        .setRawPredictionCol("_raw")
        .setPredictionCol("_cls")
    )
    scored = model.transform(_vectors(df, features))
    prob = vector_to_array(F.col("_prob")).getItem(1)
    return (
        scored.withColumn(out, prob)
        .withColumn("predicted", (F.col(out) > F.lit(0.5)).cast("int"))
        .drop("_vec", "_prob", "_raw", "_cls")
    )


def clipped(c: Column) -> Column:
    """Predictions floored at zero (counts cannot be negative)."""
    return F.greatest(c, F.lit(0.0))


def _counts_by_day(series: DataFrame) -> DataFrame:
    """Actual counts per type and day, the span's first day included.

    The series itself holds that day only as the lag of its second one.
    """
    first_day = series.agg(F.min("Date")).scalar()
    before = series.where(F.col("Date") == first_day).select(
        F.date_sub("Date", 1).alias("Date"), "Service_Type", F.col("lag_1").alias("count")
    )
    return series.select("Date", "Service_Type", F.col("Service_Count").cast("double").alias("count")).unionByName(before)


def forecast_from(model, vocabulary: list[str], series: DataFrame, origins: Column, horizon: int = 7) -> DataFrame:
    """Recursive day-ahead forecasts for the ``horizon`` days after every origin.

    ``origins`` is a condition on ``Date`` that picks the days to forecast from.  Each row of
    the working table is a type at an origin with its last seven counts; a floored forecast
    takes the place of the oldest of them for the next day.  Each day is stored, so the plan
    stays one step deep.
    """
    last_week = Window.partitionBy("Service_Type").orderBy("Date").rowsBetween(-6, 0)
    state = (
        _counts_by_day(series)
        .withColumn("week", F.collect_list("count").over(last_week))
        .where(origins)
        .select(F.col("Date").alias("origin"), "Service_Type", "week")
    )
    outputs = []
    for h in range(1, horizon + 1):
        rows = calendar_features(state.withColumn("Date", F.date_add("origin", h)))
        base = [F.col(c).cast("double") for c in ("day_of_week", "day_of_month", "month", "is_weekend")]
        mean = F.aggregate("week", F.lit(0.0), lambda total, count: total + count) / F.size("week")
        base += [F.element_at("week", -1), mean]
        indicators = [(F.col("Service_Type") == F.lit(t)).cast("double") for t in vocabulary]
        x = rows.select("origin", "week", "Date", "Service_Type", F.array(*base, *indicators).alias("features"))
        step = materialize(
            predict_regression(model, x).withColumn("prediction", clipped(F.col("raw_prediction"))).drop("features")
        )
        outputs.append(step.select("origin", "Date", "Service_Type", F.lit(h).alias("horizon"), "prediction"))
        longer = F.concat("week", F.array("prediction"))
        state = step.select("origin", "Service_Type", F.slice(longer, -F.least(F.size(longer), F.lit(7)), 7).alias("week"))
    return reduce(DataFrame.unionByName, outputs)


def forecast_ahead(model, vocabulary: list[str], series: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast of each type's counts over ``horizon`` days after the span."""
    last_day = series.agg(F.max("Date")).scalar()
    return forecast_from(model, vocabulary, series, F.col("Date") == last_day, horizon).drop("origin")
