"""Saving and loading fitted models together with their ordered feature lists.

A model is only usable with the feature order it was trained on, so both are
stored side by side: the MLlib model under ``<path>/model`` and a one-row table
under ``<path>/features`` (and, for the demand model, the type vocabulary).
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql import types as T

from .stage import stage_table_exists

_KINDS = {"regression": GBTRegressionModel, "classification": GBTClassificationModel}
_META_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("vocabulary", T.ArrayType(T.StringType())),
    ]
)


def save_model(spark: SparkSession, model, kind: str, features: list[str], path: str, vocabulary=None) -> str:
    """Saves ``model`` and its feature list under ``path``, replacing earlier copies."""
    model.write().overwrite().save(f"{path}/model")
    meta = spark.createDataFrame([(kind, list(features), list(vocabulary or []))], _META_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").parquet(f"{path}/features")
    return path


def model_exists(spark: SparkSession, path: str) -> bool:
    return stage_table_exists(spark, f"{path}/features")


def load_model(spark: SparkSession, path: str):
    """Returns (model, kind, features, vocabulary) saved by :func:`save_model`."""
    meta = spark.read.schema(_META_SCHEMA).parquet(f"{path}/features").first()
    model = _KINDS[meta["kind"]].load(f"{path}/model")
    return model, meta["kind"], list(meta["features"]), list(meta["vocabulary"] or [])
