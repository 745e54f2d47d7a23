"""Jobs for the daily demand series and its model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.change_points import demand_change_points as change_points_of
from ..operators.timeseries import (
    SERIES_COLUMNS,
    calendar_features as calendar_of,
    collect_vocabulary,
    daily_type_counts as daily_counts_of,
    demand_features,
    demand_series,
    fill_calendar_gaps as fill_gaps_of,
    lag_feature,
    rolling_mean,
    time_split,
    type_vocabulary,
)
from ..schema import DEMAND_SERIES_SCHEMA
from ..session import stage_path
from ..sources.stage import read_stage_table, write_stage_table
from .inputs import DEMAND_COLUMNS, cleaned_visits, series_table


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_gaps_of(daily_counts_of(cleaned_visits(spark, data_dir, DEMAND_COLUMNS)))


def daily_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts_of(cleaned_visits(spark, data_dir, DEMAND_COLUMNS))


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_of(_grid(spark, data_dir))


def demand_lag_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_feature(_grid(spark, data_dir))


def demand_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_mean(_grid(spark, data_dir))


def build_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand series, written as a stage table and read back typed."""
    path = stage_path(spark, data_dir, "demand_series")
    write_stage_table(demand_series(cleaned_visits(spark, data_dir, DEMAND_COLUMNS)).select(*SERIES_COLUMNS), path)
    return read_stage_table(spark, path, DEMAND_SERIES_SCHEMA)


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_split(series_table(spark, data_dir)).select("Date", "Service_Type", "is_test", "cut_date")


def service_type_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_vocabulary(series_table(spark, data_dir))


def demand_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    series = series_table(spark, data_dir)
    return demand_features(series, collect_vocabulary(type_vocabulary(series)))


def demand_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of weeks with a constant level of demand, per service type."""
    return change_points_of(_grid(spark, data_dir))
