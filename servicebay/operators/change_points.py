"""Weeks in which the level of demand for a service type shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a further stretch must save, in variances of the weekly noise per log of the number of weeks.
PENALTY = 3.0


def weekly_counts(grid: DataFrame) -> DataFrame:
    """``Service_Count`` per type and whole week of the daily grid, by the week's Monday."""
    week = F.date_sub("Date", F.weekday("Date"))
    return (
        grid.groupBy("Service_Type", week.alias("week"))
        .agg(F.sum("Service_Count").alias("Service_Count"), F.count("*").alias("days"))
        .filter("days = 7")
        .drop("days")
    )


def best_cut(counts: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First places of the stretches of constant level with the least cost, by dynamic programming.

    The cost is the squared distance from each stretch's mean, and for every stretch ``penalty`` times the log of
    the number of values times half the mean squared step between neighbours (at least 1).
    """
    n = len(counts)
    steps = np.diff(counts)
    stretch = penalty * np.log(n) * max(np.mean(steps**2) / 2 if n > 1 else 0.0, 1.0)
    sums, squares = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts**2)])
    cost, begin = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    for end in range(1, n + 1):
        starts = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - starts)
        total = cost[:end] + spread + stretch
        begin[end] = np.argmin(total)
        cost[end] = total[begin[end]]
    found, end = [], n
    while end:
        end = int(begin[end])
        found.append(end)
    return found[::-1]


def _stretches(weeks: pd.DataFrame) -> pd.DataFrame:
    weeks = weeks.sort_values("week", ignore_index=True)
    counts = weeks["Service_Count"].to_numpy(float)
    first = best_cut(counts)
    last = [*(f - 1 for f in first[1:]), len(weeks) - 1]
    return pd.DataFrame(
        {
            "Service_Type": weeks["Service_Type"][0],
            "first_week": weeks["week"][first].to_numpy(),
            "last_week": weeks["week"][last].to_numpy(),
            "weekly_mean": [counts[a : b + 1].mean() for a, b in zip(first, last)],
        }
    )


def demand_change_points(grid: DataFrame) -> DataFrame:
    """Stretches of constant weekly demand per service type, from the gap-free daily grid.

    Types are searched side by side; each is one short series, a value per week of the data's span.
    """
    return weekly_counts(grid).groupBy("Service_Type").applyInPandas(
        _stretches, "Service_Type string, first_week date, last_week date, weekly_mean double"
    )
