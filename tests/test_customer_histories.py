"""Retention, return visits, calibration and change points against brute force on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from servicebay.operators.calibration import calibrate_scores
from servicebay.operators.change_points import PENALTY, best_cut, demand_change_points
from servicebay.operators.retention import retention_curves
from servicebay.operators.returns import link_return_visits

DAY = dt.timedelta(days=1)
START = dt.datetime(2021, 1, 1)


def test_retention_counts_customers_only_while_they_are_known_to_have_stayed(spark):
    rnd = random.Random(2)
    visits = [(f"C{i}", first, first + rnd.choice([0, 0, 5, 40, 300]) * DAY) for i in range(200) for first in [START + rnd.randrange(900) * DAY]]
    end, begin = max(v[2] for v in visits), min(v[1] for v in visits)
    quarter = 0.25 * (end - begin).days
    rows = [(c, a, b, (b - a).days, int((end - b).days > quarter)) for c, a, b in visits]
    features = spark.createDataFrame(
        rows, "Customer_ID string, first_visit_date timestamp_ntz, last_visit_date timestamp_ntz, tenure_days long, churned int"
    )
    cohorts = defaultdict(list)
    for _, first, _, tenure, churned in rows:
        days = tenure if churned else math.floor((end - first).days - quarter)
        if days >= 0:
            cohorts[first.year].append((days, churned))
    expected = {}
    for year, members in cohorts.items():
        retained = 1.0
        for days in sorted({d for d, _ in members}):
            at_risk, left = sum(d >= days for d, _ in members), sum(c for d, c in members if d == days)
            retained *= 1 - left / at_risk
            expected[year, days] = (at_risk, left, pytest.approx(retained))
    got = {(r[0], r[1]): tuple(r)[2:] for r in retention_curves(features).collect()}
    assert got == expected


def test_return_visits_follow_the_last_earlier_visit(spark):
    rnd = random.Random(8)
    rows = [
        (f"J{i:03}", rnd.choice(["fleet", "fleet", "a", "b"]), START + rnd.randrange(200) * DAY / 2, rnd.choice(["suv", "van", None]), rnd.choice([0, 1, None]))
        for i in range(150)
    ]  # many visits at the same time, and months without any
    visits = spark.createDataFrame(rows, "Job_Card_No string, Customer_ID string, Date timestamp_ntz, Vehicle_Type string, Return_Visit int")
    expected = set()
    for card, customer, date, vehicle, back in rows:
        if back == 1:
            before = [(d, c) for c, who, d, v, _ in rows if who == customer and v == vehicle is not None and d < date]
            found = max(before, default=(None, None))
            expected.add((card, customer, date, found[1], found[0], (date - found[0]).days if found[0] else None))
    assert {tuple(r) for r in link_return_visits(visits).collect()} == expected


@pytest.mark.parametrize("range_scores", [1_000_000, 7])
def test_calibrated_scores_are_the_nearest_rising_function(spark, range_scores):
    rnd = random.Random(3)
    day = dt.date(2024, 1, 31)
    scores = [(i, day + (i % 2) * DAY, f"C{i % 70}", rnd.choice([round(rnd.random(), 1), None, float("nan")] + [rnd.random()] * 3)) for i in range(300)]
    labels = [(f"C{i}", int(rnd.random() < i / 60)) for i in range(60)]
    found = calibrate_scores(
        spark.createDataFrame(scores, "score_id long, scored_on date, Customer_ID string, churn_probability double"),
        spark.createDataFrame(labels, "Customer_ID string, churned int"),
        range_scores,
    ).collect()
    left = dict(labels)
    last = {(on, who): p for _, on, who, p in sorted(scores) if p is not None and p == p and who in left}
    expected = {}
    for run in {on for on, _ in last}:
        groups = defaultdict(list)
        for (on, who), p in last.items():
            if on == run:
                groups[p].append(left[who])
        steps = [groups[p] for p in sorted(groups)]
        share = lambda i, j: sum(map(sum, steps[i:j])) / sum(map(len, steps[i:j]))
        for i, p in enumerate(sorted(groups)):  # the rising function is a maximum of minimums of means
            value = max(min(share(a, b) for b in range(i + 1, len(steps) + 1)) for a in range(i + 1))
            expected[run, p] = (len(groups[p]), sum(groups[p]), pytest.approx(value))
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_stretches_cost_least_of_all_cuts():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9):
        counts = np.concatenate([rng.poisson(3, size // 2), rng.poisson(14, size - size // 2)]).astype(float)
        noise = max(np.mean(np.diff(counts) ** 2) / 2 if size > 1 else 0, 1)

        def cost(cut) -> float:
            ends = [*cut[1:], size]
            return sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() + PENALTY * math.log(size) * noise for a, b in zip(cut, ends))

        cuts = [(0, *c) for n in range(size) for c in itertools.combinations(range(1, size), n)]
        assert cost(best_cut(counts)) == pytest.approx(min(map(cost, cuts)))


def test_a_jump_in_demand_is_found_in_whole_weeks(spark):
    # From Wednesday 6 January 2021; the first week is not whole.
    days = spark.range(200).select(F.date_add(F.lit("2021-01-06"), F.col("id").cast("int")).alias("Date"))
    grid = days.select("Date", F.lit("wash").alias("Service_Type"), F.when(F.col("Date") < "2021-04-05", 2).otherwise(9).alias("Service_Count"))
    found = [tuple(r) for r in demand_change_points(grid).orderBy("first_week").collect()]
    assert found == [
        ("wash", dt.date(2021, 1, 11), dt.date(2021, 3, 29), 14.0),
        ("wash", dt.date(2021, 4, 5), dt.date(2021, 7, 12), 63.0),
    ]
