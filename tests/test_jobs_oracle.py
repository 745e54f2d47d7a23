"""Jobs over the landed test tables compared with their reference SQL (DuckDB).

Runs at sf0.001 and on the odd tables (nulls, repeated rows, repeated keys) when
that folder is present beside the scale folders.
"""

from __future__ import annotations

import os

import pytest

from servicebay.plans import (
    analytics_sql,
    cleaning_sql,
    customer_jobs,
    report_jobs,
)
from servicebay.plans.oracle import duckdb_rows


def _folders(data_root):
    out = [os.path.join(data_root, "sf0.001")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_approximate_medians_within_rank_band(spark, small_dir):
    import numpy as np

    approx = {r["column_name"]: r for r in report_jobs.approx_cost_medians(spark, small_dir).collect()}
    _, exact = duckdb_rows(cleaning_sql.KEPT_VISITS_SQL, small_dir)
    cols, _ = duckdb_rows(cleaning_sql.KEPT_VISITS_SQL + " LIMIT 0", small_dir)
    for name, row in approx.items():
        values = np.sort([r[cols.index(name)] for r in exact if r[cols.index(name)] is not None])
        m = len(values)
        lo, hi = values[int(np.floor(0.49 * (m - 1)))], values[int(np.ceil(0.51 * (m - 1)))]
        assert lo <= row["median_est"] <= hi


def test_approximate_distinct_customers_within_five_percent(spark, small_dir):
    sql = (
        "SELECT CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS visits, "
        f"count(DISTINCT Customer_ID) AS customers FROM ({cleaning_sql.KEPT_VISITS_SQL}) GROUP BY 1"
    )
    _, exact = duckdb_rows(sql, small_dir)
    exact = {r[0]: (r[1], r[2]) for r in exact}
    got = report_jobs.approx_distinct_customers_monthly(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        visits, customers = exact[r["month"]]
        assert r["visits"] == visits
        assert abs(r["customers_est"] - customers) <= 0.05 * customers


def test_approximate_tier_edges_within_rank_band(spark, small_dir):
    import math

    edges = customer_jobs.approx_ltv_tier_edges(spark, small_dir).first()
    _, scores = duckdb_rows(f"SELECT ltv_score FROM ({analytics_sql.LTV_SCORES_SQL}) ORDER BY 1", small_dir)
    s = [r[0] for r in scores]
    n = len(s)
    assert edges["customers"] == n
    for q, name in ((0.5, "edge_50"), (0.8, "edge_80")):
        lo = s[max(0, math.floor((q - 0.01) * (n - 1)))]
        hi = s[min(n - 1, math.ceil((q + 0.01) * (n - 1)))]
        assert lo <= edges[name] <= hi
