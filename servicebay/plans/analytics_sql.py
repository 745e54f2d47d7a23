"""Reference SQL (DuckDB dialect) for customer, segment, demand and report jobs.

Built on the cleaned-visits SQL of :mod:`servicebay.plans.cleaning_sql`; each
constant is what one job returns, written independently of the Spark code.
"""

from __future__ import annotations

from .cleaning_sql import CLEANED_VISITS_SQL, KEPT_VISITS_SQL

_DAYS = "CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


def _days(a: str, b: str) -> str:
    return _DAYS.format(a=a, b=b)


CUSTOMER_PROFILE_SQL = f"""
WITH v AS ({CLEANED_VISITS_SQL})
SELECT Customer_ID, count(*) AS total_visits, avg(Service_Cost) AS avg_service_cost,
       coalesce(sum(Service_Cost), 0) AS total_spend, avg(Rating) AS avg_rating,
       avg(Wait_Time_Mins) AS avg_wait_time, avg(Parts_Cost) AS avg_parts_cost,
       avg(Labour_Cost) AS avg_labour_cost, max(Date) AS last_visit_date, min(Date) AS first_visit_date,
       avg(Return_Visit) AS return_visit_rate, max(Has_Insurance_Cover) AS has_insurance,
       max(Promo_Code_Used) AS used_promo
FROM v GROUP BY Customer_ID
"""

CUSTOMER_FEATURES_SQL = f"""
WITH v AS ({CLEANED_VISITS_SQL}),
     b AS (SELECT min(Date) AS lo, max(Date) AS hi FROM v),
     p AS ({CUSTOMER_PROFILE_SQL.replace(f"WITH v AS ({CLEANED_VISITS_SQL})", "")})
SELECT p.*, {_days("first_visit_date", "last_visit_date")} AS tenure_days,
       {_days("last_visit_date", "hi")} AS days_since_last_visit,
       CAST({_days("last_visit_date", "hi")} > {_days("lo", "hi")} * 0.25 AS INTEGER) AS churned
FROM p, b
"""

TENURE_RECENCY_SQL = f"SELECT Customer_ID, tenure_days, days_since_last_visit FROM ({CUSTOMER_FEATURES_SQL})"
CHURN_LABELS_SQL = f"SELECT Customer_ID, days_since_last_visit, churned FROM ({CUSTOMER_FEATURES_SQL})"

CHURN_RATE_SQL = f"""
SELECT count(*) AS customers, CAST(coalesce(sum(churned), 0) AS BIGINT) AS churned_customers,
       CASE WHEN count(*) > 0 THEN coalesce(sum(churned), 0) / count(*) END AS churn_rate
FROM ({CUSTOMER_FEATURES_SQL})
"""

CHURN_FEATURE_MATRIX_SQL = f"""
SELECT Customer_ID,
       [coalesce(CAST(total_visits AS DOUBLE), 0), coalesce(avg_service_cost, 0), coalesce(total_spend, 0),
        coalesce(avg_rating, 0), coalesce(avg_wait_time, 0), coalesce(avg_parts_cost, 0),
        coalesce(avg_labour_cost, 0), coalesce(CAST(tenure_days AS DOUBLE), 0), coalesce(return_visit_rate, 0),
        coalesce(CAST(has_insurance AS DOUBLE), 0), coalesce(CAST(used_promo AS DOUBLE), 0)] AS features,
       churned AS label
FROM ({CUSTOMER_FEATURES_SQL})
"""


def _pct_rank(col: str) -> str:
    return (
        f"(rank() OVER (ORDER BY {col}) + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0)"
        f" / count({col}) OVER ()"
    )


PERCENTILE_RANKS_SQL = f"""
SELECT Customer_ID, {_pct_rank("total_spend")} AS spend_rank, {_pct_rank("total_visits")} AS visits_rank
FROM ({CUSTOMER_FEATURES_SQL})
"""

LTV_SCORES_SQL = f"""
SELECT Customer_ID, CAST(0.6 AS DOUBLE) * spend_rank + CAST(0.4 AS DOUBLE) * visits_rank AS ltv_score
FROM ({PERCENTILE_RANKS_SQL})
"""

SEGMENTS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}),
     s AS (SELECT f.*, CAST(0.6 AS DOUBLE) * ({_pct_rank("total_spend")})
                       + CAST(0.4 AS DOUBLE) * ({_pct_rank("total_visits")}) AS ltv_score FROM f),
     e AS (SELECT quantile_cont(ltv_score, 0.5) AS e50, quantile_cont(ltv_score, 0.8) AS e80 FROM s)
SELECT s.*, CASE WHEN ltv_score <= e50 THEN 'Low value' WHEN ltv_score <= e80 THEN 'Medium value'
                 ELSE 'High value' END AS ltv_tier
FROM s, e
"""

LTV_TIERS_SQL = f"SELECT Customer_ID, ltv_score, ltv_tier FROM ({SEGMENTS_SQL})"

TOP_REVENUE_SHARE_SQL = f"""
WITH s AS ({SEGMENTS_SQL}),
     r AS (SELECT total_spend, row_number() OVER (ORDER BY ltv_score DESC, Customer_ID) AS rn,
                  CAST(floor(count(*) OVER () * 0.2) AS BIGINT) AS k FROM s)
SELECT (SELECT CAST(floor(count(*) * 0.2) AS BIGINT) FROM s) AS top_customers,
       coalesce(sum(CASE WHEN rn <= k THEN total_spend END), 0) AS top_spend,
       coalesce(sum(total_spend), 0) AS total_spend,
       CASE WHEN coalesce(sum(total_spend), 0) <> 0
            THEN coalesce(sum(CASE WHEN rn <= k THEN total_spend END), 0) / sum(total_spend) END AS share
FROM r
"""

LTV_TIER_COUNTS_SQL = f"""
SELECT t.ltv_tier, count(s.Customer_ID) AS customers
FROM (VALUES ('Low value'), ('Medium value'), ('High value')) t(ltv_tier)
LEFT JOIN ({SEGMENTS_SQL}) s USING (ltv_tier)
GROUP BY t.ltv_tier
"""

SEGMENT_SUMMARY_SQL = f"""
WITH g AS (SELECT ltv_tier, count(*) AS customer_count, round_even(avg(avg_service_cost), 2) AS avg_spend,
                  round_even(sum(total_spend), 2) AS total_revenue, round_even(avg(total_visits), 2) AS avg_visits
           FROM ({SEGMENTS_SQL}) GROUP BY ltv_tier)
SELECT g.*, round_even(total_revenue / sum(total_revenue) OVER () * 100, 1) AS revenue_share_pct FROM g
"""

SEGMENT_LISTING_SQL = f"""
SELECT Customer_ID, total_visits, total_spend, avg_service_cost, tenure_days, ltv_tier FROM ({SEGMENTS_SQL})
"""

DAILY_TYPE_COUNTS_SQL = f"""
SELECT CAST(Date AS DATE) AS Date, Service_Type, count(*) AS Service_Count
FROM ({CLEANED_VISITS_SQL}) WHERE Service_Type IS NOT NULL GROUP BY ALL
"""

FILLED_GRID_SQL = f"""
WITH d AS ({DAILY_TYPE_COUNTS_SQL}),
     days AS (SELECT CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 DAY)) AS DATE) AS Date FROM d),
     types AS (SELECT DISTINCT Service_Type FROM d)
SELECT days.Date, types.Service_Type, coalesce(d.Service_Count, 0) AS Service_Count
FROM days CROSS JOIN types LEFT JOIN d USING (Date, Service_Type)
"""

CALENDAR_FEATURES_SQL = f"""
SELECT *, CAST(isodow(Date) - 1 AS INTEGER) AS day_of_week, CAST(day(Date) AS INTEGER) AS day_of_month,
       CAST(month(Date) AS INTEGER) AS month, CAST(isodow(Date) IN (6, 7) AS INTEGER) AS is_weekend
FROM ({FILLED_GRID_SQL})
"""

LAG_FEATURE_SQL = f"""
SELECT *, CAST(lag(Service_Count) OVER (PARTITION BY Service_Type ORDER BY Date) AS DOUBLE) AS lag_1
FROM ({FILLED_GRID_SQL})
"""

ROLLING_MEAN_SQL = f"""
SELECT *, avg(Service_Count) OVER (PARTITION BY Service_Type ORDER BY Date
                                   ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7
FROM ({FILLED_GRID_SQL})
"""

DEMAND_SERIES_SQL = f"""
SELECT Date, Service_Type, Service_Count, day_of_week, day_of_month, month, is_weekend, lag_1, rolling_7
FROM (SELECT *, CAST(lag(Service_Count) OVER w AS DOUBLE) AS lag_1,
             avg(Service_Count) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7
      FROM ({CALENDAR_FEATURES_SQL}) WINDOW w AS (PARTITION BY Service_Type ORDER BY Date))
WHERE lag_1 IS NOT NULL
"""

DEMAND_TIME_SPLIT_SQL = f"""
WITH s AS ({DEMAND_SERIES_SQL}),
     c AS (SELECT Date AS cut_date FROM (SELECT Date, row_number() OVER (ORDER BY Date) - 1 AS i,
                                                count(*) OVER () AS n FROM s)
           WHERE i = CAST(round_even((n - 1) * 0.8, 0) AS BIGINT))
SELECT Date, Service_Type, Date > cut_date AS is_test, cut_date FROM s, c
"""

SERVICE_TYPE_INDICATORS_SQL = f"""
SELECT Service_Type, 'svc_' || Service_Type AS indicator_name,
       CAST(row_number() OVER (ORDER BY Service_Type) AS INTEGER) AS position
FROM (SELECT DISTINCT Service_Type FROM ({DEMAND_SERIES_SQL}))
"""

OVERVIEW_KPIS_SQL = f"""
SELECT count(*) AS visits, count(DISTINCT Customer_ID) AS customers, avg(Service_Cost) AS avg_service_cost,
       avg(Rating) AS avg_rating FROM ({CLEANED_VISITS_SQL})
"""

MONTHLY_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS visits FROM ({CLEANED_VISITS_SQL}) GROUP BY 1
"""

TOP_SERVICE_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY visits DESC, Service_Type) AS INTEGER) AS rank, Service_Type, visits
FROM (SELECT Service_Type, count(*) AS visits FROM ({CLEANED_VISITS_SQL})
      WHERE Service_Type IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT Rating, count(*) AS visits FROM ({CLEANED_VISITS_SQL}) WHERE Rating IS NOT NULL GROUP BY 1
"""

SERVICE_TYPE_LIST_SQL = f"""
SELECT Service_Type, CAST(row_number() OVER (ORDER BY Service_Type) AS INTEGER) AS position
FROM (SELECT DISTINCT Service_Type FROM ({CLEANED_VISITS_SQL}) WHERE Service_Type IS NOT NULL)
"""

SERVICE_TYPE_HISTORY_SQL = f"""
SELECT Date, count(*) AS visits FROM ({CLEANED_VISITS_SQL}) WHERE Service_Type = 'oil change' GROUP BY 1
"""

KPI_SNAPSHOT_SQL = f"""
SELECT (SELECT count(*) FROM ({SEGMENTS_SQL}) WHERE ltv_tier = 'High value') AS high_value_customers,
       (SELECT avg(total_spend) FROM ({CUSTOMER_FEATURES_SQL})) AS avg_spend_per_customer,
       (SELECT avg(Return_Visit) FROM ({CLEANED_VISITS_SQL})) AS return_visit_rate
"""

DEMAND_FEATURE_MATRIX_SQL = f"""
WITH s AS ({DEMAND_SERIES_SQL}), t AS (SELECT DISTINCT Service_Type AS t FROM s)
SELECT Date, Service_Type,
       [CAST(day_of_week AS DOUBLE), CAST(day_of_month AS DOUBLE), CAST(month AS DOUBLE), CAST(is_weekend AS DOUBLE),
        lag_1, rolling_7]
       || (SELECT list(CAST(t.t = s.Service_Type AS DOUBLE) ORDER BY t.t) FROM t) AS features,
       CAST(Service_Count AS DOUBLE) AS label
FROM s
"""

# Running activity per customer over cleaned but not imputed visits (the streaming result).
STREAM_ACTIVITY_SQL = f"""
SELECT Customer_ID, count(*) AS visits, coalesce(sum(Service_Cost), 0) AS spend,
       min(Date) AS first_visit_date, max(Date) AS last_visit_date
FROM ({KEPT_VISITS_SQL}) GROUP BY 1
"""
