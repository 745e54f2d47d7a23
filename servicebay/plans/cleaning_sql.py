"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states what a job returns, independently of the Spark code, over
views named after the landed tables.  Tests run them with DuckDB and compare.
"""

from __future__ import annotations

from ..functions.text import MISSING_TOKENS

_WS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TEXT = [
    "Job_Card_No", "Customer_ID", "Date", "Follow_Up_Date", "Service_Type", "Vehicle_Type", "Status",
    "Workshop_Location", "Referral_Source", "Spare_Parts_Availability", "Parts_Source", "Service_Priority",
    "Customer_Type", "Mechanic_Skill_Level", "Payment_Mode", "Service_Package", "Service_Cost", "Parts_Cost",
    "Labour_Cost", "Rating", "Service_Time_Hours", "Wait_Time_Mins", "Return_Visit", "Fuel_TopUp",
    "Promo_Code_Used", "Has_Insurance_Cover", "Request_For_Pickup", "Home_Service", "Towing_Required",
    "Whatsapp_Followup", "Mechanic_Notes",
]
_CATEGORIES = _TEXT[4:16]
_MONEY = ["Service_Cost", "Parts_Cost", "Labour_Cost"]
_MEASURES = ["Rating", "Service_Time_Hours", "Wait_Time_Mins"]
_FLAGS = _TEXT[22:30]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _date(x: str) -> str:
    dm = "'^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2})?$'"
    dm2 = "'^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( [0-9]{1,2}:[0-9]{2})?$'"
    ymd = "'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2})?$'"
    p = f"string_split_regex({x}, '[-/ :]')"
    hour = f"coalesce(cast({p}[4] AS INTEGER), 0)"
    minute = f"coalesce(cast({p}[5] AS INTEGER), 0)"

    def ts(y, m, d):
        return (
            f"CASE WHEN {hour} < 24 AND {minute} < 60 THEN "
            f"try(make_timestamp(cast({y} AS BIGINT), cast({m} AS BIGINT), cast({d} AS BIGINT), {hour}, {minute}, 0)) END"
        )

    return (
        f"CASE WHEN regexp_full_match({x}, {dm}) OR regexp_full_match({x}, {dm2}) THEN {ts(p + '[3]', p + '[2]', p + '[1]')} "
        f"WHEN regexp_full_match({x}, {ymd}) THEN {ts(p + '[1]', p + '[2]', p + '[3]')} END"
    )


def _money(x: str) -> str:
    t = f"regexp_replace(lower({_strip(x)}), '[,₦$]', '', 'g')"
    run = f"regexp_extract({t}, '^([0-9.]+)', 1)"
    suffix = f"regexp_extract({t}, '^[0-9.]+{_WS}*([km])', 1)"
    return (
        f"CASE WHEN lower({_strip(x)}) IN ('na', 'n/a', 'none', '', 'nan') THEN NULL "
        f"WHEN regexp_full_match({run}, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN "
        f"cast({run} AS DOUBLE) * CASE {suffix} WHEN 'k' THEN 1000.0 WHEN 'm' THEN 1000000.0 ELSE 1.0 END END"
    )


def _measure(x: str) -> str:
    s = _strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(try_cast({s} AS DOUBLE)) THEN try_cast({s} AS DOUBLE) END"
    )


def _category(x: str) -> str:
    t = f"regexp_replace(lower({_strip(x)}), '{_WS}+', ' ', 'g')"
    return f"CASE WHEN {t} IN ('', 'n/a', 'nan', '-nan', 'null') THEN NULL ELSE {t} END"


def _flag(x: str) -> str:
    t = f"lower({_strip(x)})"
    return f"CASE WHEN {t} IN ('yes', 'y', 'true', '1') THEN 1 WHEN {t} IN ('no', 'n', 'false', '0') THEN 0 END"


# Landed lines with the standard missing-value tokens as null.
VISIT_EXPORTS_SQL = "SELECT file_id, line_no, received_at, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _TEXT
) + " FROM visit_records"


def _parsed_select(src: str) -> str:
    cols = []
    for c in _TEXT:
        if c in ("Date", "Follow_Up_Date"):
            cols.append(f"{_date(c)} AS {c}")
        elif c in _MONEY:
            cols.append(f"{_money(c)} AS {c}")
        elif c in _MEASURES:
            cols.append(f"{_measure(c)} AS {c}")
        elif c in _CATEGORIES:
            cols.append(f"{_category(c)} AS {c}")
        elif c in _FLAGS:
            cols.append(f"cast({_flag(c)} AS INTEGER) AS {c}")
        else:
            cols.append(c)
    return f"SELECT file_id, line_no, received_at, {', '.join(cols)} FROM ({src})"


# Parsed lines with both keys, before imputation.
KEPT_VISITS_SQL = (
    f"SELECT * FROM ({_parsed_select(VISIT_EXPORTS_SQL)}) WHERE Date IS NOT NULL AND Customer_ID IS NOT NULL"
)

# Exact median and null count per numeric column over the kept lines.
NUMERIC_MEDIANS_SQL = f"WITH kept AS ({KEPT_VISITS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, median({c}) AS median, count(*) - count({c}) AS filled FROM kept"
    for c in _MONEY + _MEASURES
)

# Cleaned, imputed visit records.
CLEANED_VISITS_SQL = (
    f"WITH kept AS ({KEPT_VISITS_SQL}), med AS (SELECT "
    + ", ".join(f"median({c}) AS m_{c}" for c in _MONEY + _MEASURES)
    + " FROM kept) SELECT "
    + ", ".join(
        ["file_id", "line_no", "received_at"]
        + [f"coalesce({c}, m_{c}) AS {c}" if c in _MONEY + _MEASURES else c for c in _TEXT]
    )
    + " FROM kept, med"
)

# Lines dropped by cleaning, with the reason, cells as landed.
_TOKEN_NULL_DATE = f"CASE WHEN Date IN ({_TOKENS}) THEN NULL ELSE Date END"
QUARANTINE_SQL = f"""
SELECT file_id, line_no,
       CASE WHEN d IS NULL AND c IS NULL THEN 'missing_both'
            WHEN d IS NULL THEN 'missing_date' ELSE 'missing_customer' END AS reason,
       Date AS raw_date, Customer_ID AS raw_customer_id
FROM (SELECT *, {_date(_TOKEN_NULL_DATE)} AS d,
             CASE WHEN Customer_ID IN ({_TOKENS}) THEN NULL ELSE Customer_ID END AS c
      FROM visit_records)
WHERE d IS NULL OR c IS NULL
"""

# One copy of every landed line.
DEDUPED_LINES_SQL = "SELECT DISTINCT * FROM visit_records"

_DISTINCT_EXPORTS = f"SELECT DISTINCT * FROM ({VISIT_EXPORTS_SQL})"

PARSED_DATES_SQL = (
    f"SELECT file_id, line_no, Date AS raw_date, {_date('Date')} AS visit_date, "
    f"{_date('Follow_Up_Date')} AS follow_up_date FROM ({_DISTINCT_EXPORTS})"
)
PARSED_MONEY_SQL = f"SELECT file_id, line_no, {', '.join(f'{_money(c)} AS {c}' for c in _MONEY)} FROM ({_DISTINCT_EXPORTS})"
COERCED_MEASURES_SQL = (
    f"SELECT file_id, line_no, {', '.join(f'{_measure(c)} AS {c}' for c in _MEASURES)} FROM ({_DISTINCT_EXPORTS})"
)
NORMALIZED_CATEGORIES_SQL = (
    f"SELECT file_id, line_no, {', '.join(f'{_category(c)} AS {c}' for c in _CATEGORIES)} FROM ({_DISTINCT_EXPORTS})"
)
PARSED_FLAGS_SQL = (
    f"SELECT file_id, line_no, {', '.join(f'cast({_flag(c)} AS INTEGER) AS {c}' for c in _FLAGS)} "
    f"FROM ({_DISTINCT_EXPORTS})"
)
KEYED_VISITS_SQL = f"SELECT file_id, line_no, Customer_ID, Date AS visit_date FROM ({KEPT_VISITS_SQL})"
