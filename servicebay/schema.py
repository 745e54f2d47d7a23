"""Column roles and schemas of the workshop visit data.

The raw visit lines land as text; cleaning gives each column a role (date, money,
measure, category, yes/no flag) and a Spark type.  Every operator takes its column
names from here unless the caller passes others.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns set by the loader for every landed line.
LOADER_COLUMNS = ["file_id", "line_no", "received_at"]

# The 31 text columns of a visit line, in file order.
VISIT_TEXT_COLUMNS = [
    "Job_Card_No",
    "Customer_ID",
    "Date",
    "Follow_Up_Date",
    "Service_Type",
    "Vehicle_Type",
    "Status",
    "Workshop_Location",
    "Referral_Source",
    "Spare_Parts_Availability",
    "Parts_Source",
    "Service_Priority",
    "Customer_Type",
    "Mechanic_Skill_Level",
    "Payment_Mode",
    "Service_Package",
    "Service_Cost",
    "Parts_Cost",
    "Labour_Cost",
    "Rating",
    "Service_Time_Hours",
    "Wait_Time_Mins",
    "Return_Visit",
    "Fuel_TopUp",
    "Promo_Code_Used",
    "Has_Insurance_Cover",
    "Request_For_Pickup",
    "Home_Service",
    "Towing_Required",
    "Whatsapp_Followup",
    "Mechanic_Notes",
]

DATE_COLUMNS = ["Date", "Follow_Up_Date"]
MONEY_COLUMNS = ["Service_Cost", "Parts_Cost", "Labour_Cost"]
MEASURE_COLUMNS = ["Rating", "Service_Time_Hours", "Wait_Time_Mins"]
NUMERIC_COLUMNS = MONEY_COLUMNS + MEASURE_COLUMNS
CATEGORY_COLUMNS = [
    "Service_Type",
    "Vehicle_Type",
    "Status",
    "Workshop_Location",
    "Referral_Source",
    "Spare_Parts_Availability",
    "Parts_Source",
    "Service_Priority",
    "Customer_Type",
    "Mechanic_Skill_Level",
    "Payment_Mode",
    "Service_Package",
]
FLAG_COLUMNS = [
    "Return_Visit",
    "Fuel_TopUp",
    "Promo_Code_Used",
    "Has_Insurance_Cover",
    "Request_For_Pickup",
    "Home_Service",
    "Towing_Required",
    "Whatsapp_Followup",
]
KEY_COLUMNS = ["Date", "Customer_ID"]

VISIT_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in VISIT_TEXT_COLUMNS]
)


def _clean_type(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.TimestampNTZType()
    if name in NUMERIC_COLUMNS:
        return T.DoubleType()
    if name in FLAG_COLUMNS:
        return T.IntegerType()
    return T.StringType()


CLEAN_VISIT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(c, _clean_type(c)) for c in VISIT_TEXT_COLUMNS]
)

CUSTOMER_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("Customer_ID", T.StringType()),
        T.StructField("total_visits", T.LongType()),
        T.StructField("avg_service_cost", T.DoubleType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("avg_wait_time", T.DoubleType()),
        T.StructField("avg_parts_cost", T.DoubleType()),
        T.StructField("avg_labour_cost", T.DoubleType()),
        T.StructField("last_visit_date", T.TimestampNTZType()),
        T.StructField("first_visit_date", T.TimestampNTZType()),
        T.StructField("return_visit_rate", T.DoubleType()),
        T.StructField("has_insurance", T.IntegerType()),
        T.StructField("used_promo", T.IntegerType()),
        T.StructField("tenure_days", T.LongType()),
        T.StructField("days_since_last_visit", T.LongType()),
        T.StructField("churned", T.IntegerType()),
    ]
)

SEGMENT_SCHEMA = T.StructType(
    CUSTOMER_FEATURE_SCHEMA.fields
    + [T.StructField("ltv_score", T.DoubleType()), T.StructField("ltv_tier", T.StringType())]
)

DEMAND_SERIES_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("Service_Type", T.StringType()),
        T.StructField("Service_Count", T.LongType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("lag_1", T.DoubleType()),
        T.StructField("rolling_7", T.DoubleType()),
    ]
)

# Inputs of the churn model, in vector order.  Recency is left out on purpose:
# it defines the label.
CHURN_FEATURES = [
    "total_visits",
    "avg_service_cost",
    "total_spend",
    "avg_rating",
    "avg_wait_time",
    "avg_parts_cost",
    "avg_labour_cost",
    "tenure_days",
    "return_visit_rate",
    "has_insurance",
    "used_promo",
]

# Leading inputs of the demand model; one indicator per service type follows.
DEMAND_BASE_FEATURES = ["day_of_week", "day_of_month", "month", "is_weekend", "lag_1", "rolling_7"]

VALUE_TIERS = ["Low value", "Medium value", "High value"]
RISK_TIERS = ["Low risk", "Medium risk", "High risk"]
