"""Which earlier visit a return visit belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .customers import whole_days


def link_return_visits(visits: DataFrame) -> DataFrame:
    """The last visit of the same customer and vehicle type before each return visit, null without one.

    ``visits`` has one row per job card.  Of several visits at that time the largest job card counts; a visit without
    a vehicle type matches nothing.  Visits are first reduced to one per customer, vehicle type and time.  The
    times are searched month by month, and a month's first time takes the last one of the months before, so even
    a fleet account with a tenth of all visits is spread over its months.
    """
    key = ["Customer_ID", "Vehicle_Type"]
    times = (
        visits.filter("Vehicle_Type is not null")
        .groupBy(*key, "Date")
        .agg(F.max("Job_Card_No").alias("card"))
        .withColumn("month", F.trunc(F.to_date("Date"), "month"))
    )
    visit = F.struct("Date", "card")
    months = times.groupBy(*key, "month").agg(F.max(visit).alias("last"))
    months = months.withColumn("carried", F.lag("last").over(Window.partitionBy(*key).orderBy("month"))).drop("last")
    within = Window.partitionBy(*key, "month").orderBy("Date")
    linked = (
        times.withColumn("before", F.lag(visit).over(within))
        .join(months, [*key, "month"])
        .select(*key, "Date", F.coalesce("before", "carried").alias("earlier"))
    )
    returns = visits.filter("Return_Visit = 1").select("Job_Card_No", *key, "Date")
    return returns.join(linked, [*key, "Date"], "left").select(
        "Job_Card_No",
        "Customer_ID",
        "Date",
        F.col("earlier.card").alias("earlier_job_card"),
        F.col("earlier.Date").alias("earlier_date"),
        whole_days(F.col("earlier.Date"), F.col("Date")).alias("days_between"),
    )
