"""A hand-worked set of nine cleaned visits (January 2024; the 1st is a Monday)."""

from __future__ import annotations

import datetime as dt

from servicebay.schema import CLEAN_VISIT_SCHEMA

NINE_VISITS = [
    ("A", 1, "oil", 100.0),
    ("A", 3, "oil", 200.0),
    ("A", 9, "brake", 300.0),
    ("B", 1, "oil", 100.0),
    ("B", 7, "brake", 100.0),
    ("C", 2, "brake", 200.0),
    ("D", 6, "oil", 50.0),
    ("E", 3, "oil", 400.0),
    ("E", 8, None, 100.0),
]


def nine_visits(spark):
    rows = []
    for i, (customer, day, kind, cost) in enumerate(NINE_VISITS):
        values = {name: None for name in CLEAN_VISIT_SCHEMA.names}
        values.update(
            file_id=1,
            line_no=i + 1,
            Customer_ID=customer,
            Date=dt.datetime(2024, 1, day),
            Service_Type=kind,
            Service_Cost=cost,
        )
        rows.append(tuple(values[n] for n in CLEAN_VISIT_SCHEMA.names))
    return spark.createDataFrame(rows, CLEAN_VISIT_SCHEMA)
