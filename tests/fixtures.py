"""Small trip tables built in the tests, exercising ties, rounding, gaps and dirt.

All trips, cities and users here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from ridelens.functions.calendar import with_calendar
from ridelens.schema import DELIVERED_COLUMNS, TRIP_COLUMNS, TRIPS

# Eight trips over three cities: a half-cent mean (Lyon), tied hours (8 and 18),
# tied zones (A and B), a leap day and a date in the previous year.
GOLDEN = [
    ("t01", "u01", "Paris", "Zone A", "Zone B", 2.00, 3.50, "2024-01-01 08:00:00"),
    ("t02", "u02", "Paris", "Zone A", "Zone C", 4.00, 5.00, "2024-01-01 08:59:59"),
    ("t03", "u03", "Paris", "Zone B", "Zone B", 6.00, 7.25, "2024-01-01 18:15:00"),
    ("t04", "u04", "Paris", "Zone C", "Zone A", 8.00, 9.00, "2024-01-02 18:30:00"),
    ("t05", "u05", "Paris", "Zone A", "Zone E", 0.50, 1.00, "2024-02-29 00:00:00"),
    ("t06", "u06", "Lyon", "Zone B", "Zone A", 10.00, 12.00, "2024-01-01 08:10:00"),
    ("t07", "u07", "Lyon", "Zone B", "Zone D", 10.25, 12.50, "2024-01-07 23:59:59"),
    ("t08", "u08", "Marseille", "Zone D", "Zone A", 50.00, 25.00, "2023-12-31 18:45:00"),
]

# Dirty rows: a null city, a city whose only distance is null, case and space
# variants, an empty city, a null time, and an exact repeat of a row.
DIRTY = [
    ("d01", "u1", None, "Z01", "Z02", 3.0, 2.0, "2025-03-14 07:00:00"),
    ("d02", "u1", "Nulldist", "Z01", None, None, 2.0, "2025-03-14 07:30:00"),
    ("d03", "u2", "Vaudrelle", "z01", "Z02", -1.0, None, "2025-03-14 08:00:00"),
    ("d04", "u2", "vaudrelle", "Z02", "Z02", 9999.99, 1.5, "2025-03-15 08:00:00"),
    ("d05", "u3", "Vaudrelle ", "Z02", "Z01", 0.0, 1.5, "2025-03-15 09:00:00"),
    ("d06", "u3", "", None, "Z01", 1.25, 1.5, None),
    ("d07", "u4", "Vaudrelle", "Z03", "Z01", 2.5, 3.0, "2025-03-14 08:20:00"),
    ("d07", "u4", "Vaudrelle", "Z03", "Z01", 2.5, 3.0, "2025-03-14 08:20:00"),
]


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def delivered(spark, rows):
    """A DataFrame of delivered trip columns from tuples as above."""
    data = [(*r[:7], _ts(r[7])) for r in rows]
    fields = [TRIPS[c] for c in DELIVERED_COLUMNS]
    from pyspark.sql.types import StructType

    return spark.createDataFrame(data, StructType(fields))


def trips(spark, rows):
    """A trips DataFrame with calendar columns derived from the time."""
    return with_calendar(delivered(spark, rows)).select(*TRIP_COLUMNS)


def empty_trips(spark):
    return spark.createDataFrame([], TRIPS)
