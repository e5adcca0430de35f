"""Declared schemas of every table the library reads or writes.

All fields are nullable: the trip store is loaded from dirty sources and the
reports must keep whatever the data holds. Reading always passes one of these
schemas, so nothing is inferred from files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Trip facts as the report jobs read them; calendar columns are fixed at load time.
TRIPS = _schema(
    ("trip_id", StringType()),
    ("user_id", StringType()),
    ("city", StringType()),
    ("zone_start", StringType()),
    ("zone_end", StringType()),
    ("distance_km", DoubleType()),
    ("price_eur", DoubleType()),
    ("timestamp", TimestampNTZType()),
    ("hour", IntegerType()),
    ("day_of_week", StringType()),
    ("date", StringType()),
)
TRIP_COLUMNS = tuple(TRIPS.fieldNames())
CALENDAR_COLUMNS = ("hour", "day_of_week", "date")
# The trip columns a delivery carries; the calendar ones are derived on load.
DELIVERED_COLUMNS = tuple(c for c in TRIP_COLUMNS if c not in CALENDAR_COLUMNS)

# Trips delivered after the store was loaded, in delivery batches.
ARRIVALS = _schema(
    ("arrival_id", LongType()),
    ("batch_id", LongType()),
    ("arrived_at", TimestampNTZType()),
    ("trip_id", StringType()),
    ("user_id", StringType()),
    ("city", StringType()),
    ("zone_start", StringType()),
    ("zone_end", StringType()),
    ("distance_km", DoubleType()),
    ("price_eur", DoubleType()),
    ("timestamp", TimestampNTZType()),
)

# Trips streamed into the store keep their delivery id.
STREAMED_TRIPS = _schema(("arrival_id", LongType()), *[(f.name, f.dataType) for f in TRIPS.fields])

# Raw export of the document store: one JSON text per document.
TRIP_DOCUMENTS = _schema(("doc_id", StringType()), ("body", StringType()))

# The fields read from an exported trip document, with the types they are read as.
# Calendar fields in a document are not read: they are derived from the time.
TRIP_DOCUMENT = _schema(*[(f.name, f.dataType) for f in TRIPS.fields if f.name not in ("hour", "day_of_week", "date")])

IMPORTED_DOCUMENTS = _schema(
    ("doc_id", StringType()),
    ("status", StringType()),
    *[(f.name, f.dataType) for f in TRIPS.fields],
)
QUARANTINE = _schema(("doc_id", StringType()), ("reason", StringType()), ("body", StringType()))

HOUR_COUNTERS = _schema(
    ("city", StringType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("trip_count", LongType()),
)
ZONE_COUNTERS = _schema(("city", StringType()), ("zone", StringType()), ("trip_count", LongType()))
HOUR_KEYS = ("city", "date", "hour")
ZONE_KEYS = ("city", "zone")

# Log of dashboard API calls with their parameters as received.
API_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("endpoint", StringType()),
    ("city", StringType()),
    ("date", StringType()),
    ("limit_n", IntegerType()),
)

# The five stored dashboard reports.
REPORT_SCHEMAS = {
    "daily": _schema(("date", StringType()), ("trip_count", LongType())),
    "avg_distance": _schema(("city", StringType()), ("avg_distance", DoubleType()), ("trip_count", LongType())),
    "rush_hours": _schema(("hour", IntegerType()), ("trip_count", LongType())),
    "top_zones": _schema(("zone", StringType()), ("trip_count", LongType())),
    "by_day_of_week": _schema(("city", StringType()), ("day_of_week", StringType()), ("trip_count", LongType())),
}
REPORT_NAMES = tuple(REPORT_SCHEMAS)

# All five reports in one long table, tagged by report; unused columns are null.
REPORT_ROWS = _schema(
    ("report", StringType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("city", StringType()),
    ("zone", StringType()),
    ("day_of_week", StringType()),
    ("avg_distance", DoubleType()),
    ("trip_count", LongType()),
)

# Both counter tables in one long table, tagged by counter; unused keys are null.
COUNTER_ROWS = _schema(
    ("counter", StringType()),
    ("city", StringType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("zone", StringType()),
    ("trip_count", LongType()),
)

# Trips per city, date and hour beside the number that was forecast.
DEMAND_FORECAST = _schema(
    ("city", StringType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("trip_count", LongType()),
    ("predicted_count", DoubleType()),
)

# Commit log of a versioned table: one row per committed version.
COUNTER_LOG = _schema(("version", LongType()))
# What a version of the live store consists of: its oldest load, and the last batch of each stream.
STORE_PROGRESS = _schema(
    ("first_load", LongType()),
    ("streams", MapType(StringType(), LongType())),
    ("replaced", ArrayType(LongType())),
    ("archived", ArrayType(LongType())),
)
