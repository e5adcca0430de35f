"""Streaming queries: each runs its stream over the delivered trips until every
available file is processed, then returns the table the stream keeps current.

The stream source is the ``trip_arrivals.parquet`` table, whether it is one file or a folder of
files; in production it is the landing folder that delivery files arrive in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import schema as S
from ridelens.operators.counters import counter_rows
from ridelens.plans import jobs
from ridelens.plans.ingest import LOAD_TRIPS_SQL, MATERIALIZE_REPORTS_SQL
from ridelens.sources.live import LiveStore, tagged_counters
from ridelens.sources.tables import read_arrivals, read_hour_counters, read_trips, read_zone_counters, table_path
from ridelens.sources.workspace import run_dir
from ridelens.streaming import jobs as streaming


def _arrivals(data_dir: str) -> str:
    """The delivered trips as a glob: a stream reads a plain path only if it is a folder, a glob in either case."""
    return f"{data_dir}/trip_arrivals.parque[t]"


def stream_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into the hour counter; return the counter."""
    root = run_dir(spark, "stream-by-hour")
    streaming.stream_trips_by_hour(spark, _arrivals(data_dir), f"{root}/by_hour", f"{root}/_checkpoint").awaitTermination()
    return streaming.read_snapshot(spark, f"{root}/by_hour", streaming.COUNTS, S.HOUR_COUNTERS)


_ARRIVAL_KEYS = """
SELECT city, strftime("timestamp", '%Y-%m-%d') AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
       zone_start AS zone
FROM trip_arrivals
"""
STREAM_TRIPS_BY_HOUR_SQL = f"SELECT city, date, hour, count(*) AS trip_count FROM ({_ARRIVAL_KEYS}) GROUP BY city, date, hour"


def stream_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into the zone counter; return the counter."""
    root = run_dir(spark, "stream-by-zone")
    streaming.stream_trips_by_zone(spark, _arrivals(data_dir), f"{root}/by_zone", f"{root}/_checkpoint").awaitTermination()
    return streaming.read_snapshot(spark, f"{root}/by_zone", streaming.COUNTS, S.ZONE_COUNTERS)


STREAM_TRIPS_BY_ZONE_SQL = f"SELECT city, zone, count(*) AS trip_count FROM ({_ARRIVAL_KEYS}) GROUP BY city, zone"


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into both counters at once; return both."""
    root = run_dir(spark, "stream-counters")
    counters = f"{root}/counters"
    streaming.stream_counters(spark, _arrivals(data_dir), counters, f"{root}/_checkpoint").awaitTermination()
    return streaming.read_streamed_counters(spark, counters)


STREAM_COUNTERS_SQL = f"""
SELECT 'by_hour' AS counter, city, date, hour, NULL::VARCHAR AS zone, count(*) AS trip_count
FROM ({_ARRIVAL_KEYS}) GROUP BY city, date, hour
UNION ALL
SELECT 'by_zone', city, NULL, NULL, zone, count(*) FROM ({_ARRIVAL_KEYS}) GROUP BY city, zone
"""


def stream_ingest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into a trip store, each once; return the store."""
    root = run_dir(spark, "stream-ingest")
    streaming.stream_ingest_trips(spark, _arrivals(data_dir), f"{root}/trips", f"{root}/_checkpoint").awaitTermination()
    return streaming.read_streamed_store(spark, f"{root}/trips")


STREAM_INGEST_TRIPS_SQL = """
SELECT arrival_id, trip_id, user_id, city, zone_start, zone_end, distance_km, price_eur, "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour, strftime("timestamp", '%A') AS day_of_week,
       strftime("timestamp", '%Y-%m-%d') AS date
FROM trip_arrivals
"""


def stream_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into the store that holds the trips table, with both stored counters; return the store."""
    root = run_dir(spark, "stream-live")
    stored = tagged_counters(*(read(spark, table_path(data_dir, name)) for read, name in ((read_hour_counters, "hour_counters"), (read_zone_counters, "zone_counters"))))
    store = LiveStore(spark, f"{root}/store")
    store.replace(read_trips(spark, table_path(data_dir, "trips")), lambda _: (stored, None))
    streaming.stream_live_store(spark, _arrivals(data_dir), store.root, f"{root}/_checkpoint").awaitTermination()
    return store.trips()


STREAM_LIVE_STORE_SQL = f"SELECT * FROM trips UNION ALL {LOAD_TRIPS_SQL}"


def archive_trips(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Stream the delivered trips into the live store, then archive those over 365 days old; return both, tagged by ``store``.

    ``now`` is the latest delivery's time unless given.
    """
    root = run_dir(spark, "archive")
    store = LiveStore(spark, f"{root}/store")
    store.replace(read_trips(spark, table_path(data_dir, "trips")), lambda trips: (counter_rows(trips), None))
    streaming.stream_live_store(spark, _arrivals(data_dir), store.root, f"{root}/_checkpoint").awaitTermination()
    now = now or read_arrivals(spark, table_path(data_dir, "trip_arrivals")).agg(F.max("arrived_at")).first()[0]
    if jobs.archive_trips(spark, store.root, now):
        # Nobody else reads this run's own store.
        store.empty_replaced()
    parts = [trips.select(F.lit(name).alias("store"), "*") for name, trips in (("live", store.trips()), ("archive", store.archive()))]
    return parts[0].unionByName(parts[1])


ARCHIVE_TRIPS_SQL = f"""
SELECT CASE WHEN "timestamp" <= (SELECT max(arrived_at) FROM trip_arrivals) - INTERVAL 365 DAY THEN 'archive' ELSE 'live' END AS store, *
FROM ({STREAM_LIVE_STORE_SQL})
"""


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered trips into the five reports; return them."""
    root = run_dir(spark, "stream-reports")
    streaming.stream_reports(spark, _arrivals(data_dir), f"{root}/reports", f"{root}/_checkpoint").awaitTermination()
    return streaming.read_streamed_reports(spark, f"{root}/reports")


STREAM_REPORTS_SQL = MATERIALIZE_REPORTS_SQL.replace("FROM trips", f"FROM ({LOAD_TRIPS_SQL})")
