"""Store-writing queries: report job, loads, reloads, layout, imports and counter upkeep.

Each function takes ``(spark, data_dir)``, runs its job into a fresh folder under
the session's ``spark.checkpoint.dir`` and returns what the job stored, read back
with the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens import schema as S
from ridelens.operators import counters as counter_ops
from ridelens.operators import quality
from ridelens.plans import jobs
from ridelens.plans.dashboard import DAILY_COUNTS_SQL, DEFAULT_CITY, DEFAULT_DATE, _trips
from ridelens.sources import documents
from ridelens.sources.live import LiveStore
from ridelens.sources.store import CounterTable, lookup_trips, read_stored_reports, write_trip_store
from ridelens.sources.tables import (
    read_arrivals,
    read_hour_counters,
    read_trip_documents,
    read_zone_counters,
    table_path,
)
from ridelens.sources.workspace import run_dir


def _arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_arrivals(spark, table_path(data_dir, "trip_arrivals"))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_documents(spark, table_path(data_dir, "trip_documents"))


def materialize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job over the trip store; return the five stored reports in long form."""
    root = run_dir(spark, "reports")
    jobs.materialize_reports(_trips(spark, data_dir), root)
    return read_stored_reports(spark, root)


MATERIALIZE_REPORTS_SQL = """
SELECT 'daily' AS report, date, NULL::INTEGER AS hour, NULL AS city, NULL AS zone, NULL AS day_of_week,
       NULL::DOUBLE AS avg_distance, count(*) AS trip_count FROM trips GROUP BY date
UNION ALL
SELECT 'avg_distance', NULL, NULL, city, NULL, NULL, round(avg(distance_km), 2), count(*) FROM trips GROUP BY city
UNION ALL
SELECT 'rush_hours', NULL, hour, NULL, NULL, NULL, NULL, count(*) FROM trips GROUP BY hour
UNION ALL
SELECT 'top_zones', NULL, NULL, NULL, zone_start, NULL, NULL, count(*) FROM trips GROUP BY zone_start
UNION ALL
SELECT 'by_day_of_week', NULL, NULL, city, NULL, day_of_week, NULL, count(*) FROM trips GROUP BY city, day_of_week
"""


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered trips as a new trip store, rebuild both counters; return the store."""
    root = run_dir(spark, "load")
    jobs.load_trips(spark, _arrivals(spark, data_dir), root)
    return LiveStore(spark, root).trips()


_ARRIVALS_AS_TRIPS = """
SELECT trip_id, user_id, city, zone_start, zone_end, distance_km, price_eur, "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour, strftime("timestamp", '%A') AS day_of_week,
       strftime("timestamp", '%Y-%m-%d') AS date
FROM trip_arrivals
"""
LOAD_TRIPS_SQL = _ARRIVALS_AS_TRIPS


def reload_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace store, counters and reports with the trips table; row count per written table."""
    return jobs.reload_store(spark, _trips(spark, data_dir), run_dir(spark, "reload"))


RELOAD_STORE_SQL = """
SELECT 'trips' AS table_name, count(*) AS row_count FROM trips
UNION ALL SELECT 'trips_by_hour', count(*) FROM (SELECT DISTINCT city, date, hour FROM trips)
UNION ALL SELECT 'trips_by_zone', count(*) FROM (SELECT DISTINCT city, zone_start FROM trips)
UNION ALL SELECT 'daily', count(*) FROM (SELECT DISTINCT date FROM trips)
UNION ALL SELECT 'rush_hours', count(*) FROM (SELECT DISTINCT hour FROM trips)
UNION ALL SELECT 'avg_distance', count(*) FROM (SELECT DISTINCT city FROM trips)
UNION ALL SELECT 'top_zones', count(*) FROM (SELECT DISTINCT zone_start FROM trips)
UNION ALL SELECT 'by_day_of_week', count(*) FROM (SELECT DISTINCT city, day_of_week FROM trips)
"""


def write_partitioned_trips(
    spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY, date: str | None = DEFAULT_DATE
) -> DataFrame:
    """Write the trips laid out by city and date, then look up one city and date."""
    store = f"{run_dir(spark, 'layout')}/trips"
    write_trip_store(_trips(spark, data_dir), store)
    return lookup_trips(spark, store, city, date)


WRITE_PARTITIONED_TRIPS_SQL = f"SELECT * FROM trips WHERE city = '{DEFAULT_CITY}' AND date = '{DEFAULT_DATE}'"


def read_report(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """Run the report job, then serve the daily report as the API does."""
    reports = f"{run_dir(spark, 'serve')}/reports"
    trips = _trips(spark, data_dir)
    jobs.materialize_reports(trips, reports)
    return jobs.serve_daily_report(spark, reports, trips, city)


READ_REPORT_SQL = DAILY_COUNTS_SQL


def serve_reports(spark: SparkSession, data_dir: str, city: str | None = None, limit: int = 10) -> DataFrame:
    """Run the report job, then serve the hourly, city, top-zones and weekday reports as the API does."""
    reports = f"{run_dir(spark, 'serve')}/reports"
    trips = _trips(spark, data_dir)
    jobs.materialize_reports(trips, reports)
    return jobs.serve_other_reports(spark, reports, trips, city, limit)


SERVE_REPORTS_SQL = """
SELECT 'rush_hours' AS report, hour, NULL AS city, NULL AS zone, NULL AS day_of_week,
       NULL::DOUBLE AS avg_distance, count(*) AS trip_count FROM trips GROUP BY hour
UNION ALL
SELECT 'avg_distance', NULL, city, NULL, NULL, round(avg(distance_km), 2), count(*) FROM trips GROUP BY city
UNION ALL
SELECT * FROM (SELECT 'top_zones', NULL, NULL, zone_start, NULL, NULL, count(*) AS n FROM trips
               GROUP BY zone_start ORDER BY n DESC, zone_start NULLS FIRST LIMIT 10)
UNION ALL
SELECT 'by_day_of_week', NULL, city, NULL, day_of_week, NULL, count(*) FROM trips GROUP BY city, day_of_week
"""


def import_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the document export into a trip store and quarantine; return each document's status."""
    root = run_dir(spark, "import")
    return jobs.import_documents(_documents(spark, data_dir), f"{root}/trips", f"{root}/quarantine").documents


def quarantine_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents the import rejects, with the first failing check and the raw body."""
    return documents.quarantine_trip_documents(_documents(spark, data_dir))


def merge_hour_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the delivered trips into the stored (city, date, hour) counters; return the new table."""
    table = CounterTable(spark, f"{run_dir(spark, 'hour-counters')}", S.HOUR_KEYS, S.HOUR_COUNTERS)
    table.initialize(read_hour_counters(spark, table_path(data_dir, "hour_counters")))
    table.apply(_arrivals(spark, data_dir), counter_ops.arrivals_by_hour)
    return table.read()


MERGE_HOUR_COUNTERS_SQL = f"""
SELECT city, date, hour, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM (
  SELECT city, date, hour, trip_count FROM hour_counters
  UNION ALL
  SELECT city, date, hour, count(*) FROM ({_ARRIVALS_AS_TRIPS}) GROUP BY city, date, hour
) GROUP BY city, date, hour
"""


def merge_zone_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the delivered trips into the stored (city, zone) counters; return the new table."""
    table = CounterTable(spark, f"{run_dir(spark, 'zone-counters')}", S.ZONE_KEYS, S.ZONE_COUNTERS)
    table.initialize(read_zone_counters(spark, table_path(data_dir, "zone_counters")))
    table.apply(_arrivals(spark, data_dir), counter_ops.trips_by_zone)
    return table.read()


MERGE_ZONE_COUNTERS_SQL = """
SELECT city, zone, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM (
  SELECT city, zone, trip_count FROM zone_counters
  UNION ALL
  SELECT city, zone_start, count(*) FROM trip_arrivals GROUP BY city, zone_start
) GROUP BY city, zone
"""


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, date, hour) keys where the stored counter and the trip store disagree."""
    stored = read_hour_counters(spark, table_path(data_dir, "hour_counters"))
    return counter_ops.counter_reconciliation(stored, _trips(spark, data_dir))


COUNTER_RECONCILIATION_SQL = """
WITH counted AS (SELECT city, date, hour, count(*) AS n FROM trips GROUP BY city, date, hour)
SELECT coalesce(s.city, c.city) AS city, coalesce(s.date, c.date) AS date, coalesce(s.hour, c.hour) AS hour,
       coalesce(s.trip_count, 0) AS stored_count, coalesce(c.n, 0) AS trip_count,
       coalesce(s.trip_count, 0) - coalesce(c.n, 0) AS difference
FROM hour_counters s FULL OUTER JOIN counted c ON s.city = c.city AND s.date = c.date AND s.hour = c.hour
WHERE coalesce(s.trip_count, 0) <> coalesce(c.n, 0)
"""


def zone_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, zone) keys where the stored zone counter and the trip store disagree."""
    stored = read_zone_counters(spark, table_path(data_dir, "zone_counters"))
    return counter_ops.zone_counter_reconciliation(stored, _trips(spark, data_dir))


ZONE_COUNTER_RECONCILIATION_SQL = """
WITH counted AS (SELECT city, zone_start AS zone, count(*) AS n FROM trips GROUP BY city, zone_start)
SELECT coalesce(s.city, c.city) AS city, coalesce(s.zone, c.zone) AS zone,
       coalesce(s.trip_count, 0) AS stored_count, coalesce(c.n, 0) AS trip_count,
       coalesce(s.trip_count, 0) - coalesce(c.n, 0) AS difference
FROM zone_counters s FULL OUTER JOIN counted c ON s.city = c.city AND s.zone = c.zone
WHERE coalesce(s.trip_count, 0) <> coalesce(c.n, 0)
"""


def delivery_batch_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: arrivals, redeliveries, trips already stored, late event times."""
    return quality.delivery_batch_quality(_arrivals(spark, data_dir), _trips(spark, data_dir))


DELIVERY_BATCH_QUALITY_SQL = """
WITH flagged AS (
  SELECT a.*, row_number() OVER (PARTITION BY trip_id ORDER BY arrival_id) > 1 AS redelivered,
         trip_id IN (SELECT trip_id FROM trips) AS stored
  FROM trip_arrivals a
)
SELECT batch_id, count(*) AS arrivals,
       count(*) FILTER (WHERE redelivered) AS redelivered,
       count(*) FILTER (WHERE stored) AS already_stored,
       count(*) FILTER (WHERE "timestamp" < arrived_at - INTERVAL 1 DAY) AS late,
       count(*) FILTER (WHERE "timestamp" < arrived_at - INTERVAL 365 DAY) AS very_late,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS no_time
FROM flagged GROUP BY batch_id ORDER BY batch_id
"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids stored more than once in the trip store, with their number of copies."""
    return quality.duplicate_trips(_trips(spark, data_dir))


DUPLICATE_TRIPS_SQL = """
SELECT trip_id, count(*) AS copies, first(city ORDER BY city NULLS LAST) AS city
FROM trips GROUP BY trip_id HAVING count(*) > 1
"""
