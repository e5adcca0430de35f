"""Queries beyond the dashboard: clean trips, journeys, flows, revenue, vehicles, riders and a demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import cleaning, journeys, planning, riders
from ridelens.plans import jobs
from ridelens.plans.dashboard import _trips
from ridelens.plans.ingest import _arrivals
from ridelens.sources.live import LiveStore
from ridelens.sources.tables import read_zone_counters, table_path
from ridelens.sources.workspace import run_dir


def clean_trip_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every stored or delivered trip once, with standard city and zone labels; return the store."""
    labels = read_zone_counters(spark, table_path(data_dir, "zone_counters"))
    root = run_dir(spark, "clean")
    jobs.reload_store(spark, cleaning.clean_trips(_trips(spark, data_dir), _arrivals(spark, data_dir), labels), root)
    return LiveStore(spark, root).trips()


def _folded(value: str) -> str:
    return f"lower(nfc_normalize(regexp_replace({value}, '^\\s+|\\s+$', '', 'g')))"


def _labelled(column: str, label: str) -> str:
    return f"coalesce((SELECT min({label}) FROM zone_counters z WHERE {_folded('z.' + label)} = {_folded('t.' + column)}), {column}) AS {column}"


CLEAN_TRIP_STORE_SQL = f"""
WITH last_delivery AS (SELECT max(arrival_id) AS arrival_id FROM trip_arrivals GROUP BY trip_id),
latest AS (
  SELECT trip_id, user_id, city, zone_start, zone_end, distance_km, price_eur, "timestamp"
  FROM trip_arrivals JOIN last_delivery USING (arrival_id)
  UNION ALL
  SELECT DISTINCT trip_id, user_id, city, zone_start, zone_end, distance_km, price_eur, "timestamp"
  FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM trip_arrivals)
)
SELECT trip_id, user_id, {_labelled("city", "city")}, {_labelled("zone_start", "zone")}, {_labelled("zone_end", "zone")},
       distance_km, price_eur, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour,
       strftime("timestamp", '%A') AS day_of_week, strftime("timestamp", '%Y-%m-%d') AS date
FROM latest t
"""


def link_journeys(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Riders' consecutive trips linked into journeys, with where each one starts and ends."""
    return journeys.link_journeys(_trips(spark, data_dir), gap_minutes)


LINK_JOURNEYS_SQL = """
WITH legs AS (SELECT DISTINCT * FROM trips WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
begun AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM legs WINDOW w AS (PARTITION BY user_id, city ORDER BY "timestamp", trip_id)
),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id, city ORDER BY "timestamp", trip_id) AS journey FROM begun)
SELECT user_id, city, min("timestamp") AS journey_start, max("timestamp") AS last_start, count(*) AS trip_count,
       first(zone_start ORDER BY "timestamp", trip_id) AS first_zone, last(zone_end ORDER BY "timestamp", trip_id) AS last_zone,
       sum(distance_km) AS distance_km
FROM numbered GROUP BY user_id, city, journey
"""


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every pair of zones of each city, with their share of the departures."""
    return planning.zone_flows(_trips(spark, data_dir))


ZONE_FLOWS_SQL = """
SELECT city, zone_start, zone_end, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY city, zone_start) AS share, avg(distance_km) AS avg_distance
FROM trips GROUP BY city, zone_start, zone_end
"""


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare revenue per city and month, per city and in total, each trip counted once."""
    return planning.revenue_report(_trips(spark, data_dir))


REVENUE_REPORT_SQL = """
WITH paid AS (SELECT DISTINCT trip_id, city, strftime("timestamp", '%Y-%m') AS month, price_eur FROM trips)
SELECT 'city_month' AS level, city, month, count(*) AS trip_count, coalesce(sum(price_eur), 0) AS revenue FROM paid GROUP BY city, month
UNION ALL SELECT 'city', city, NULL, count(*), coalesce(sum(price_eur), 0) FROM paid GROUP BY city
UNION ALL SELECT 'total', NULL, NULL, count(*), coalesce(sum(price_eur), 0) FROM paid
"""


def forecast_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast for the four weeks after the latest trip; return the forecast of the latest four weeks beside what happened."""
    return jobs.forecast_demand(_trips(spark, data_dir), f"{run_dir(spark, 'forecast')}/next")


def publish_open_data(spark: SparkSession, data_dir: str, min_riders: int = 5) -> DataFrame:
    """Write trip flows as open data, in the finest time detail in which enough riders share them; return them."""
    path = f"{run_dir(spark, 'open-data')}/flows"
    jobs.publish_open_data(_trips(spark, data_dir), path, min_riders)
    return spark.read.parquet(path)


def _open_period(name: str, source: str, length: int) -> str:
    """The trips that ``source`` leaves over, by a coarser period, and the groups of them with enough riders."""
    return f"""
{name} AS (SELECT trip_id, user_id, city, zone_start, zone_end, period[:{length}] AS period FROM {source}),
{name}_open AS (SELECT city, zone_start, zone_end, period, count(*) AS trip_count FROM {name} GROUP BY ALL HAVING count(DISTINCT user_id) >= 5),
{name}_left AS (
  SELECT * FROM {name} t WHERE NOT EXISTS (
    SELECT 1 FROM {name}_open o WHERE o.city IS NOT DISTINCT FROM t.city AND o.zone_start IS NOT DISTINCT FROM t.zone_start
      AND o.zone_end IS NOT DISTINCT FROM t.zone_end AND o.period = t.period
  )
)"""


PUBLISH_OPEN_DATA_SQL = f"""
WITH known AS (
  SELECT DISTINCT trip_id, user_id, city, zone_start, zone_end, strftime("timestamp", '%Y-%m-%d %H') AS period
  FROM trips WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
),{_open_period("hours", "known", 13)},{_open_period("dates", "hours_left", 10)},{_open_period("months", "dates_left", 7)},{_open_period("years", "months_left", 4)}
SELECT * FROM hours_open UNION ALL SELECT * FROM dates_open UNION ALL SELECT * FROM months_open UNION ALL SELECT * FROM years_open
"""


def vehicle_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles that must stand in each zone when a day starts, so that no trip lacks one."""
    return planning.vehicle_placement(_trips(spark, data_dir))


VEHICLE_PLACEMENT_SQL = """
WITH once AS (
  SELECT DISTINCT trip_id, city, strftime("timestamp", '%Y-%m-%d') AS date, "timestamp", zone_start, zone_end
  FROM trips WHERE "timestamp" IS NOT NULL AND zone_start IS NOT NULL AND zone_end IS NOT NULL
),
moves AS (
  SELECT city, date, "timestamp", trip_id, zone_start AS zone, 1 AS taken FROM once
  UNION ALL SELECT city, date, "timestamp", trip_id, zone_end, -1 FROM once
),
lacking AS (
  SELECT *, sum(taken) OVER (PARTITION BY city, date, zone ORDER BY "timestamp", trip_id, taken DESC ROWS UNBOUNDED PRECEDING) AS lacking FROM moves
)
SELECT city, date, zone, count(*) FILTER (taken = 1) AS departures, count(*) FILTER (taken = -1) AS arrivals,
       greatest(max(lacking), 0) AS vehicles_needed
FROM lacking GROUP BY city, date, zone
"""


def unusual_days(spark: SparkSession, data_dir: str, factor: float = 4.0) -> DataFrame:
    """Trips of every city and date beside what is usual there, with the days that are far from it marked."""
    return planning.unusual_days(_trips(spark, data_dir), factor)


UNUSUAL_DAYS_SQL = """
WITH timed AS (SELECT city, CAST("timestamp" AS DATE) AS day FROM trips WHERE "timestamp" IS NOT NULL),
dates AS (
  SELECT city, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM timed), INTERVAL 1 DAY)) AS DATE) AS day FROM timed GROUP BY city
),
counted AS (SELECT city, day, count(*) - 1 AS trip_count FROM (SELECT * FROM timed UNION ALL SELECT * FROM dates) GROUP BY city, day),
usual AS (
  SELECT a.city, a.day, any_value(a.trip_count) AS trip_count, median(b.trip_count) AS usual_count
  FROM counted a LEFT JOIN counted b ON a.city IS NOT DISTINCT FROM b.city AND abs(a.day - b.day) IN (7, 14, 21, 28)
  GROUP BY a.city, a.day
)
SELECT city, strftime(day, '%Y-%m-%d') AS date, trip_count, usual_count,
       coalesce(abs(trip_count - usual_count) > 4 * sqrt(greatest(usual_count, 1)), false) AS unusual
FROM usual
"""


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new riders still ride in the months after."""
    return riders.rider_retention(_trips(spark, data_dir))


RIDER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', "timestamp") AS month FROM trips WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
since AS (SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS first FROM active),
counted AS (SELECT first, date_diff('month', first, month) AS months_since, count(*) AS active_riders FROM since GROUP BY ALL)
SELECT strftime(first, '%Y-%m') AS first_month, CAST(months_since AS INTEGER) AS months_since,
       max(active_riders) FILTER (months_since = 0) OVER (PARTITION BY first) AS new_riders, active_riders,
       active_riders / max(active_riders) FILTER (months_since = 0) OVER (PARTITION BY first) AS share
FROM counted
"""
