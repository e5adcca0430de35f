"""Dashboard queries over the trip store, one function per query.

Each function takes ``(spark, data_dir)``, reads ``<data_dir>/trips.parquet``
(or the table it names) with the declared schema and returns the lazy result.
Each query's reference SQL, in DuckDB's dialect over the same tables registered
as views under their names, follows it; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.functions import calendar
from ridelens.operators import filters, kpis, reports
from ridelens.operators import counters as counter_ops
from ridelens.schema import CALENDAR_COLUMNS
from ridelens.sources.tables import read_arrivals, read_trips, table_path
from ridelens.sources.workspace import checkpointed

# Parameter defaults of the dashboard's sample queries.
DEFAULT_CITY = "Vaudrelle"
DEFAULT_DATE = "2025-03-14"


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trips(spark, table_path(data_dir, "trips"))


def read_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored trip row, unchanged, with the declared schema."""
    return _trips(spark, data_dir)


READ_TRIPS_SQL = "SELECT * FROM trips"


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered trips with hour, weekday and date derived from their start time."""
    arrivals = read_arrivals(spark, table_path(data_dir, "trip_arrivals"))
    return calendar.with_calendar(arrivals).select("arrival_id", "trip_id", "timestamp", *CALENDAR_COLUMNS)


WITH_CALENDAR_SQL = """
SELECT arrival_id, trip_id, "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour,
       strftime("timestamp", '%A') AS day_of_week,
       strftime("timestamp", '%Y-%m-%d') AS date
FROM trip_arrivals
"""


def total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of trips in the store."""
    return reports.total_count(_trips(spark, data_dir))


TOTAL_COUNT_SQL = "SELECT count(*) AS trip_count FROM trips"


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per stored date, date ascending."""
    return reports.daily_counts(_trips(spark, data_dir))


DAILY_COUNTS_SQL = "SELECT date, count(*) AS trip_count FROM trips GROUP BY date ORDER BY date"


def daily_counts_city(spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Trips per date for one city (exact match), date ascending."""
    return reports.daily_counts(_trips(spark, data_dir), city)


DAILY_COUNTS_CITY_SQL = f"""
SELECT date, count(*) AS trip_count FROM trips WHERE city = '{DEFAULT_CITY}'
GROUP BY date ORDER BY date
"""


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour of day over all dates, hour ascending."""
    return reports.hourly_counts(_trips(spark, data_dir))


HOURLY_COUNTS_SQL = "SELECT hour, count(*) AS trip_count FROM trips GROUP BY hour ORDER BY hour"


def hourly_counts_city(spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Trips per hour of day for one city (exact match), hour ascending."""
    return reports.hourly_counts(_trips(spark, data_dir), city)


HOURLY_COUNTS_CITY_SQL = f"""
SELECT hour, count(*) AS trip_count FROM trips WHERE city = '{DEFAULT_CITY}'
GROUP BY hour ORDER BY hour
"""


def city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance and trips per city, longest mean first (the stored city report)."""
    return reports.city_stats(_trips(spark, data_dir))


CITY_STATS_SQL = """
SELECT city, round(avg(distance_km), 2) AS avg_distance, count(*) AS trip_count
FROM trips GROUP BY city ORDER BY avg_distance DESC, city
"""


def city_stats_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance (half to even) and trips per city, busiest first (the live city report)."""
    return reports.city_stats(_trips(spark, data_dir), order_by="trip_count", half_even=True)


CITY_STATS_BY_COUNT_SQL = """
SELECT city, round_even(avg(distance_km), 2) AS avg_distance, count(*) AS trip_count
FROM trips GROUP BY city ORDER BY trip_count DESC, city
"""


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per zone, cities pooled, busiest first."""
    return reports.zone_counts(_trips(spark, data_dir))


ZONE_COUNTS_SQL = """
SELECT zone_start AS zone, count(*) AS trip_count FROM trips
GROUP BY zone_start ORDER BY trip_count DESC, zone NULLS FIRST
"""


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per city and weekday in the stored report's order."""
    return reports.weekday_counts(_trips(spark, data_dir))


WEEKDAY_COUNTS_SQL = """
SELECT city, day_of_week, count(*) AS trip_count FROM trips
GROUP BY city, day_of_week ORDER BY city DESC, trip_count DESC, day_of_week
"""


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct city values, ascending."""
    return reports.distinct_cities(_trips(spark, data_dir))


DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM trips ORDER BY city NULLS FIRST"


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per city, date and hour (the hour counter)."""
    return counter_ops.trips_by_hour(_trips(spark, data_dir))


TRIPS_BY_HOUR_SQL = "SELECT city, date, hour, count(*) AS trip_count FROM trips GROUP BY city, date, hour"


def trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per city and zone (the zone counter)."""
    return counter_ops.trips_by_zone(_trips(spark, data_dir))


TRIPS_BY_ZONE_SQL = "SELECT city, zone_start AS zone, count(*) AS trip_count FROM trips GROUP BY city, zone_start"


def top_zones(spark: SparkSession, data_dir: str, limit: int = reports.DEFAULT_TOP_ZONES) -> DataFrame:
    """The busiest departure zones, up to a limit."""
    return reports.top_zones(_trips(spark, data_dir), limit)


TOP_ZONES_SQL = """
SELECT zone_start AS zone, count(*) AS trip_count FROM trips
GROUP BY zone_start ORDER BY trip_count DESC, zone NULLS FIRST LIMIT 10
"""


def recent_daily_counts(
    spark: SparkSession, data_dir: str, days: int = reports.DEFAULT_RECENT_DAYS, city: str | None = None
) -> DataFrame:
    """Trips per date over the latest dates that have trips, date ascending."""
    return reports.recent_daily_counts(_trips(spark, data_dir), days, city)


RECENT_DAILY_COUNTS_SQL = """
SELECT * FROM (
  SELECT date, count(*) AS trip_count FROM trips WHERE date IS NOT NULL
  GROUP BY date ORDER BY date DESC LIMIT 30
) ORDER BY date
"""


def filter_trips_city(spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Every trip of one city (exact match)."""
    return filters.filter_trips(_trips(spark, data_dir), city)


FILTER_TRIPS_CITY_SQL = f"SELECT * FROM trips WHERE city = '{DEFAULT_CITY}'"


def filter_trips_city_date(
    spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY, date: str | None = DEFAULT_DATE
) -> DataFrame:
    """Every trip of one city on one date (exact match)."""
    return filters.filter_trips(_trips(spark, data_dir), city, date)


FILTER_TRIPS_CITY_DATE_SQL = f"SELECT * FROM trips WHERE city = '{DEFAULT_CITY}' AND date = '{DEFAULT_DATE}'"


def list_trips(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    date: str | None = None,
    limit: int = filters.LISTING_DEFAULT,
) -> DataFrame:
    """A page of trips, earliest first, optionally for a city and a date."""
    return filters.list_trips(_trips(spark, data_dir), city, date, limit)


LIST_TRIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "timestamp" ASC NULLS LAST, trip_id) AS INTEGER) AS row_no, *
FROM (SELECT * FROM trips ORDER BY "timestamp" ASC NULLS LAST, trip_id LIMIT 100)
"""


def daily_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per city and date, for every city at once."""
    return reports.daily_counts_by_city(_trips(spark, data_dir))


DAILY_COUNTS_BY_CITY_SQL = "SELECT city, date, count(*) AS trip_count FROM trips GROUP BY city, date"


def hourly_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per city and hour of day, for every city at once."""
    return reports.hourly_counts_by_city(_trips(spark, data_dir))


HOURLY_COUNTS_BY_CITY_SQL = "SELECT city, hour, count(*) AS trip_count FROM trips GROUP BY city, hour"


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline total of trips."""
    return kpis.total_trips(_trips(spark, data_dir))


TOTAL_TRIPS_SQL = "SELECT count(*) AS total_trips FROM trips"


def city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline number of distinct city values."""
    return kpis.city_count(_trips(spark, data_dir))


CITY_COUNT_SQL = "SELECT count(*) AS city_count FROM (SELECT city FROM trips GROUP BY city)"


def mean_city_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline mean distance: unweighted mean of the rounded city means."""
    return kpis.mean_city_distance(_trips(spark, data_dir))


# Half-up rounding of the mean of cent values, in integers, so no binary tie can flip it.
_MEAN_OF_CITY_MEANS = """
coalesce(CAST((sum(CAST(round(avg_distance * 100) AS BIGINT)) * 2 + 10 * count(*)) // (20 * count(*)) AS DOUBLE) / 10, 0.0)
"""
MEAN_CITY_DISTANCE_SQL = f"""
SELECT {_MEAN_OF_CITY_MEANS} AS mean_distance
FROM (SELECT round(avg(distance_km), 2) AS avg_distance FROM trips GROUP BY city)
WHERE avg_distance IS NOT NULL
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline busiest hour of day; the latest hour wins a tie."""
    return kpis.peak_hour(_trips(spark, data_dir))


PEAK_HOUR_SQL = """
SELECT hour AS peak_hour, trip_count FROM (SELECT hour, count(*) AS trip_count FROM trips GROUP BY hour)
ORDER BY trip_count DESC, hour IS NULL, hour DESC LIMIT 1
"""


def peak_hour_city(spark: SparkSession, data_dir: str, city: str | None = DEFAULT_CITY) -> DataFrame:
    """Busiest hour of day for one city."""
    return kpis.peak_hour(_trips(spark, data_dir), city)


PEAK_HOUR_CITY_SQL = f"""
SELECT hour AS peak_hour, trip_count
FROM (SELECT hour, count(*) AS trip_count FROM trips WHERE city = '{DEFAULT_CITY}' GROUP BY hour)
ORDER BY trip_count DESC, hour IS NULL, hour DESC LIMIT 1
"""


def top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline most active city by trips."""
    return kpis.top_city(_trips(spark, data_dir))


TOP_CITY_SQL = """
SELECT city, trip_count FROM (SELECT city, count(*) AS trip_count FROM trips GROUP BY city)
ORDER BY trip_count DESC, city IS NULL, city LIMIT 1
"""


def top_city_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city with the longest rounded mean trip."""
    return kpis.top_city_by_distance(_trips(spark, data_dir))


TOP_CITY_BY_DISTANCE_SQL = """
SELECT city, avg_distance, trip_count FROM (
  SELECT city, round(avg(distance_km), 2) AS avg_distance, count(*) AS trip_count FROM trips GROUP BY city
) WHERE avg_distance IS NOT NULL
ORDER BY avg_distance DESC, city IS NULL, city LIMIT 1
"""


def kpi_summary(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """The five headline figures in one row; a city changes only the peak hour."""
    # The (city, hour) aggregate is small; checkpointing it lets every figure share one scan.
    return kpis.kpi_summary_from(checkpointed(kpis.city_hour_groups(_trips(spark, data_dir))), city)


KPI_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM trips) AS total_trips,
       (SELECT count(*) FROM (SELECT city FROM trips GROUP BY city)) AS city_count,
       ({MEAN_CITY_DISTANCE_SQL}) AS mean_distance,
       (SELECT peak_hour FROM ({PEAK_HOUR_SQL})) AS peak_hour,
       (SELECT city FROM ({TOP_CITY_SQL})) AS top_city
"""


def zone_shares(spark: SparkSession, data_dir: str, limit: int = reports.DEFAULT_TOP_ZONES) -> DataFrame:
    """The busiest zones with each one's share of their total."""
    return kpis.zone_shares(_trips(spark, data_dir), limit)


ZONE_SHARES_SQL = f"""
SELECT zone, trip_count, trip_count / sum(trip_count) OVER () AS share FROM ({TOP_ZONES_SQL})
"""


def peak_hour_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest hour of every city."""
    return kpis.peak_hour_by_city(_trips(spark, data_dir))


PEAK_HOUR_BY_CITY_SQL = """
SELECT city, hour AS peak_hour, trip_count FROM (
  SELECT city, hour, trip_count,
         row_number() OVER (PARTITION BY city ORDER BY trip_count DESC, hour IS NULL, hour DESC) AS rn
  FROM (SELECT city, hour, count(*) AS trip_count FROM trips GROUP BY city, hour)
) WHERE rn = 1
"""


def recent_daily_counts_by_city(
    spark: SparkSession, data_dir: str, days: int = reports.DEFAULT_RECENT_DAYS
) -> DataFrame:
    """For every city, trips per date over its latest dates that have trips."""
    return reports.recent_daily_counts_by_city(_trips(spark, data_dir), days)


RECENT_DAILY_COUNTS_BY_CITY_SQL = """
SELECT city, date, trip_count FROM (
  SELECT city, date, trip_count, row_number() OVER (PARTITION BY city ORDER BY date DESC) AS rn
  FROM (SELECT city, date, count(*) AS trip_count FROM trips WHERE date IS NOT NULL GROUP BY city, date)
) WHERE rn <= 30
"""


def dashboard_kpis_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline figures for every choice of the city selector and for all cities."""
    return kpis.dashboard_kpis_from(checkpointed(kpis.city_hour_groups(_trips(spark, data_dir))))


DASHBOARD_KPIS_BY_CITY_SQL = f"""
WITH summary AS ({KPI_SUMMARY_SQL}),
choices AS (
  SELECT NULL::VARCHAR AS selected_city, (SELECT peak_hour FROM ({PEAK_HOUR_SQL})) AS peak_hour
  UNION ALL
  SELECT city, peak_hour FROM ({PEAK_HOUR_BY_CITY_SQL}) WHERE city IS NOT NULL AND city <> ''
)
SELECT c.selected_city, s.total_trips, s.city_count, s.mean_distance, c.peak_hour, s.top_city
FROM choices c CROSS JOIN summary s
"""
