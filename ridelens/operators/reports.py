"""The dashboard's group-by reports.

Each report is one hash aggregate: a partial aggregate per task, a shuffle of at
most one row per key and task, and a final aggregate. Group keys are compared
exactly; a null key is a group of its own and every row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.measures import distance_count, distance_total, rounded_mean, trip_count
from ridelens.functions.params import check_limit
from ridelens.operators.filters import filter_trips
from ridelens.operators.rollup import KEY_COLUMNS, tagged_rollup
from ridelens.schema import REPORT_ROWS

DEFAULT_RECENT_DAYS = 30
DEFAULT_TOP_ZONES = 10


def total_count(trips: DataFrame) -> DataFrame:
    """One row with the number of trips; 0 for an empty table."""
    return trips.agg(trip_count())


def daily_counts(trips: DataFrame, city: str | None = None) -> DataFrame:
    """Trips per stored date, date ascending; optionally for one city (exact match)."""
    return filter_trips(trips, city).groupBy("date").agg(trip_count()).orderBy("date")


def hourly_counts(trips: DataFrame, city: str | None = None) -> DataFrame:
    """Trips per stored hour of day over all dates, hour ascending; optionally one city."""
    return filter_trips(trips, city).groupBy("hour").agg(trip_count()).orderBy("hour")


def city_groups(trips: DataFrame) -> DataFrame:
    """Per city value: row count and the exact sum and count of non-null distances."""
    return trips.groupBy("city").agg(trip_count(), distance_total(), distance_count())


def city_stats(trips: DataFrame, order_by: str = "avg_distance", half_even: bool = False) -> DataFrame:
    """Mean distance (2 decimals) and trip count per city.

    ``order_by="avg_distance"`` gives the stored report: longest mean first, rounded
    half up. ``order_by="trip_count"`` with ``half_even=True`` gives the live one:
    busiest first, rounded half to even. Ties go to the city in ascending order.
    """
    if order_by not in ("avg_distance", "trip_count"):
        raise ValueError(f"order_by must be 'avg_distance' or 'trip_count', got {order_by!r}")
    stats = city_groups(trips).select(
        "city",
        rounded_mean("distance_total", "distance_n", 2, half_even).alias("avg_distance"),
        "trip_count",
    )
    return stats.orderBy(F.col(order_by).desc(), F.col("city").asc())


def zone_counts(trips: DataFrame) -> DataFrame:
    """Departures per ``zone_start`` label, cities pooled; busiest first, then zone."""
    return (
        trips.groupBy(F.col("zone_start").alias("zone"))
        .agg(trip_count())
        .orderBy(F.col("trip_count").desc(), F.col("zone").asc())
    )


def top_zones(trips: DataFrame, limit: int = DEFAULT_TOP_ZONES) -> DataFrame:
    """The first ``limit`` rows of :func:`zone_counts`; ``ValueError`` when negative."""
    return zone_counts(trips).limit(check_limit(limit))


def weekday_counts(trips: DataFrame) -> DataFrame:
    """Trips per city and weekday: city Z to A, then busiest, then weekday name."""
    return (
        trips.groupBy("city", "day_of_week")
        .agg(trip_count())
        .orderBy(F.col("city").desc(), F.col("trip_count").desc(), F.col("day_of_week").asc())
    )


def distinct_cities(trips: DataFrame) -> DataFrame:
    """Each distinct stored city value once, ascending (a null city is one row)."""
    return trips.select("city").distinct().orderBy("city")


def daily_counts_by_city(trips: DataFrame) -> DataFrame:
    """Trips per city and date: the city-filtered daily report for every city at once."""
    return trips.groupBy("city", "date").agg(trip_count())


def hourly_counts_by_city(trips: DataFrame) -> DataFrame:
    """Trips per city and hour of day: the city-filtered hourly report in bulk."""
    return trips.groupBy("city", "hour").agg(trip_count())


def recent_daily_counts(trips: DataFrame, days: int = DEFAULT_RECENT_DAYS, city: str | None = None) -> DataFrame:
    """Counts of the ``days`` latest dates that have trips, date ascending.

    The null date is left out; gaps are not filled, so these are the last ``days``
    rows of the daily report, not a calendar range.
    """
    days = check_limit(days, name="days")
    dated = filter_trips(trips, city).where(F.col("date").isNotNull())
    latest = dated.groupBy("date").agg(trip_count()).orderBy(F.col("date").desc()).limit(days)
    return latest.orderBy("date")


def recent_daily_counts_by_city(trips: DataFrame, days: int = DEFAULT_RECENT_DAYS) -> DataFrame:
    """For every city value, the counts of its ``days`` latest dates that have trips.

    The per-city limit is planned as a window group limit, applied to the small
    (city, date) aggregate.
    """
    days = check_limit(days, name="days")
    per_day = trips.where(F.col("date").isNotNull()).groupBy("city", "date").agg(trip_count())
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.col("date").desc()))
    return per_day.withColumn("_rank", rank).where(F.col("_rank") <= days).drop("_rank")


# --- The five stored reports, computed together --------------------------------------------

# Group keys of each stored report, in the long table's key columns.
REPORT_KEYS = {
    "daily": ("date",),
    "avg_distance": ("city",),
    "rush_hours": ("hour",),
    "top_zones": ("zone",),
    "by_day_of_week": ("city", "day_of_week"),
}

# Row order of each report when served, as (column, descending) pairs.
REPORT_ORDER = {
    "daily": (("date", False),),
    "avg_distance": (("avg_distance", True), ("city", False)),
    "rush_hours": (("hour", False),),
    "top_zones": (("trip_count", True), ("zone", False)),
    "by_day_of_week": (("city", True), ("trip_count", True), ("day_of_week", False)),
}


def report_order(name: str) -> list[Column]:
    """Sort columns of a report's served order."""
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in REPORT_ORDER[name]]


REPORT_COLUMNS = {
    "daily": ("date", "trip_count"),
    "avg_distance": ("city", "avg_distance", "trip_count"),
    "rush_hours": ("hour", "trip_count"),
    "top_zones": ("zone", "trip_count"),
    "by_day_of_week": ("city", "day_of_week", "trip_count"),
}


def report_rollup(trips: DataFrame) -> DataFrame:
    """All five reports' groups from one scan (see :func:`tagged_rollup`), tagged by ``report``,
    with ``trip_count``, ``distance_total`` and ``distance_n``. Batch or streaming.
    """
    return tagged_rollup(trips, REPORT_KEYS, "report", *report_measures())


def report_measures() -> tuple[Column, ...]:
    """Measures the reports need: rows, and the exact sum and count of distances."""
    return trip_count(), distance_total(), distance_count()


def report_rows(rollup: DataFrame) -> DataFrame:
    """The long form of the five reports from :func:`report_rollup`.

    Columns a report does not use are null; ``avg_distance`` is the mean of the
    non-null distances rounded half up to 2 decimals, for the city report only.
    """
    avg = F.when(F.col("report") == "avg_distance", rounded_mean("distance_total", "distance_n"))
    return rollup.select(
        "report", *KEY_COLUMNS, avg.alias("avg_distance"), F.col("trip_count").cast("long")
    ).select(*REPORT_ROWS.fieldNames())


def report_from_rows(rows: DataFrame, name: str) -> DataFrame:
    """One report's rows out of the long form, in its columns and served order."""
    return rows.where(F.col("report") == name).select(*REPORT_COLUMNS[name]).orderBy(*report_order(name))


def all_reports(trips: DataFrame) -> DataFrame:
    """The five reports in long form, from one scan of ``trips``."""
    return report_rows(report_rollup(trips))


def order_report(report: DataFrame, name: str) -> DataFrame:
    """Put a report read back from storage into its served order."""
    return report.orderBy(*report_order(name))


