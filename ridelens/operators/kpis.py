"""The dashboard's headline figures, as Spark aggregates of the reports.

Every figure is a global aggregate over a small grouped table, so it returns
exactly one row, also for empty input. Winners are picked with ``max``/``min``
over a struct that encodes the tie rule, never by sorting and taking a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.measures import distance_count, distance_total, rounded_mean, trip_count
from ridelens.functions.params import check_limit, optional_text
from ridelens.operators.filters import filter_trips
from ridelens.operators.reports import DEFAULT_TOP_ZONES, city_groups, top_zones


def _mean_of_city_means() -> F.Column:
    # Each city's mean is rounded half up to 2 decimals, and the plain mean of those half up to
    # 1 decimal, in decimals; cities without a distance are left out. Where a city's mean is no
    # decimal (infinite, NaN or beyond 18 digits), the doubles are averaged so that it shows.
    city_mean = rounded_mean("distance_total", "distance_n", 2)
    exact = city_mean.try_cast("decimal(20,2)")
    in_decimals = rounded_mean(F.sum(exact), F.count(exact), 1)
    mean = F.when(F.count(exact) == F.count(city_mean), in_decimals).otherwise(F.round(F.avg(city_mean), 1))
    return F.coalesce(mean, F.lit(0.0))


def _top_city() -> F.Column:
    # Most trips; a tie goes to the smallest value by code point and a null city loses it.
    return F.min(F.struct((-F.col("trip_count")).alias("neg"), F.col("city").isNull(), F.col("city")))


def _summary(groups: DataFrame) -> DataFrame:
    """One row of city-level figures from per-city groups (see :func:`city_groups`)."""
    return groups.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("long").alias("total_trips"),
        F.count(F.lit(1)).alias("city_count"),
        _mean_of_city_means().alias("mean_distance"),
        _top_city().alias("_top"),
    )


def _peak(hour_counts: DataFrame) -> DataFrame:
    """One row (peak_hour, trip_count) from (hour, trip_count) rows.

    Largest count wins; a tie goes to the latest hour, and the null-hour group wins
    only with a strictly larger count than every hour.
    """
    best = F.max(F.struct("trip_count", F.col("hour").isNotNull().alias("known"), "hour"))
    return hour_counts.agg(best.alias("_best")).select(
        F.col("_best.hour").alias("peak_hour"), F.col("_best.trip_count").alias("trip_count")
    )


def total_trips(trips: DataFrame) -> DataFrame:
    """Sum of the per-city counts, which is every row of ``trips``; 0 when empty."""
    return trips.agg(trip_count("total_trips"))


def city_count(trips: DataFrame) -> DataFrame:
    """Number of rows of the city report: distinct city values, a null city counting once."""
    return trips.groupBy("city").agg(trip_count()).agg(F.count(F.lit(1)).alias("city_count"))


def mean_city_distance(trips: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded per-city mean distances, to 1 decimal; 0.0 if none."""
    return city_groups(trips).agg(_mean_of_city_means().alias("mean_distance"))


def peak_hour(trips: DataFrame, city: str | None = None) -> DataFrame:
    """The busiest hour of day, optionally for one city (exact match); latest hour wins ties."""
    return _peak(filter_trips(trips, city).groupBy("hour").agg(trip_count()))


def top_city(trips: DataFrame) -> DataFrame:
    """The city value with the most trips and that count; one row of nulls when empty."""
    return (
        trips.groupBy("city")
        .agg(trip_count())
        .agg(_top_city().alias("_top"))
        .select(F.col("_top.city").alias("city"), (-F.col("_top.neg")).alias("trip_count"))
    )


def top_city_by_distance(trips: DataFrame) -> DataFrame:
    """First row of the stored city report: the longest rounded mean distance.

    Cities without a distance are left out; a tie goes to the smallest city value.
    """
    avg = rounded_mean("distance_total", "distance_n")
    best = F.min(F.struct((-F.col("avg_distance")).alias("neg"), F.col("city").isNull(), "city", "trip_count"))
    return (
        city_groups(trips)
        .select("city", avg.alias("avg_distance"), "trip_count")
        .where(F.col("avg_distance").isNotNull())
        .agg(best.alias("_b"))
        .select(
            F.col("_b.city").alias("city"),
            (-F.col("_b.neg")).alias("avg_distance"),
            F.col("_b.trip_count").alias("trip_count"),
        )
    )


def city_hour_groups(trips: DataFrame) -> DataFrame:
    """Per (city, hour): row count and exact distance sums; every headline figure rolls up from it."""
    return trips.groupBy("city", "hour").agg(trip_count(), distance_total(), distance_count())


def _city_level(city_hour: DataFrame) -> DataFrame:
    return city_hour.groupBy("city").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("distance_total").alias("distance_total"),
        F.sum("distance_n").alias("distance_n"),
    )


def kpi_summary(trips: DataFrame, city: str | None = None) -> DataFrame:
    """The five headline figures in one row.

    ``total_trips``, ``city_count``, ``mean_distance`` and ``top_city`` are over all
    trips; only ``peak_hour`` follows the city choice.
    """
    return kpi_summary_from(city_hour_groups(trips), city)


def kpi_summary_from(city_hour: DataFrame, city: str | None = None) -> DataFrame:
    """:func:`kpi_summary` from the small (city, hour) aggregate of :func:`city_hour_groups`.

    Materialize that aggregate first (it has one row per city and hour) and ``trips``
    is scanned once for all five figures.
    """
    city = optional_text(city)
    summary = _summary(_city_level(city_hour)).select(
        "total_trips", "city_count", "mean_distance", F.lit(None).cast("int").alias("peak_hour"),
        F.col("_top.city").alias("top_city"),
    )
    chosen = city_hour if city is None else city_hour.where(F.col("city") == F.lit(city))
    peak = _peak(chosen.groupBy("hour").agg(F.sum("trip_count").alias("trip_count"))).select("peak_hour")
    # Two one-row results, each null where the other has a value, merged into one row.
    both = summary.unionByName(peak, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in summary.columns])


def peak_hour_by_city(trips: DataFrame) -> DataFrame:
    """Per city value, its busiest hour and that count (latest hour wins ties)."""
    best = F.max(F.struct("trip_count", F.col("hour").isNotNull().alias("known"), "hour"))
    return (
        trips.groupBy("city", "hour")
        .agg(trip_count())
        .groupBy("city")
        .agg(best.alias("_best"))
        .select("city", F.col("_best.hour").alias("peak_hour"), F.col("_best.trip_count").alias("trip_count"))
    )


def dashboard_kpis_by_city(trips: DataFrame) -> DataFrame:
    """The headline figures for every choice of the city selector, plus all cities.

    One row with ``selected_city`` null for all cities, and one per non-null,
    non-empty city value. Only ``peak_hour`` differs between rows.
    """
    return dashboard_kpis_from(city_hour_groups(trips))


def dashboard_kpis_from(city_hour: DataFrame) -> DataFrame:
    """:func:`dashboard_kpis_by_city` from the (city, hour) aggregate of :func:`city_hour_groups`."""
    summary = _summary(_city_level(city_hour)).select(
        "total_trips", "city_count", "mean_distance", F.col("_top.city").alias("top_city")
    ).first()
    best = F.max(F.struct("trip_count", F.col("hour").isNotNull().alias("known"), "hour"))
    per_city = (
        city_hour.where(F.col("city").isNotNull() & (F.col("city") != ""))
        .groupBy(F.col("city").alias("selected_city"))
        .agg(best.alias("_best"))
        .select("selected_city", F.col("_best.hour").alias("peak_hour"))
    )
    overall = _peak(city_hour.groupBy("hour").agg(F.sum("trip_count").alias("trip_count"))).select(
        F.lit(None).cast("string").alias("selected_city"), "peak_hour"
    )
    # The summary is one row, fetched once and added to every choice as constants.
    return per_city.unionByName(overall).select(
        "selected_city",
        F.lit(summary["total_trips"]).cast("long").alias("total_trips"),
        F.lit(summary["city_count"]).cast("long").alias("city_count"),
        F.lit(summary["mean_distance"]).cast("double").alias("mean_distance"),
        "peak_hour",
        F.lit(summary["top_city"]).cast("string").alias("top_city"),
    )


def zone_shares(trips: DataFrame, limit: int = DEFAULT_TOP_ZONES) -> DataFrame:
    """The busiest ``limit`` zones with each one's share of their total (shares sum to 1)."""
    shown = top_zones(trips, check_limit(limit))
    # The shown rows are a top-k, already gathered in one partition: a window over all of them.
    total = F.sum("trip_count").over(Window.partitionBy())
    return shown.select("zone", "trip_count", (F.col("trip_count") / total).alias("share")).orderBy(
        F.col("trip_count").desc(), F.col("zone").asc()
    )
