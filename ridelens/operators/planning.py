"""Figures for planning lines, fares and vehicles: zone flows, revenue, vehicles needed, unusual days and a demand forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens import schema as S
from ridelens.functions.measures import trip_count
from ridelens.sources.workspace import checkpointed

# Days that a forecast covers, and days before it that it learns from: whole weeks.
FORECAST_DAYS = 28
HISTORY_DAYS = 56
# Trips' worth of belief that all weekdays are alike, so that a few trips don't make a pattern.
WEEKDAY_PRIOR = 50.0
# Weeks before and after a day that tell what is usual for it.
USUAL_WEEKS = 4


def zone_flows(trips: DataFrame) -> DataFrame:
    """Trips between each pair of zones of a city, their share of the departures, and their mean distance."""
    flows = trips.groupBy("city", "zone_start", "zone_end").agg(trip_count(), F.avg("distance_km").alias("avg_distance"))
    departures = F.sum("trip_count").over(Window.partitionBy("city", "zone_start"))
    return flows.select("city", "zone_start", "zone_end", "trip_count", (F.col("trip_count") / departures).alias("share"), "avg_distance")


def revenue_report(trips: DataFrame) -> DataFrame:
    """Trips and fares per city and month, per city, and in total; rows sharing a trip_id count once.

    The two upper levels are sums of the lowest one, which is small.
    """
    paid = trips.select("trip_id", "city", F.date_format("timestamp", "yyyy-MM").alias("month"), "price_eur").distinct()
    months = checkpointed(paid.groupBy("city", "month").agg(F.count(F.lit(1)).alias("trip_count"), F.sum("price_eur").alias("revenue")))
    none = F.lit(None).cast("string")
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("trip_count", "long"), ("revenue", "double"))]
    levels = [
        months.select(F.lit("city_month").alias("level"), "city", "month", "trip_count", F.coalesce("revenue", F.lit(0.0)).alias("revenue")),
        months.groupBy("city").agg(*sums).select(F.lit("city").alias("level"), "city", none.alias("month"), "trip_count", "revenue"),
        months.agg(*sums).select(F.lit("total").alias("level"), none.alias("city"), none.alias("month"), "trip_count", "revenue"),
    ]
    return levels[0].unionByName(levels[1]).unionByName(levels[2])


def vehicle_placement(trips: DataFrame) -> DataFrame:
    """(city, date, zone, departures, arrivals, vehicles_needed): vehicles that must stand in a zone when the day starts.

    A day's trips in a city happen one after another, by time and trip_id; each takes a vehicle from one zone
    and leaves it in the other. Trips without a time or a zone are left out; rows sharing a trip_id count once.

    A zone lacks most vehicles where its departures are furthest ahead of its arrivals. That is found per hour and
    carried over the hours, so a busy zone's day is spread over tasks.
    """
    whole = trips.where("timestamp IS NOT NULL AND zone_start IS NOT NULL AND zone_end IS NOT NULL")
    once = whole.select("trip_id", "city", "timestamp", "zone_start", "zone_end").distinct()
    ends = F.array(F.struct(F.col("zone_start").alias("zone"), F.lit(1).alias("taken")), F.struct(F.col("zone_end").alias("zone"), F.lit(-1).alias("taken")))
    day = F.to_date("timestamp").cast("string")
    moves = once.select("city", day.alias("date"), F.hour("timestamp").alias("hour"), "timestamp", "trip_id", F.inline(ends))
    within_hour = Window.partitionBy("city", "date", "zone", "hour").orderBy("timestamp", "trip_id", F.desc("taken")).rowsBetween(Window.unboundedPreceding, 0)
    hours = moves.withColumn("lacking", F.sum("taken").over(within_hour)).groupBy("city", "date", "zone", "hour").agg(
        F.count_if(F.col("taken") == 1).alias("departures"), F.count_if(F.col("taken") == -1).alias("arrivals"), F.max("lacking").alias("lacking")
    )
    earlier = Window.partitionBy("city", "date", "zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum(F.col("departures") - F.col("arrivals")).over(earlier), F.lit(0))
    return hours.withColumn("lacking", F.col("lacking") + carried).groupBy("city", "date", "zone").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"), F.greatest(F.max("lacking"), F.lit(0)).alias("vehicles_needed")
    )


def unusual_days(trips: DataFrame, factor: float = 4.0) -> DataFrame:
    """(city, date, trip_count, usual_count, unusual) for each date from a city's first one to the latest of any city.

    What is usual is the median of the same weekday in the weeks around. A day is unusual if it is further from
    that than ``factor`` times its square root, which is about how far chance takes a count. Every row counts,
    repeated ones included, so that a load that ran twice shows.
    """
    timed = trips.where("timestamp IS NOT NULL")
    counts = checkpointed(timed.groupBy("city", F.to_date("timestamp").alias("day")).agg(trip_count()))
    last = counts.agg(F.max("day")).scalar()
    dates = counts.groupBy("city").agg(F.min("day").alias("first")).select("city", F.explode(F.sequence("first", last)).alias("day"))
    # Grouping matches null cities too, which a join by equality wouldn't.
    every = counts.unionByName(dates.withColumn("trip_count", F.lit(0).cast("long"))).groupBy("city", "day").agg(F.sum("trip_count").alias("trip_count"))
    weekday = Window.partitionBy("city", F.weekday("day")).orderBy("day")
    weeks = [shifted("trip_count", n).over(weekday) for shifted in (F.lag, F.lead) for n in range(1, USUAL_WEEKS + 1)]
    around = every.withColumn("around", F.array_sort(F.array_compact(F.array(*weeks))))
    size = F.size("around")
    middle = (F.get("around", F.floor((size - 1) / 2).cast("int")) + F.get("around", F.floor(size / 2).cast("int"))) / 2
    out = around.withColumn("usual_count", F.when(size > 0, middle))
    far = F.abs(F.col("trip_count") - F.col("usual_count")) > factor * F.sqrt(F.greatest("usual_count", F.lit(1.0)))
    return out.select("city", F.col("day").cast("string").alias("date"), "trip_count", "usual_count", F.coalesce(far, F.lit(False)).alias("unusual"))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """(city, day, hour, trip_count) of the trips with a time, by that time."""
    timed = trips.where("timestamp IS NOT NULL")
    return timed.groupBy("city", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour")).agg(trip_count())


def forecast(demand: DataFrame, start: dt.date) -> DataFrame:
    """(city, date, hour, predicted_count) for the days from ``start`` on, learned from ``demand`` before it.

    Every city with earlier trips gets each day and hour. The expected number is the city's recent mean at that
    hour, times how busy the weekday is in that city.
    """
    before = demand.where(F.col("day") < F.lit(start))
    recent = F.when(F.col("day") >= F.lit(start - dt.timedelta(days=HISTORY_DAYS)), F.col("trip_count")).otherwise(0)

    def totals(key, values):
        return F.array(*(F.sum(F.when(key == v, recent).otherwise(0)) for v in values))

    cities = before.groupBy("city").agg(totals(F.col("hour"), range(24)).alias("by_hour"), totals(F.weekday("day"), range(7)).alias("by_weekday"), F.sum(recent).alias("total"))
    days = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=FORECAST_DAYS - 1)))
    grid = cities.withColumn("day", F.explode(days)).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    busy = (F.get("by_weekday", F.weekday("day")) + WEEKDAY_PRIOR) / (F.col("total") / 7 + WEEKDAY_PRIOR)
    return grid.select("city", F.col("day").cast("string").alias("date"), "hour", (F.get("by_hour", F.col("hour")) / HISTORY_DAYS * busy).alias("predicted_count"))


def backtest(demand: DataFrame, start: dt.date) -> DataFrame:
    """The forecast from ``start`` on beside what happened: (city, date, hour, trip_count, predicted_count)."""
    happened = demand.where(F.col("day") >= F.lit(start)).select("city", F.col("day").cast("string").alias("date"), "hour", "trip_count", F.lit(None).cast("double").alias("predicted_count"))
    both = happened.unionByName(forecast(demand, start).withColumn("trip_count", F.lit(0).cast("long")))
    # Grouping matches null cities too, which a join by equality wouldn't.
    merged = both.groupBy("city", "date", "hour").agg(F.sum("trip_count").alias("trip_count"), F.max("predicted_count").alias("predicted_count"))
    return merged.where("predicted_count IS NOT NULL").select(*S.DEMAND_FORECAST.fieldNames())
