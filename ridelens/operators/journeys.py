"""Journeys: a rider's consecutive trips in a city, linked where they follow each other closely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOURNEY_COLUMNS = ("user_id", "city", "journey_start", "last_start", "trip_count", "first_zone", "last_zone", "distance_km")


def link_journeys(trips: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """One row per journey: a trip continues one if it starts at most ``gap_minutes`` after the trip before it.

    Trips without a rider or a time are left out, and rows sharing a trip_id are one trip.

    A rider may hold a large part of all trips, so trips are first linked within each day, in a task per
    rider, city and day. Only the first and last journeys of a day can go on across midnight; just these few
    are brought together by rider.
    """
    day = ["user_id", "city", "day"]
    legs = trips.select("trip_id", "user_id", "city", "timestamp", "zone_start", "zone_end", "distance_km").dropna(subset=["user_id", "timestamp"])
    legs = legs.distinct().select(
        "user_id",
        "city",
        F.to_date("timestamp").alias("day"),
        F.col("timestamp").alias("journey_start"),
        F.col("timestamp").alias("last_start"),
        F.lit(1).cast("long").alias("trip_count"),
        F.col("zone_start").alias("first_zone"),
        F.col("zone_end").alias("last_zone"),
        "distance_km",
        "trip_id",
    )
    within = _linked(legs, day, gap_minutes)
    ordered = Window.partitionBy(*day).orderBy("journey_start", "trip_id")
    at_edge = F.lag("trip_count").over(ordered).isNull() | F.lead("trip_count").over(ordered).isNull()
    within = within.withColumn("at_edge", at_edge)
    across = _linked(within.where("at_edge"), ["user_id", "city"], gap_minutes)
    return within.where("NOT at_edge").select(*JOURNEY_COLUMNS).unionByName(across.select(*JOURNEY_COLUMNS))


def _linked(parts: DataFrame, by: list[str], gap_minutes: int) -> DataFrame:
    """Parts of journeys joined to longer ones within each group ``by``; a journey keeps its first trip_id."""
    ordered = Window.partitionBy(*by).orderBy("journey_start", "trip_id")
    reach = F.lag("last_start").over(ordered) + F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = F.coalesce(F.col("journey_start") > reach, F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("journey", F.sum("begins").over(ordered))
    place = F.struct("journey_start", "trip_id")

    def first(column: str) -> Column:
        return F.min_by(column, place).alias(column)

    return numbered.groupBy(*by, "journey").agg(
        F.min("journey_start").alias("journey_start"),
        F.max("last_start").alias("last_start"),
        F.sum("trip_count").alias("trip_count"),
        first("first_zone"),
        F.max_by("last_zone", place).alias("last_zone"),
        F.sum("distance_km").alias("distance_km"),
        first("trip_id"),
    )
