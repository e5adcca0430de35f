"""Figures about riders: how many stay, and flows that can be published without exposing one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.sources.workspace import checkpointed

FLOW = ("city", "zone_start", "zone_end")
# Characters of 'YYYY-MM-DD HH' that name an hour, a date, a month and a year.
PERIOD_LENGTHS = (13, 10, 7, 4)


def time_text(length: int) -> Column:
    """The first ``length`` characters of a trip's wall-clock time, written 'YYYY-MM-DD HH:MM:SS'."""
    return F.substring(F.col("timestamp").cast("string"), 1, length)


def open_flows(trips: DataFrame, min_riders: int = 5) -> DataFrame:
    """(city, zone_start, zone_end, period, trip_count) of flows that at least ``min_riders`` riders share.

    Each trip counts in the finest period in which its flow has enough riders: an hour, a date, a month or a
    year. Trips whose flow never has, and those without rider or time, are left out. Rows sharing a trip_id count once.

    Trips are first counted per rider, so a rider with very many trips is one row per flow and period. What one
    period leaves over has few riders in each group, and is all that the next one reads.
    """
    if min_riders < 1:
        raise ValueError(f"min_riders must be at least 1, not {min_riders}")
    known = trips.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    once = known.select("trip_id", *FLOW, "user_id", time_text(PERIOD_LENGTHS[0]).alias("period")).distinct()
    left = once.withColumn("trip_count", F.lit(1).cast("long"))
    published = []
    for length in PERIOD_LENGTHS:
        period = F.substring("period", 1, length).alias("period")
        per_rider = left.groupBy(*FLOW, period, "user_id").agg(F.sum("trip_count").alias("trip_count"))
        riders = F.count(F.lit(1)).over(Window.partitionBy(*FLOW, "period"))
        counted = checkpointed(per_rider.withColumn("riders", riders))
        published.append(counted.where(F.col("riders") >= min_riders))
        left = counted.where(F.col("riders") < min_riders)
    return reduce(DataFrame.unionByName, published).groupBy(*FLOW, "period").agg(F.sum("trip_count").alias("trip_count"))


def rider_retention(trips: DataFrame) -> DataFrame:
    """(first_month, months_since, new_riders, active_riders, share): how many of a month's new riders ride later on.

    A rider is new in the month of their first trip in any city. Months without any of them have no row.
    """
    known = trips.where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    # A set of months stays small however many trips a rider has.
    months = known.groupBy("user_id").agg(F.collect_set(F.year("timestamp") * 12 + F.month("timestamp") - 1).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counted = active.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active_riders"))
    new = F.max(F.when(F.col("months_since") == 0, F.col("active_riders"))).over(Window.partitionBy("first"))
    first_month = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    out = counted.select(first_month.alias("first_month"), "months_since", new.alias("new_riders"), "active_riders")
    return out.withColumn("share", F.col("active_riders") / F.col("new_riders"))
