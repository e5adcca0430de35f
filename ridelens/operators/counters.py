"""Running counters of trips, their incremental merge and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import with_calendar
from ridelens.functions.measures import trip_count
from ridelens.operators.rollup import tagged_rollup
from ridelens.schema import HOUR_KEYS, ZONE_KEYS

BY_HOUR = "by_hour"
BY_ZONE = "by_zone"
# Keys of the two counter tables, in the rollup's key columns.
COUNTER_KEYS = {BY_HOUR: HOUR_KEYS, BY_ZONE: ZONE_KEYS}


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per (city, stored date, stored hour); keys exact, nulls their own keys."""
    return trips.groupBy(*HOUR_KEYS).agg(trip_count())


def trips_by_zone(trips: DataFrame) -> DataFrame:
    """Departures per (city, zone_start), output as (city, zone)."""
    return trips.groupBy("city", F.col("zone_start").alias("zone")).agg(trip_count())


def counter_rows(trips: DataFrame) -> DataFrame:
    """Both counters from one scan (batch or stream), as one grouping-sets aggregate tagged
    by ``counter``: 'by_hour' rows have a null zone, 'by_zone' rows null date and hour.
    """
    rolled = tagged_rollup(trips, COUNTER_KEYS, "counter", trip_count())
    return rolled.select("counter", "city", "date", "hour", "zone", "trip_count")


def arrivals_by_hour(arrivals: DataFrame) -> DataFrame:
    """Counts per (city, date, hour) of delivered trips, calendar keys from the event time."""
    return trips_by_hour(with_calendar(arrivals))


def merge_counts(existing: DataFrame, delta: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add ``delta`` counts to ``existing`` counts, creating missing keys.

    Both inputs have ``keys`` and ``trip_count``. Keys compare exactly and a null key
    is a key of its own; keys without a delta keep their value.
    """
    cols = [*keys, "trip_count"]
    return (
        existing.select(*cols)
        .unionByName(delta.select(*cols))
        .groupBy(*keys)
        .agg(F.sum("trip_count").cast("long").alias("trip_count"))
    )


def reconcile_counts(stored: DataFrame, counted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys whose stored count differs from the counted one, over keys of either side.

    A missing side counts 0. Keys join by plain equality, so a null key never
    matches and shows up as counted only.
    """
    s = stored.select(*[F.col(k).alias(f"_s_{k}") for k in keys], F.col("trip_count").alias("stored_count"))
    c = counted.select(*[F.col(k).alias(f"_c_{k}") for k in keys], F.col("trip_count").alias("_counted"))
    cond = [F.col(f"_s_{k}") == F.col(f"_c_{k}") for k in keys]
    joined = s.join(c, cond, "full_outer")
    stored_n = F.coalesce(F.col("stored_count"), F.lit(0)).cast("long")
    counted_n = F.coalesce(F.col("_counted"), F.lit(0)).cast("long")
    matched = F.col("stored_count").isNotNull()
    return joined.select(
        *[F.when(matched, F.col(f"_s_{k}")).otherwise(F.col(f"_c_{k}")).alias(k) for k in keys],
        stored_n.alias("stored_count"),
        counted_n.alias("trip_count"),
        (stored_n - counted_n).alias("difference"),
    ).where(F.col("difference") != 0)


def counter_reconciliation(hour_counters: DataFrame, trips: DataFrame) -> DataFrame:
    """(city, date, hour) keys where the stored counter and a count over trips disagree."""
    return reconcile_counts(hour_counters, trips_by_hour(trips), HOUR_KEYS)


def zone_counter_reconciliation(zone_counters: DataFrame, trips: DataFrame) -> DataFrame:
    """(city, zone) keys where the stored zone counter and a count over trips disagree."""
    return reconcile_counts(zone_counters, trips_by_zone(trips), ZONE_KEYS)
