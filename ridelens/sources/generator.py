"""A reproducible synthetic trip source of any size.

Every value is drawn from a hash of (seed, column tag, row id), so the table is
the same whatever the number of partitions or executors, and rows are generated
in parallel from ``spark.range`` with no driver-side loop. Draws are uniform:
a time up to ``days`` days before ``end``, a city, departure and arrival zones,
a distance and a price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions.calendar import with_calendar
from ridelens.schema import TRIP_COLUMNS

# Default city and zone labels of generated trips.
CITIES = ("Paris", "Lyon", "Marseille", "Toulouse", "Bordeaux")
ZONES = ("Zone A", "Zone B", "Zone C", "Zone D", "Zone E")


def draw(seed: int, tag: str, row_id: Column) -> Column:
    """A uniform 32-bit draw (0 .. 2**32 - 1) from the row id, as a long."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def uniform_int(seed: int, tag: str, row_id: Column, low: int, high: int) -> Column:
    """A uniform integer in ``low .. high``, both included."""
    return F.lit(low) + draw(seed, tag, row_id) % F.lit(high - low + 1)


def choice(seed: int, tag: str, row_id: Column, values: tuple[str, ...]) -> Column:
    """One of ``values``, uniformly."""
    index = (draw(seed, tag, row_id) % F.lit(len(values)) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def uuid_text(seed: int, tag: str, row_id: Column) -> Column:
    """An identifier in UUID version 4 form, unique per (seed, tag, row id)."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(tag), row_id.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def generate_trips(
    spark: SparkSession,
    n: int,
    end: str,
    seed: int = 0,
    days: int = 365,
    cities: tuple[str, ...] = CITIES,
    zones: tuple[str, ...] = ZONES,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` synthetic trips ending at ``end`` (an ISO local time), as a trips table.

    Times lie up to ``days - 1`` days, 23 hours and 59 minutes before ``end``;
    distances are 0.50 to 50.00 km and prices 1.00 to 25.00 EUR, both with 2
    decimals; calendar columns are derived from the time.
    """
    if n < 0 or days < 1:
        raise ValueError("n must be >= 0 and days >= 1")
    rid = F.col("id")
    back = F.make_dt_interval(
        uniform_int(seed, "days", rid, 0, days - 1).cast("int"),
        uniform_int(seed, "hours", rid, 0, 23).cast("int"),
        uniform_int(seed, "minutes", rid, 0, 59).cast("int"),
    )
    rows = spark.range(0, n, numPartitions=num_partitions).select(
        uuid_text(seed, "trip", rid).alias("trip_id"),
        uuid_text(seed, "user", rid).alias("user_id"),
        choice(seed, "city", rid, cities).alias("city"),
        choice(seed, "zone_start", rid, zones).alias("zone_start"),
        choice(seed, "zone_end", rid, zones).alias("zone_end"),
        (uniform_int(seed, "distance", rid, 50, 5000) / 100).cast("double").alias("distance_km"),
        (uniform_int(seed, "price", rid, 100, 2500) / 100).cast("double").alias("price_eur"),
        (F.lit(end).cast("timestamp_ntz") - back).alias("timestamp"),
    )
    return with_calendar(rows).select(*TRIP_COLUMNS)
