"""Data-quality views of the ingest: what each delivery batch brings, and stored copies.

They explain why the running counters differ from counts of distinct trips:
every delivery counts, including redeliveries and trips loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.joins import broadcast_if_small

# An event time more than this long before its delivery is late; a year is very late.
LATE = "INTERVAL 1 DAY"
VERY_LATE = "INTERVAL 365 DAYS"


def delivery_batch_quality(arrivals: DataFrame, trips: DataFrame) -> DataFrame:
    """Per delivery batch: arrivals, redeliveries, trips already stored, late and very late
    event times, and arrivals without an event time.

    A redelivery is an arrival whose trip came in an earlier arrival: its id is above
    the trip's first arrival id, a per-trip minimum aggregated map-side, so a trip
    delivered very many times is no hot spot. The store is only semi-joined with the
    delivered trip ids (broadcast when a delivery holds few enough of them), so just
    the store's matching ids move, never its rows.
    """
    first = arrivals.groupBy("trip_id").agg(F.min("arrival_id").alias("_first"))
    flagged = arrivals.join(first, "trip_id").select(
        "batch_id", "trip_id", "arrived_at", "timestamp", (F.col("arrival_id") > F.col("_first")).alias("redelivered")
    )
    delivered_ids = broadcast_if_small(arrivals.select("trip_id").distinct())
    known = trips.select("trip_id").join(delivered_ids, "trip_id", "left_semi").distinct()
    marked = flagged.join(known.withColumn("stored", F.lit(True)), "trip_id", "left")
    ts, at = F.col("timestamp"), F.col("arrived_at")
    return (
        marked.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
            F.count(F.when(F.col("stored"), 1)).alias("already_stored"),
            F.count(F.when(ts < at - F.expr(LATE), 1)).alias("late"),
            F.count(F.when(ts < at - F.expr(VERY_LATE), 1)).alias("very_late"),
            F.count(F.when(ts.isNull(), 1)).alias("no_time"),
        )
        .orderBy("batch_id")
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Trip ids stored more than once, with their number of copies and city."""
    return (
        trips.groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("city", ignorenulls=True).alias("city"))
        .where(F.col("copies") > 1)
    )
