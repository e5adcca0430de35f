"""Several group-bys of the trips from a single scan, as one grouping-sets aggregate.

Spark expands each row once per grouping inside the scan's stage and aggregates
there, so every task ships at most one partial row per key of each grouping,
however large its input. The result holds one row per group of every grouping,
tagged with the grouping's name; keys a grouping does not use are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key columns any grouping may use; zone is the departure zone.
KEY_COLUMNS = ("date", "hour", "city", "zone", "day_of_week")


def keyed_trips(trips: DataFrame) -> DataFrame:
    """The key columns and the distance of each trip."""
    return trips.select("date", "hour", "city", F.col("zone_start").alias("zone"), "day_of_week", "distance_km")


def grouping_id_of(keys: tuple[str, ...]) -> int:
    """Spark's grouping_id() for a grouping: one bit per key column left out, first column highest."""
    n = len(KEY_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(KEY_COLUMNS) if c not in keys)


def tagged_rollup(trips: DataFrame, groupings: dict[str, tuple[str, ...]], tag: str, *measures: Column) -> DataFrame:
    """One aggregate of ``measures`` per grouping, all from one scan of ``trips``.

    ``groupings`` maps a name to its key columns (from ``KEY_COLUMNS``; all distinct);
    the name of each row's grouping is in column ``tag``. Works on batch and
    streaming frames alike.
    """
    sets = [[F.col(k) for k in keys] for keys in groupings.values()]
    rolled = keyed_trips(trips).groupingSets(sets, *KEY_COLUMNS).agg(*measures, F.grouping_id().alias("_gid"))
    items = list(groupings.items())
    name = reduce(
        lambda acc, item: acc.when(F.col("_gid") == grouping_id_of(item[1]), F.lit(item[0])),
        items[1:],
        F.when(F.col("_gid") == grouping_id_of(items[0][1]), F.lit(items[0][0])),
    )
    return rolled.withColumn(tag, name).drop("_gid")
