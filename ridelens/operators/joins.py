"""Join helpers that keep broadcasts to sizes checked at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set broadcast to every executor: a million short keys is a few tens of MB.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, counted first.

    Beyond that the join is left to a shuffle join, so a key set that grows with
    the data never reaches the driver or every executor whole. Meant for small
    derived key sets, which are cheap to count.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_when(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its known row count ``rows`` is at most ``max_rows``."""
    return F.broadcast(df) if rows <= max_rows else df
