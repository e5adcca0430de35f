"""Exact-match filters and the paged trip listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.params import check_limit, optional_text
from ridelens.schema import TRIP_COLUMNS

# The listing returns at most this many rows per call.
LISTING_MAX = 1000
LISTING_DEFAULT = 100
# Scan tasks whose pages are merged together before the final top-k of a listing.
PAGE_SPREAD = 256


def listing_order() -> tuple[Column, Column]:
    """Listing order: earliest first, null times last, trip id breaking ties."""
    return F.col("timestamp").asc_nulls_last(), F.col("trip_id").asc()


def filter_trips(trips: DataFrame, city: str | None = None, date: str | None = None) -> DataFrame:
    """Keep the trips whose city and date equal the parameters exactly.

    A ``None`` or empty parameter is no filter. Matching is exact: case, spaces and
    Unicode form matter, a null column never matches, and a value that matches
    nothing (an unknown city, a date in another format) gives no rows, not an error.
    Filters on stored columns reach the scan as pushed filters.
    """
    city, date = optional_text(city), optional_text(date)
    if city is not None:
        trips = trips.where(F.col("city") == F.lit(city))
    if date is not None:
        trips = trips.where(F.col("date") == F.lit(date))
    return trips


def day_counts(rows: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows per group of ``keys`` and start day (``_day``, null without a time), as ``_n``."""
    return rows.groupBy(*keys, F.to_date("timestamp").alias("_day")).agg(F.count(F.lit(1)).alias("_n"))


def first_page_bounds(counts: DataFrame, keys: tuple[str, ...], limit: int) -> DataFrame:
    """Per group of ``keys``, a time before which the group's first ``limit`` rows in
    listing order all start: ``_until``, the end of the earliest day by which the
    group has ``limit`` rows with a time; null when it never has that many (then
    its page may reach the rows without a time).

    ``counts`` are :func:`day_counts` at ``keys`` or any finer grouping, so one
    small count serves several groupings; filtering rows by the bound before
    sorting keeps every task's share of a page small.
    """
    # Every group gets a row, also one whose rows all lack a time (its day is null).
    per_day = counts.groupBy(*keys, "_day").agg(F.sum("_n").alias("_n"))
    running = F.sum("_n").over(
        (Window.partitionBy(*keys) if keys else Window.partitionBy())
        .orderBy(F.col("_day").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = per_day.withColumn("_running", running).groupBy(*keys).agg(
        F.min(F.when(F.col("_day").isNotNull() & (F.col("_running") >= limit), F.col("_day"))).alias("_day")
    )
    until = F.date_add(F.col("_day"), 1).cast("timestamp_ntz")
    return reached.select(*keys, until.alias("_until"))


def list_trips(
    trips: DataFrame,
    city: str | None = None,
    date: str | None = None,
    limit: int = LISTING_DEFAULT,
) -> DataFrame:
    """A page of filtered trips in listing order, numbered ``row_no`` from 1.

    ``limit`` must lie in 0..1000 (``ValueError`` otherwise). The page is found in
    two steps: a count per day bounds the time of its last row (see
    :func:`first_page_bounds`), then only rows before that bound are read, pushed
    into the scan, and ranked. Ranking first keeps one page per group of
    ``PAGE_SPREAD`` scan tasks, then takes the top-k of those pages, so even a page
    whose day holds most of the data is merged from a bounded number of pages.
    """
    limit = check_limit(limit, LISTING_MAX)
    kept = filter_trips(trips, city, date)
    if limit > 0:
        bound = first_page_bounds(day_counts(kept), (), limit).first()
        if bound is not None and bound["_until"] is not None:
            kept = kept.where(F.col("timestamp") < F.lit(bound["_until"]))
        spread = F.pmod(F.spark_partition_id(), F.lit(PAGE_SPREAD))
        first_rank = F.row_number().over(Window.partitionBy("_spread").orderBy(*listing_order()))
        kept = kept.withColumn("_spread", spread).withColumn("_r", first_rank).where(F.col("_r") <= limit)
    page = kept.orderBy(*listing_order()).limit(limit)
    # Numbering at most LISTING_MAX rows in one partition is bounded work.
    row_no = F.row_number().over(Window.orderBy(*listing_order())).cast("int")
    return page.select(row_no.alias("row_no"), *TRIP_COLUMNS)
