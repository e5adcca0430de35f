"""Answer a log of dashboard API calls in bulk, as Spark joins instead of one call at a time.

Each endpoint's answers are computed once per distinct parameter value (a city, a
date, or both) and joined to the requests that asked for them. Pages and rankings
are matched on their row number, so every join is an equi-join and its output is
exactly the rows returned; no request is compared with rows it cannot receive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.measures import trip_count
from ridelens.operators.filters import (
    LISTING_DEFAULT,
    LISTING_MAX,
    PAGE_SPREAD,
    day_counts,
    first_page_bounds,
    listing_order,
)
from ridelens.operators.joins import broadcast_when
from ridelens.operators.reports import DEFAULT_TOP_ZONES
from ridelens.operators.rollup import tagged_rollup
from ridelens.sources.workspace import checkpointed

LISTING = "/trips"
DAILY = "/stats/daily"
HOURLY = "/stats/hourly"
TOP_ZONES = "/top-zones"
ANSWER_COLUMNS = ("request_id", "endpoint", "date", "hour", "zone", "trip_count")


def _param(name: str) -> Column:
    # An absent or empty parameter is no filter.
    return F.when(F.col(name) != "", F.col(name))


def _listing_limit() -> Column:
    return F.coalesce(F.col("limit_n"), F.lit(LISTING_DEFAULT))


def _zones_limit() -> Column:
    return F.coalesce(F.col("limit_n"), F.lit(DEFAULT_TOP_ZONES))


def reject_invalid_requests(requests: DataFrame) -> DataFrame:
    """Requests the service refuses because of their limit, with the reason.

    The listing refuses a limit above 1000 (``limit_over_max``) or below 0
    (``limit_negative``); the top-zones endpoint refuses a negative limit. A
    missing limit takes the default and 0 is accepted.
    """
    limit = F.col("limit_n")
    reason = F.when((F.col("endpoint") == LISTING) & (limit > LISTING_MAX), F.lit("limit_over_max")).when(
        F.col("endpoint").isin(LISTING, TOP_ZONES) & (limit < 0), F.lit("limit_negative")
    )
    return requests.select("request_id", "endpoint", "limit_n", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _page_numbers(limit: Column) -> Column:
    # Row numbers 1..limit of a page; nothing for a limit of 0.
    return F.explode(F.when(limit >= 1, F.sequence(F.lit(1), limit)).otherwise(F.array().cast("array<int>")))


# Listing page groups: a request filters by city, by date, by both, or not at all.
SHAPES = {"city_date": ("city", "date"), "city": ("city",), "date": ("date",)}


def _keys_present(shape: str) -> Column:
    """Whether a request's parameters form a group of ``shape``."""
    has_city, has_date = F.col("city").isNotNull(), F.col("date").isNotNull()
    return {"city_date": has_city & has_date, "city": has_city & ~has_date, "date": ~has_city & has_date}[shape]


def _shape_keys(asked: DataFrame) -> dict[str, DataFrame]:
    """The distinct groups of each shape that some request asks for."""
    return {shape: asked.where(_keys_present(shape)).select(*keys).distinct() for shape, keys in SHAPES.items()}


def _candidates(trips: DataFrame, asked: DataFrame, page_max: int = LISTING_MAX) -> DataFrame:
    """The first ``page_max`` trips in listing order of every group some request asks for,
    numbered ``rn``, with the group as (by_city, by_date, city_key, date_key).

    One small count per (city, date, day), checkpointed, bounds every group's page in
    time (see :func:`first_page_bounds`). A single scan of the trips then keeps, for
    each group, only rows before its bound; the bounds join by key as broadcasts when
    few groups are asked for. Ranking is a two-level tree of window group limits:
    first within (group, scan task modulo ``PAGE_SPREAD``), then within the group, and
    each level keeps at most ``page_max`` rows per group and task before its shuffle.
    A hot group whose rows all fall before its bound therefore reaches its last task
    as at most ``PAGE_SPREAD`` pages, not one page from every scan task.
    """
    columns = trips.select("trip_id", "city", "date", "timestamp")
    counts = checkpointed(day_counts(columns, ("city", "date")))
    keys = _shape_keys(asked)
    # The number of groups each shape asks for, counted in one pass over the log.
    sizes = asked.agg(
        *[F.count_distinct(F.when(_keys_present(shape), F.struct(*cols))).alias(shape) for shape, cols in SHAPES.items()]
    ).first()
    ts = F.col("timestamp")
    rows = columns
    for shape, cols in SHAPES.items():
        asked_keys = broadcast_when(keys[shape], sizes[shape])
        bounds = first_page_bounds(counts.join(asked_keys, list(cols), "left_semi"), cols, page_max).select(
            *cols, F.lit(True).alias(f"_in_{shape}"), F.col("_until").alias(f"_until_{shape}")
        )
        rows = rows.join(broadcast_when(bounds, sizes[shape]), list(cols), "left")
    overall = first_page_bounds(counts, (), page_max).first()
    overall_until = None if overall is None else overall["_until"]

    def member(shape: str | None, by_city: bool, by_date: bool) -> Column:
        group = F.struct(
            F.lit(by_city).alias("by_city"),
            F.lit(by_date).alias("by_date"),
            (F.col("city") if by_city else F.lit("")).alias("city_key"),
            (F.col("date") if by_date else F.lit("")).alias("date_key"),
        )
        if shape is None:
            near = F.lit(True) if overall_until is None else ts < F.lit(overall_until)
        else:
            until = F.col(f"_until_{shape}")
            near = F.col(f"_in_{shape}").isNotNull() & (until.isNull() | (ts < until))
        return F.when(near, group)

    groups = F.array(
        member(None, False, False), member("city_date", True, True), member("city", True, False), member("date", False, True)
    )
    exploded = rows.select(
        "trip_id", "timestamp", F.explode(F.filter(groups, lambda g: g.isNotNull())).alias("g")
    ).select("trip_id", "timestamp", "g.*")
    by = ("by_city", "by_date", "city_key", "date_key")
    spread = F.pmod(F.spark_partition_id(), F.lit(PAGE_SPREAD))
    first_rank = F.row_number().over(Window.partitionBy(*by, "_spread").orderBy(*listing_order()))
    near_pages = exploded.withColumn("_spread", spread).withColumn("_r", first_rank).where(F.col("_r") <= page_max)
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*listing_order()))
    return near_pages.withColumn("rn", rank).where(F.col("rn") <= page_max).select(*by, "rn", "trip_id")


def answer_listing_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """The page of trips each logged listing request gets: (request_id, row_no, trip_id).

    Refused requests (see :func:`reject_invalid_requests`) get no rows. A request's
    city and date filter exactly, an absent or empty one filters nothing; rows are
    in listing order (time ascending, null times last, then trip id).
    """
    asked = requests.where(F.col("endpoint") == LISTING).select(
        "request_id",
        _param("city").alias("city"),
        _param("date").alias("date"),
        _listing_limit().alias("limit"),
    ).where(F.col("limit").between(0, LISTING_MAX))
    pages = _candidates(trips, asked)
    wanted = asked.select(
        "request_id",
        F.col("city").isNotNull().alias("by_city"),
        F.col("date").isNotNull().alias("by_date"),
        F.coalesce(F.col("city"), F.lit("")).alias("city_key"),
        F.coalesce(F.col("date"), F.lit("")).alias("date_key"),
        _page_numbers(F.col("limit")).alias("rn"),
    )
    # Spark's size estimate ignores the explode's fan-out, so the exploded side must never be
    # broadcast on it: a sort-merge join on (group, row number) also spreads a hot city's
    # requests over many tasks.
    return wanted.hint("merge").join(pages, ["by_city", "by_date", "city_key", "date_key", "rn"]).select(
        "request_id", F.col("rn").cast("int").alias("row_no"), "trip_id"
    )


# Answers of the statistics endpoints, all from one rollup of the trips.
STAT_SERIES = {
    "daily_by_city": ("city", "date"),
    "hourly_by_city": ("city", "hour"),
    "daily": ("date",),
    "hourly": ("hour",),
    "zones": ("zone",),
}


def _series_answers(rolled: DataFrame, requests: DataFrame, endpoint: str, key: str, name: str) -> DataFrame:
    """Rows of the daily or hourly series for each request of ``endpoint``."""
    per_city = F.col("series") == f"{name}_by_city"
    answers = rolled.where(F.col("series").isin(f"{name}_by_city", name)).select(
        per_city.alias("by_city"),
        # A null city is a group but never a parameter: its key stays null and matches nothing.
        F.when(per_city, F.col("city")).otherwise(F.lit("")).alias("city_key"),
        key,
        "trip_count",
    )
    wanted = requests.where(F.col("endpoint") == endpoint).select(
        "request_id",
        "endpoint",
        _param("city").isNotNull().alias("by_city"),
        F.coalesce(_param("city"), F.lit("")).alias("city_key"),
    )
    return wanted.join(answers, ["by_city", "city_key"]).drop("by_city", "city_key")


def _zone_answers(rolled: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the zone ranking for each accepted top-zones request."""
    order = (F.col("trip_count").desc(), F.col("zone").asc())
    zones = rolled.where(F.col("series") == "zones").select("zone", "trip_count")
    # One row per distinct zone label: ranking them in one partition is bounded work.
    ranked = zones.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    # Pages never reach past the last zone, so no request explodes beyond the ranking.
    n_zones = zones.count()
    asked = requests.where(F.col("endpoint") == TOP_ZONES).select(
        "request_id", "endpoint", _zones_limit().alias("limit")
    ).where(F.col("limit") >= 0)
    wanted = asked.select(
        "request_id", "endpoint", _page_numbers(F.least(F.col("limit"), F.lit(n_zones))).alias("rn")
    )
    # As for the listing, the exploded requests are joined by sort-merge, never broadcast.
    return wanted.hint("merge").join(ranked, "rn").drop("rn")


def stat_series(trips: DataFrame) -> DataFrame:
    """Every series the statistics endpoints can return, from one grouping-sets scan:
    trips per date and per hour, overall and per city, and per departure zone.
    One row per key of each series, tagged by ``series``.
    """
    return tagged_rollup(trips, STAT_SERIES, "series", trip_count())


def answer_stats_requests(requests: DataFrame, trips: DataFrame) -> DataFrame:
    """The rows each logged daily, hourly and top-zones request returns.

    Daily and hourly requests get their city's series (exact match; an absent or
    empty city means all trips); top-zones requests get the first ``limit`` zones
    (10 by default, refused when negative). Columns a request does not use are null.
    """
    return answer_stats_from_series(requests, stat_series(trips))


def answer_stats_from_series(requests: DataFrame, series: DataFrame) -> DataFrame:
    """:func:`answer_stats_requests` from the rows of :func:`stat_series`.

    Materialize the series first (they have one row per key) and ``trips`` is
    scanned once for every answer.
    """
    parts = [
        _series_answers(series, requests, DAILY, "date", "daily"),
        _series_answers(series, requests, HOURLY, "hour", "hourly"),
        _zone_answers(series, requests),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(*ANSWER_COLUMNS)
