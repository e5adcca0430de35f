"""Batch jobs that write the trip store, its counters and its reports.

Loads and reloads keep a deployment's tables together in a :class:`LiveStore`, where they become visible
in one step. The other jobs write a single table to the path they are given.

Each job reads its input once: the reports and both counters are each one
grouping-sets aggregate written in one pass, one folder per table.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens import schema as S
from ridelens.functions.calendar import with_calendar
from ridelens.functions.params import check_limit, optional_text
from ridelens.operators import planning, riders
from ridelens.operators.counters import BY_HOUR, COUNTER_KEYS, counter_rows
from ridelens.operators.reports import (
    DEFAULT_TOP_ZONES,
    REPORT_KEYS,
    all_reports,
    city_stats,
    daily_counts,
    hourly_counts,
    report_measures,
    report_rows,
    top_zones,
    weekday_counts,
)
from ridelens.operators.rollup import tagged_rollup
from ridelens.schema import REPORT_SCHEMAS
from ridelens.sources.documents import accepted_trips, import_status, parse_trip_documents
from ridelens.sources.live import LiveStore
from ridelens.sources.store import (
    append_trip_store,
    read_stored_report,
    read_stored_reports,
    write_reports,
)
from ridelens.sources.workspace import checkpointed

log = logging.getLogger(__name__)


def delivered_as_trips(arrivals: DataFrame) -> DataFrame:
    """Delivered trips as trip rows: their columns unchanged plus calendar columns."""
    return with_calendar(arrivals.select(*S.DELIVERED_COLUMNS)).select(*S.TRIP_COLUMNS)


def materialize_reports(trips: DataFrame, report_root: str, format: str = "json") -> int:
    """Compute the five reports from one scan of ``trips`` and overwrite the stored ones.

    Returns the total trip count, the sum of the stored daily report (no second scan).
    """
    write_reports(all_reports(trips), report_root, format)
    daily = read_stored_reports(trips.sparkSession, report_root, format).where(F.col("report") == "daily")
    total = int(daily.agg(F.sum("trip_count")).first()[0] or 0)
    log.info("stored the five reports over %d trips in %s", total, report_root)
    return total


def load_trips(spark: SparkSession, arrivals: DataFrame, root: str) -> int:
    """Replace the store under ``root`` with a batch of delivered trips and rebuild both counters.

    Rerunning with the same batch gives the same store and counters. Returns the
    number of loaded rows.
    """
    store = LiveStore(spark, root)
    store.replace(delivered_as_trips(arrivals), lambda stored: (counter_rows(stored), None))
    loaded = int(store.counters().where(F.col("counter") == BY_HOUR).agg(F.sum("trip_count")).first()[0] or 0)
    log.info("loaded %d trips into %s and rebuilt both counters", loaded, root)
    return loaded


def append_delivered(arrivals: DataFrame, store: str) -> None:
    """Append a batch of delivered trips, with calendar columns, to the trip store.

    Only new files are written; no deduplication, so a trip delivered again is
    stored again.
    """
    append_trip_store(delivered_as_trips(arrivals), store)


# Every table a reload rewrites from the trips, as groupings of one rollup.
STORE_GROUPINGS = {**REPORT_KEYS, **COUNTER_KEYS}
# Names of the tables a reload writes, as it reports them.
RELOADED_TABLES = ("trips", "trips_by_hour", "trips_by_zone", *REPORT_KEYS)


def reload_store(spark: SparkSession, trips: DataFrame, root: str) -> DataFrame:
    """Replace the trip store, both counters and the five reports under ``root`` with ``trips``.

    Readers see the old tables until all new ones are written, so ``trips`` may be read from the same store.

    The new trips are scanned once: counters and reports are groupings of one rollup, checkpointed (it
    is small) and written as two tables. Returns (table_name, row_count) for every table written; the
    number of trips is the daily report's total, so the large store isn't scanned again to count it.
    """

    def derive(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
        rolled = checkpointed(tagged_rollup(stored, STORE_GROUPINGS, "table", *report_measures()))
        counters = rolled.where(F.col("table").isin(*COUNTER_KEYS)).withColumnRenamed("table", "counter")
        return counters, report_rows(rolled.where(F.col("table").isin(*REPORT_KEYS)).withColumnRenamed("table", "report"))

    store = LiveStore(spark, root)
    store.replace(trips, derive)
    log.info("reloaded %s: store, both counters and the five reports", root)
    rows = store.counters().select(F.concat(F.lit("trips_"), "counter").alias("table_name"), "trip_count")
    rows = rows.unionByName(store.reports().select(F.col("report").alias("table_name"), "trip_count"))
    per_table = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    store_rows = rows.where("table_name = 'daily'").agg(F.lit("trips").alias("table_name"), F.sum("trip_count").alias("row_count"))
    # Every written table gets a row, also an empty one.
    written = spark.createDataFrame([(name,) for name in RELOADED_TABLES], "table_name string")
    counted = store_rows.unionByName(per_table)
    return written.join(counted, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def forecast_demand(trips: DataFrame, path: str) -> DataFrame:
    """Write the demand forecast for the days after the latest trip to ``path``, replacing the last one.

    Returns the same forecast for the latest days, learned only from what came before them, beside what happened.
    """
    demand = checkpointed(planning.hourly_demand(trips))
    latest = demand.agg(F.max("day")).first()[0]
    if latest is None:
        return trips.sparkSession.createDataFrame([], S.DEMAND_FORECAST)
    planning.forecast(demand, latest + dt.timedelta(days=1)).write.mode("overwrite").parquet(path)
    return planning.backtest(demand, latest - dt.timedelta(days=planning.FORECAST_DAYS - 1))


def archive_trips(spark: SparkSession, root: str, now: dt.datetime | None, days: int = 365) -> bool:
    """Keep the store under ``root`` at the latest ``days`` before ``now`` by moving older trips to its archive.

    Returns whether any were moved; without ``now`` none are.
    """
    return now is not None and LiveStore(spark, root).archive_until(now - dt.timedelta(days=days))


def publish_open_data(trips: DataFrame, path: str, min_riders: int = 5) -> None:
    """Write the trip flows that at least ``min_riders`` riders share to ``path``, without trip or rider ids."""
    riders.open_flows(trips, min_riders).write.mode("overwrite").parquet(path)


# Reports whose endpoint accepts a city filter; the others are always over all trips.
CITY_FILTERED_REPORTS = ("daily", "rush_hours")


def _live_report(trips: DataFrame, name: str, city: str | None, limit: int | None) -> DataFrame:
    if name == "daily":
        return daily_counts(trips, city)
    if name == "rush_hours":
        return hourly_counts(trips, city)
    if name == "avg_distance":
        # The live city endpoint ranks by trip count and rounds half to even.
        return city_stats(trips, order_by="trip_count", half_even=True)
    if name == "top_zones":
        return top_zones(trips, DEFAULT_TOP_ZONES if limit is None else limit)
    return weekday_counts(trips)


def serve_report(
    spark: SparkSession,
    report_root: str,
    name: str,
    trips: DataFrame,
    city: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """A report as the API serves it: the stored rows when they exist, are not empty and
    no city is asked for; otherwise the live result over ``trips``.

    Only the daily and hourly reports take a city; ``limit`` applies to the zone
    ranking (10 by default, ``ValueError`` when negative). A stored report is a
    snapshot: rows added to ``trips`` after it was written do not change it.
    """
    if name not in REPORT_SCHEMAS:
        raise ValueError(f"unknown report {name!r}")
    city = optional_text(city)
    if city is not None and name not in CITY_FILTERED_REPORTS:
        raise ValueError(f"report {name!r} takes no city")
    if limit is not None:
        limit = check_limit(limit)
    if city is None:
        stored = read_stored_report(spark, report_root, name)
        if stored is not None and not stored.isEmpty():
            return stored if name != "top_zones" else stored.limit(DEFAULT_TOP_ZONES if limit is None else limit)
    return _live_report(trips, name, city, limit)


def serve_daily_report(spark: SparkSession, report_root: str, trips: DataFrame, city: str | None = None) -> DataFrame:
    """The daily report as the API serves it (see :func:`serve_report`)."""
    return serve_report(spark, report_root, "daily", trips, city)


# Reports served beside the daily one.
OTHER_REPORTS = ("rush_hours", "avg_distance", "top_zones", "by_day_of_week")


def serve_other_reports(
    spark: SparkSession, report_root: str, trips: DataFrame, city: str | None = None, limit: int | None = None
) -> DataFrame:
    """The hourly, city, top-zones and weekday reports, each as :func:`serve_report` answers it, in long form.

    ``city`` concerns the hourly report and ``limit`` the zone ranking; columns a report lacks are null.
    """
    served = None
    for name in OTHER_REPORTS:
        report = serve_report(
            spark, report_root, name, trips,
            city=city if name in CITY_FILTERED_REPORTS else None,
            limit=limit if name == "top_zones" else None,
        )
        columns = [
            F.lit(name).alias(f.name) if f.name == "report"
            else (F.col(f.name) if f.name in report.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in S.REPORT_ROWS.fields if f.name != "date"
        ]
        report = report.select(*columns)
        served = report if served is None else served.unionByName(report)
    return served


@dataclass(frozen=True)
class ImportResult:
    """What one document import did: counts, and every document's status."""

    imported: int
    quarantined: int
    documents: DataFrame


def import_documents(documents: DataFrame, store: str, quarantine: str) -> ImportResult:
    """Append readable documents to the trip store and rejected ones to the quarantine.

    The export is parsed once and the typed result checkpointed to the shared folder,
    raw bodies kept only for rejected documents; the store append (whose range
    shuffle samples its input first), the quarantine and the counts all read that.
    Each run's rejects go to their own folder, ``<quarantine>/import=<id>``, so the
    quarantine keeps every run.
    """
    parsed = checkpointed(
        parse_trip_documents(documents).withColumn("body", F.when(F.col("reason").isNotNull(), F.col("body")))
    )
    append_trip_store(accepted_trips(parsed), store)
    run = f"{quarantine.rstrip('/')}/import={uuid.uuid4().hex}"
    parsed.where(F.col("reason").isNotNull()).select(*S.QUARANTINE.fieldNames()).write.mode("overwrite").parquet(run)
    ok = F.col("reason").isNull()
    counts = parsed.agg(F.count(F.when(ok, 1)).alias("ok"), F.count(F.when(~ok, 1)).alias("rejected")).first()
    log.info("imported %d documents, quarantined %d", counts["ok"], counts["rejected"])
    return ImportResult(counts["ok"], counts["rejected"], import_status(parsed))
