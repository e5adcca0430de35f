"""A deployment's trips, counters and reports, read together at one version.

Everything lies under one root folder::

    <root>/trips/load=<n>/        the trips of each load, laid out by city and date
    <root>/archive/load=<n>/      the trips that each archiving moved out, laid out alike
    <root>/reports/load=<n>/      the reports written with a full load
    <root>/state/                 both counter tables and the progress of streams, by version

A load writes new files only, and becomes visible with the version that commits it. So readers see whole
loads, a job that dies leaves the last version as it was, and the store can be replaced by what it holds.
There is one writer at a time; a load that wasn't committed is written anew by the next one.

Replacing or archiving trips leaves the earlier loads' files in place, as readers may still use them.
:meth:`LiveStore.first_load` tells which are no longer needed, and :meth:`LiveStore.empty_replaced` empties those
that the same object wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelens import schema as S
from ridelens.operators.counters import BY_HOUR, BY_ZONE, counter_rows, merge_counts
from ridelens.sources.store import (
    STORE_SCHEMA,
    SnapshotTable,
    matching_trips,
    read_counter_rows,
    read_stored_report,
    read_stored_reports,
    read_trip_store,
    write_counter_tables,
    write_reports,
    write_trip_store,
)

COUNTERS = "counters"
PROGRESS = "progress"
LOADS_SCHEMA = StructType([*STORE_SCHEMA.fields, StructField("load", LongType(), True)])
ALL_KEYS = tuple(c for c in S.COUNTER_ROWS.fieldNames() if c != "trip_count")


@dataclass(frozen=True)
class Progress:
    """The version that readers see: its first load, and the last batch of each stream in it.

    Later loads belong to it too, except for those ``replaced``; ``archived`` are the loads that make up the archive.
    """

    version: int = -1
    first_load: int = 0
    streams: dict[str, int] = field(default_factory=dict)
    replaced: tuple[int, ...] = ()
    archived: tuple[int, ...] = ()


class LiveStore:
    """The store under ``root`` at its last committed version; a root never written to is an empty store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = SnapshotTable(spark, f"{self.root}/state")
        self._written: set[int] = set()

    def progress(self) -> Progress:
        version = self.state.latest_version()
        if version is None:
            return Progress()
        row = self.spark.read.schema(S.STORE_PROGRESS).parquet(self.state.version_path(version, PROGRESS)).first()
        return Progress(version, row["first_load"], dict(row["streams"]), tuple(row["replaced"] or ()), tuple(row["archived"] or ()))

    def first_load(self) -> int:
        """The number of the oldest load whose files the current version uses."""
        return self.progress().first_load

    # --- Reading -----------------------------------------------------------------------------

    def lookup(self, city: str | None = None, date: str | None = None) -> DataFrame:
        """Trips with this exact city and date; ``None`` or '' matches all."""
        now = self.progress()
        return self.spark.createDataFrame([], S.TRIPS) if now.version < 0 else matching_trips(self._loads(now), city, date)

    def _loads(self, now: Progress) -> DataFrame:
        loads = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/trips")
        return loads.where(F.col("load").between(now.first_load, now.version) & ~F.col("load").isin(*now.replaced))

    def trips(self) -> DataFrame:
        return self.lookup()

    def archive(self) -> DataFrame:
        """The trips moved out by :meth:`archive_until`."""
        archived = self.progress().archived
        if not archived:
            return self.spark.createDataFrame([], S.TRIPS)
        loads = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/archive")
        return loads.where(F.col("load").isin(*archived)).select(*S.TRIP_COLUMNS)

    def counters(self) -> DataFrame:
        """Both counter tables, tagged by ``counter``; archived trips stay counted."""
        path = self.state.current_path(COUNTERS)
        return self.spark.createDataFrame([], S.COUNTER_ROWS) if path is None else read_counter_rows(self.spark, path)

    def report(self, name: str) -> DataFrame | None:
        """A report written with the last full load, or ``None``."""
        return read_stored_report(self.spark, self._reports(self.first_load()), name)

    def reports(self) -> DataFrame:
        """All reports written with the last full load, in long form."""
        return read_stored_reports(self.spark, self._reports(self.first_load()))

    # --- Writing -----------------------------------------------------------------------------

    def replace(self, trips: DataFrame, derive: Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]) -> None:
        """Make ``trips`` the whole content; they may come from this store.

        ``derive`` gets the stored trips and returns the rows of both counters, and of the reports or ``None``.
        """
        now = self.progress()
        stored = self._write_load(trips, now.version + 1)
        counters, reports = derive(stored)
        if reports is not None:
            write_reports(reports, self._reports(now.version + 1))
        self._commit(now, counters, replace(now, first_load=now.version + 1, replaced=()))

    def add(self, trips: DataFrame, stream: str, batch: int) -> bool:
        """Add a stream's micro-batch to the trips and both counters, in one step.

        Returns whether it was added: a batch that the store holds already, replayed after a restart, changes nothing.
        """
        now = self.progress()
        if now.streams.get(stream, -1) >= batch:
            return False
        stored = self._write_load(trips, now.version + 1)
        counters = merge_counts(self.counters(), counter_rows(stored), ALL_KEYS)
        self._commit(now, counters, replace(now, streams={**now.streams, stream: batch}))
        return True

    def archive_until(self, last: dt.datetime) -> bool:
        """Move the trips that started at ``last`` or before to the archive, in one step; trips without a time stay.

        Only loads that hold such trips are written anew, so an archiving costs what the oldest loads hold, not what the
        store holds. Returns whether there was anything to move. Run again after a stop, it moves each trip once.
        Stored reports go with the load they were written with, once that load is written anew.
        """
        now = self.progress()
        if now.version < 0:
            return False
        old = F.col("timestamp") <= F.lit(last)
        held = sorted(row["load"] for row in self._loads(now).where(old).select("load").distinct().collect())
        if not held:
            return False
        load, trips = now.version + 1, self._loads(now).where(F.col("load").isin(*held)).select(*S.TRIP_COLUMNS)
        write_trip_store(trips.where(old), f"{self.root}/archive/load={load}")
        self._write_load(trips.where(F.coalesce(~old, F.lit(True))), load)
        replaced = {*now.replaced, *held}
        first = next(n for n in range(now.first_load, load + 1) if n not in replaced)
        left = tuple(sorted(n for n in replaced if n > first))
        self._commit(now, self.counters(), replace(now, first_load=first, replaced=left, archived=(*now.archived, load)))
        return True

    def empty_replaced(self) -> None:
        """Empty the loads written through this object that the current version doesn't use.

        To be called once no reader uses an earlier version any more.
        """
        now = self.progress()
        for load in sorted(n for n in self._written if n < now.first_load or n in now.replaced):
            write_trip_store(self.spark.createDataFrame([], S.TRIPS), self._trips(load))
            self._written.remove(load)

    def _write_load(self, trips: DataFrame, load: int) -> DataFrame:
        write_trip_store(trips, self._trips(load))
        self._written.add(load)
        return read_trip_store(self.spark, self._trips(load))

    def _trips(self, load: int) -> str:
        return f"{self.root}/trips/load={load}"

    def _reports(self, load: int) -> str:
        return f"{self.root}/reports/load={load}"

    def _commit(self, before: Progress, counters: DataFrame, after: Progress) -> None:
        row = (after.first_load, after.streams, list(after.replaced), list(after.archived))
        progress = self.spark.createDataFrame([row], S.STORE_PROGRESS)
        parts = {
            COUNTERS: lambda path: write_counter_tables(counters, path),
            PROGRESS: lambda path: progress.write.mode("overwrite").parquet(path),
        }
        self.state.commit(parts, None if before.version < 0 else before.version)


def tagged_counters(hour_counters: DataFrame, zone_counters: DataFrame) -> DataFrame:
    """Two stored counter tables as one, tagged by ``counter``."""
    hours = hour_counters.withColumns({"counter": F.lit(BY_HOUR), "zone": F.lit(None).cast("string")})
    zones = zone_counters.withColumns({"counter": F.lit(BY_ZONE), "date": F.lit(None).cast("string"), "hour": F.lit(None).cast("int")})
    return hours.select(*S.COUNTER_ROWS.fieldNames()).unionByName(zones.select(*S.COUNTER_ROWS.fieldNames()))
