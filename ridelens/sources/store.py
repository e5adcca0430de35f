"""The trip store, the report store and versioned counter tables, as Parquet/JSON folders.

Layout of the trip store: one folder per city (``city_part``), files range-
partitioned by city and date and sorted by date, hour and time inside. A city
lookup reads one folder and a date lookup skips files and row groups by their
min/max statistics, the way indexes on city and date serve the same lookups in
a document store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelens import schema as S
from ridelens.functions.params import optional_text
from ridelens.operators.counters import merge_counts
from ridelens.operators.reports import REPORT_COLUMNS, order_report

CITY_PART = "city_part"
STORE_SCHEMA = StructType([*S.TRIPS.fields, StructField(CITY_PART, StringType(), True)])
# Folder names are kept for short lower-case ASCII names; every other value (accents,
# spaces, case variants, empty or very long text) is named by a digest, so any file
# system stores it unchanged. The folder only prunes: lookups also match the city exactly.
PLAIN_FOLDER_PATTERN = r"^[a-z0-9]([a-z0-9_-]{0,62}[a-z0-9])?$"


def _raise_unless_missing(error: AnalysisException) -> None:
    """Only a missing path means that a table was never written; any other error surfaces."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


def city_partition(city: Column) -> Column:
    """Folder value of a city; null stays null (Spark's default partition)."""
    lowered = F.lower(city)
    return F.when(lowered.rlike(PLAIN_FOLDER_PATTERN), lowered).otherwise(
        F.concat(F.lit("h"), F.substring(F.sha2(city, 256), 1, 20))
    )


def write_trips(trips: DataFrame, path: str, mode: str = "append", format: str = "parquet") -> None:
    """Plain bulk write of trip rows (no layout), appending by default."""
    trips.select(*S.TRIP_COLUMNS).write.mode(mode).format(format).save(path)


def write_trip_store(trips: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write trips laid out by city and date; ``mode="append"`` adds files only.

    The range shuffle's key runs down to the trip time, so its sampled bounds can
    split even one hot city's single day over many tasks; every file still covers
    one narrow, contiguous stretch of dates.
    """
    laid = trips.select(*S.TRIP_COLUMNS, city_partition(F.col("city")).alias(CITY_PART))
    (
        laid.repartitionByRange(CITY_PART, "date", "timestamp")
        .sortWithinPartitions(CITY_PART, "date", "hour", "timestamp")
        .write.mode(mode)
        .partitionBy(CITY_PART)
        .parquet(path)
    )


def append_trip_store(trips: DataFrame, path: str) -> None:
    """Append trips to the store as new files; existing files are not rewritten."""
    write_trip_store(trips, path, mode="append")


def _store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def read_trip_store(spark: SparkSession, path: str) -> DataFrame:
    """The whole store with the declared trip columns and types (date stays text)."""
    return _store(spark, path).select(*S.TRIP_COLUMNS)


def lookup_trips(spark: SparkSession, path: str, city: str | None = None, date: str | None = None) -> DataFrame:
    """Trips of the store with this exact city and date; ``None`` or '' matches all.

    The city prunes folders and the date is pushed to the Parquet reader.
    """
    return matching_trips(_store(spark, path), city, date)


def matching_trips(store: DataFrame, city: str | None, date: str | None) -> DataFrame:
    """The rows of a laid-out store with this exact city and date, as :func:`lookup_trips` takes them."""
    city, date = optional_text(city), optional_text(date)
    if city is not None:
        store = store.where((F.col(CITY_PART) == city_partition(F.lit(city))) & (F.col("city") == F.lit(city)))
    if date is not None:
        store = store.where(F.col("date") == F.lit(date))
    return store.select(*S.TRIP_COLUMNS)


# --- Stored reports and counter tables ---------------------------------------------------


def write_reports(rows: DataFrame, root: str, format: str = "json") -> None:
    """Overwrite the five stored reports from their long form, in one write.

    The report table is partitioned by ``report``, so each report is its own folder
    and is read alone. JSON keeps null fields, so a null group key is stored as a key.
    """
    (
        rows.select(*S.REPORT_ROWS.fieldNames())
        .write.mode("overwrite")
        .partitionBy("report")
        .format(format)
        .option("ignoreNullFields", "false")
        .save(root)
    )


def _report_table(spark: SparkSession, root: str, format: str) -> DataFrame:
    return spark.read.schema(S.REPORT_ROWS).format(format).load(root)


def read_stored_report(spark: SparkSession, root: str, name: str, format: str = "json") -> DataFrame | None:
    """A stored report in its served order, or ``None`` when no report was ever written."""
    try:
        table = _report_table(spark, root, format)
    except AnalysisException as error:
        _raise_unless_missing(error)
        return None
    return order_report(table.where(F.col("report") == name).select(*REPORT_COLUMNS[name]), name)


def read_stored_reports(spark: SparkSession, root: str, format: str = "json") -> DataFrame:
    """All five stored reports in long form, tagged by report."""
    return _report_table(spark, root, format).select(*S.REPORT_ROWS.fieldNames())


def counter_path(root: str, counter: str) -> str:
    """Folder of one counter table ('by_hour' or 'by_zone') inside the counters at ``root``."""
    return f"{root.rstrip('/')}/counter={counter}"


def write_counter_tables(rows: DataFrame, root: str) -> None:
    """Overwrite both counter tables from their tagged rows (see ``counter_rows``), in one write."""
    rows.select(*S.COUNTER_ROWS.fieldNames()).write.mode("overwrite").partitionBy("counter").parquet(root)


def read_counter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Both counter tables as one long table tagged by ``counter``."""
    return spark.read.schema(S.COUNTER_ROWS).parquet(root).select(*S.COUNTER_ROWS.fieldNames())


# --- Snapshot tables ------------------------------------------------------------------------


class SnapshotTable:
    """A table whose every write becomes visible at once, as a whole.

    A write goes to a new version folder and only then is the version number
    appended to a small commit log; readers read the last committed version. A
    reader never sees a half-written table, and a write that dies before its
    commit is simply not there: rerunning it writes the next version. A version
    may hold several named parts written together (for example counts and the
    batch ids folded into them).

    The last ``HISTORY`` versions are kept: a version's folder and log entry are used again by the one
    ``HISTORY`` commits later. So a reader can use a version for that many commits, and the log
    has at most that many files, however long the table is in use.
    """

    HISTORY = 48

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    def version_path(self, version: int, part: str) -> str:
        return f"{self.path}/v{version % self.HISTORY:03d}/{part}"

    def latest_version(self) -> int | None:
        """The last committed version, or ``None`` for a table never committed."""
        try:
            # The oldest entry can be replaced while the log is read.
            log = self.spark.read.schema(S.COUNTER_LOG).option("ignoreMissingFiles", True).parquet(self._log_path())
            row = log.agg(F.max("version").alias("v")).first()
        except AnalysisException as error:
            _raise_unless_missing(error)
            return None
        return None if row is None or row["v"] is None else int(row["v"])

    def current_path(self, part: str) -> str | None:
        """Folder of ``part`` in the last committed version, or ``None``."""
        version = self.latest_version()
        return None if version is None else self.version_path(version, part)

    def commit(self, parts: dict[str, Callable[[str], None]], after: int | None = -1) -> int:
        """Write a new version: each part's writer gets its folder; then commit it.

        ``after`` is the last committed version when the caller already read it
        (``None`` for none); by default the log is read.
        """
        latest = self.latest_version() if after == -1 else after
        version = 0 if latest is None else latest + 1
        for part, write in parts.items():
            write(self.version_path(version, part))
        entry = self.spark.createDataFrame([(version,)], S.COUNTER_LOG).coalesce(1)
        entry.write.mode("overwrite").parquet(f"{self._log_path()}/slot={version % self.HISTORY}")
        return version


# --- Versioned counter tables ---------------------------------------------------------------


class CounterTable:
    """A counter table that folds in delivery batches exactly once.

    Each update commits a new snapshot (see :class:`SnapshotTable`) holding the counts
    and the ids of every batch folded in so far. A rerun of an update, or of a
    crashed one, starts again from the last committed snapshot, and batches already
    folded in add nothing.
    """

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...], schema: StructType):
        self.spark, self.keys, self.schema = spark, keys, schema
        self.snapshots = SnapshotTable(spark, path)

    def latest_version(self) -> int | None:
        """The last committed version, or ``None`` for a table never written."""
        return self.snapshots.latest_version()

    def read(self, version: int | None = -1) -> DataFrame:
        """The counts of the last committed version (empty for a new table)."""
        version = self.latest_version() if version == -1 else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.snapshots.version_path(version, "counts"))

    def _applied(self, version: int | None) -> DataFrame:
        ids = StructType([StructField("batch_id", S.ARRIVALS["batch_id"].dataType, True)])
        if version is None:
            return self.spark.createDataFrame([], ids)
        return self.spark.read.schema(ids).parquet(self.snapshots.version_path(version, "applied"))

    def _commit(self, counts: DataFrame, applied: DataFrame, after: int | None) -> None:
        self.snapshots.commit(
            {
                "counts": lambda p: counts.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(p),
                "applied": lambda p: applied.write.mode("overwrite").parquet(p),
            },
            after,
        )

    def initialize(self, counts: DataFrame) -> None:
        """Start a new table from existing counts, with no batches folded in."""
        if self.latest_version() is not None:
            raise ValueError(f"counter table {self.snapshots.path} already exists")
        self._commit(counts, self._applied(None), None)

    def apply(self, arrivals: DataFrame, count: Callable[[DataFrame], DataFrame]) -> None:
        """Fold in the batches of ``arrivals`` (by ``batch_id``) not folded in yet.

        ``count`` turns arrival rows into counts with this table's keys.
        """
        version = self.latest_version()
        applied = self._applied(version)
        fresh = arrivals.join(applied, "batch_id", "left_anti")
        merged = merge_counts(self.read(version), count(fresh), self.keys)
        now_applied = applied.unionByName(fresh.select("batch_id")).distinct()
        self._commit(merged, now_applied, version)
