"""Streaming versions of the ingest job's duties.

Counters and reports are streaming aggregations: Spark's state store keeps one
row per key (bounded by the key space, not by the number of trips), and each
micro-batch commits the complete, current result as a new snapshot of the output
table (see :class:`SnapshotTable`), so readers always see a whole table. A
replayed micro-batch commits the same result again, so the sinks are idempotent
and the checkpoint makes a restart neither skip nor recount a batch. No
watermark is set: a trip counts in its own date however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridelens import schema as S
from ridelens.functions.calendar import with_calendar
from ridelens.functions.measures import trip_count
from ridelens.operators.counters import counter_rows
from ridelens.operators.reports import report_rollup, report_rows
from ridelens.sources.live import LiveStore
from ridelens.sources.store import SnapshotTable, read_counter_rows, read_stored_reports, write_counter_tables, write_reports

# Parts of the snapshots the streams commit.
COUNTS = "counts"
COUNTERS = "counters"
REPORTS = "reports"


def read_arrival_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> DataFrame:
    """Delivered trips from the Parquet files landing in folder ``source``, with calendar columns.

    Files are taken oldest first; ``file_pattern`` (a glob on file names) selects the
    delivery files and ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(S.ARRIVALS)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return with_calendar(reader.parquet(source))


def _run(query_writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _commit_each_batch(table: str, part: str, write_part: Callable[[DataFrame, str], None]):
    """A micro-batch handler committing each batch's output as a new snapshot of ``table``."""

    def write(batch: DataFrame, _epoch: int) -> None:
        SnapshotTable(batch.sparkSession, table).commit({part: lambda path: write_part(batch, path)})

    return write


def _parquet(batch: DataFrame, path: str) -> None:
    batch.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, table: str, part: str, schema: StructType, format: str = "parquet") -> DataFrame:
    """The last committed ``part`` of a stream's output ``table`` (empty before the first commit)."""
    path = SnapshotTable(spark, table).current_path(part)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(format).load(path).select(*schema.fieldNames())


def stream_trips_by_hour(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the (city, date, hour) counter table at ``table`` current."""
    counts = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern).groupBy(*S.HOUR_KEYS).agg(trip_count())
    writer = counts.writeStream.outputMode("complete").foreachBatch(_commit_each_batch(table, COUNTS, _parquet))
    return _run(writer, checkpoint, available_now, processing_time)


def stream_trips_by_zone(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the (city, zone) departure counter table at ``table`` current."""
    arrivals = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern)
    counts = arrivals.groupBy("city", F.col("zone_start").alias("zone")).agg(trip_count())
    writer = counts.writeStream.outputMode("complete").foreachBatch(_commit_each_batch(table, COUNTS, _parquet))
    return _run(writer, checkpoint, available_now, processing_time)


def stream_counters(
    spark: SparkSession,
    source: str,
    counters_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep both counter tables under ``counters_root`` current from one read of the stream.

    Both come from the same grouping-sets state and are replaced by one write per
    micro-batch.
    """
    rows = counter_rows(read_arrival_stream(spark, source, max_files_per_trigger, file_pattern))
    write = _commit_each_batch(counters_root, COUNTERS, write_counter_tables)
    writer = rows.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now, processing_time)


def stream_reports(
    spark: SparkSession,
    source: str,
    report_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the five stored reports current; each micro-batch replaces all five.

    The state holds the same grouping-sets aggregate the batch report job uses, with
    exact distance sums, so the streamed reports equal the batch ones.
    """
    rollup = report_rollup(read_arrival_stream(spark, source, max_files_per_trigger, file_pattern))

    write = _commit_each_batch(report_root, REPORTS, lambda batch, path: write_reports(report_rows(batch), path))
    writer = rollup.writeStream.outputMode("complete").foreachBatch(write)
    return _run(writer, checkpoint, available_now, processing_time)


def stream_ingest_trips(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append every delivered trip, with calendar columns and its ``arrival_id``, to ``store``.

    The file sink commits each micro-batch in its metadata log, and readers of the
    store only see committed files, so every arrival is stored exactly once even
    across a restart.
    """
    rows = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern).select(*S.STREAMED_TRIPS.fieldNames())
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", store)
    return _run(writer, checkpoint, available_now, processing_time)


def stream_live_store(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Add every delivered trip to the store under ``root`` that reports and lookups read, and to both counters.

    Each micro-batch becomes visible as a whole (see :class:`LiveStore`). The store remembers the last batch of
    each checkpoint, so a batch that is replayed after a stop isn't added twice. No state is kept in the stream.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        LiveStore(batch.sparkSession, root).add(batch.select(*S.TRIP_COLUMNS), checkpoint, epoch)

    arrivals = read_arrival_stream(spark, source, max_files_per_trigger, file_pattern)
    return _run(arrivals.writeStream.foreachBatch(write), checkpoint, available_now, processing_time)


def read_streamed_store(spark: SparkSession, store: str) -> DataFrame:
    """The committed rows of a store written by :func:`stream_ingest_trips`."""
    return spark.read.schema(S.STREAMED_TRIPS).parquet(store)


def read_streamed_counters(spark: SparkSession, counters_root: str) -> DataFrame:
    """Both counter tables last committed by :func:`stream_counters`, tagged by ``counter``."""
    path = SnapshotTable(spark, counters_root).current_path(COUNTERS)
    if path is None:
        return spark.createDataFrame([], S.COUNTER_ROWS)
    return read_counter_rows(spark, path)


def read_streamed_reports(spark: SparkSession, report_root: str) -> DataFrame:
    """The five reports last committed by :func:`stream_reports`, in long form."""
    path = SnapshotTable(spark, report_root).current_path(REPORTS)
    if path is None:
        return spark.createDataFrame([], S.REPORT_ROWS)
    return read_stored_reports(spark, path)
