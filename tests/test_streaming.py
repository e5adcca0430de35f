"""Streaming jobs: split into several micro-batches and restarted, they equal the batch result."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ridelens import schema as S
from ridelens.operators import counters, reports
from ridelens.operators.filters import filter_trips
from ridelens.plans import ingest, streams
from ridelens.plans.jobs import delivered_as_trips
from ridelens.sources.live import LiveStore, tagged_counters
from ridelens.sources.store import write_trip_store
from ridelens.sources.tables import read_arrivals, read_trips, table_path
from ridelens.streaming import jobs as streaming
from tests.compare import assert_same_rows, spark_rows


def _stage(arrivals_file: str, landing: str, batches: range) -> None:
    """Land delivery batches as one Parquet file each, in delivery order."""
    table = pq.read_table(arrivals_file)
    for b in batches:
        part = table.filter(pc.equal(table["batch_id"], b))
        if part.num_rows:
            pq.write_table(part, os.path.join(landing, f"batch-{b:04d}.parquet"))


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    return folder


@pytest.fixture(scope="module")
def arrivals_file(small_dir):
    return table_path(small_dir, "trip_arrivals")


def _arrivals(spark, small_dir):
    return read_arrivals(spark, table_path(small_dir, "trip_arrivals"))


def _run_in_two_parts(start, arrivals_file, landing):
    # First delivery half, in micro-batches of 3 files; stop; the rest lands; restart.
    _stage(arrivals_file, landing, range(0, 60))
    start(3).awaitTermination()
    _stage(arrivals_file, landing, range(60, 744))
    start(50).awaitTermination()
    start(50).awaitTermination()  # a restart with nothing new changes nothing


def test_hour_counter_survives_restart(spark, small_dir, arrivals_file, landing, scratch):
    table, ckpt = f"{scratch}/by_hour", f"{scratch}/ckpt"
    _run_in_two_parts(
        lambda n: streaming.stream_trips_by_hour(spark, landing, table, ckpt, max_files_per_trigger=n),
        arrivals_file, landing,
    )
    got = streaming.read_snapshot(spark, table, streaming.COUNTS, S.HOUR_COUNTERS)
    assert_same_rows(spark_rows(got), spark_rows(counters.arrivals_by_hour(_arrivals(spark, small_dir))))


def test_zone_counter_survives_restart(spark, small_dir, arrivals_file, landing, scratch):
    table, ckpt = f"{scratch}/by_zone", f"{scratch}/ckpt"
    _run_in_two_parts(
        lambda n: streaming.stream_trips_by_zone(spark, landing, table, ckpt, max_files_per_trigger=n),
        arrivals_file, landing,
    )
    got = streaming.read_snapshot(spark, table, streaming.COUNTS, S.ZONE_COUNTERS)
    assert_same_rows(spark_rows(got), spark_rows(counters.trips_by_zone(_arrivals(spark, small_dir))))


def test_both_counters_from_one_stream(spark, small_dir, arrivals_file, landing, scratch):
    root, ckpt = f"{scratch}/counters", f"{scratch}/ckpt"
    _run_in_two_parts(
        lambda n: streaming.stream_counters(spark, landing, root, ckpt, max_files_per_trigger=n),
        arrivals_file, landing,
    )
    batch = counters.counter_rows(delivered_as_trips(_arrivals(spark, small_dir)))
    assert_same_rows(spark_rows(streaming.read_streamed_counters(spark, root)), spark_rows(batch))


def test_ingest_stores_each_arrival_once(spark, small_dir, arrivals_file, landing, scratch):
    store, ckpt = f"{scratch}/trips", f"{scratch}/ckpt"
    _run_in_two_parts(
        lambda n: streaming.stream_ingest_trips(spark, landing, store, ckpt, max_files_per_trigger=n),
        arrivals_file, landing,
    )
    got = streaming.read_streamed_store(spark, store)
    arrivals = _arrivals(spark, small_dir)
    assert got.count() == arrivals.count()
    assert got.select("arrival_id").distinct().count() == arrivals.count()
    assert_same_rows(spark_rows(got.select(*S.TRIP_COLUMNS)), spark_rows(delivered_as_trips(arrivals)))


def test_live_store_takes_each_arrival_once(spark, small_dir, arrivals_file, landing, scratch):
    stored = read_trips(spark, table_path(small_dir, "trips"))
    live, ckpt = LiveStore(spark, f"{scratch}/store"), f"{scratch}/ckpt"
    live.replace(stored, lambda trips: (counters.counter_rows(trips), None))
    _stage(arrivals_file, landing, range(0, 60))
    streaming.stream_live_store(spark, landing, live.root, ckpt, max_files_per_trigger=20).awaitTermination()
    halfway, version = live.trips().count(), live.progress().version
    assert stored.count() < halfway
    # The last batch again, as after a stop between the store's commit and the stream's.
    assert not live.add(stored, ckpt, live.progress().streams[ckpt])
    assert (live.trips().count(), live.progress().version) == (halfway, version)
    # A load that was never committed isn't seen, and the next one takes its place.
    write_trip_store(stored, f"{live.root}/trips/load={version + 1}")
    assert live.trips().count() == halfway
    _stage(arrivals_file, landing, range(60, 744))
    for _ in range(2):
        streaming.stream_live_store(spark, landing, live.root, ckpt, max_files_per_trigger=400).awaitTermination()
    everything = stored.unionByName(delivered_as_trips(_arrivals(spark, small_dir)))
    assert_same_rows(spark_rows(live.trips()), spark_rows(everything))
    assert_same_rows(spark_rows(live.counters()), spark_rows(counters.counter_rows(everything)))
    city, date = delivered_as_trips(_arrivals(spark, small_dir)).where("city = 'Vaudrelle' AND date IS NOT NULL").select("city", "date").first()
    found = live.lookup(city, date)
    assert_same_rows(spark_rows(found), spark_rows(filter_trips(everything, city, date)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load" in plan and "EqualTo(date," in plan


def test_live_counters_equal_merged_counters(spark, small_dir, monkeypatch):
    made = []
    monkeypatch.setattr(streams, "LiveStore", lambda *args: made.append(LiveStore(*args)) or made[-1])
    streams.stream_live_store(spark, small_dir)
    merged = tagged_counters(ingest.merge_hour_counters(spark, small_dir), ingest.merge_zone_counters(spark, small_dir))
    assert_same_rows(spark_rows(made[0].counters()), spark_rows(merged))


def test_reports_equal_batch_reports(spark, small_dir, arrivals_file, landing, scratch):
    root, ckpt = f"{scratch}/reports", f"{scratch}/ckpt"
    _run_in_two_parts(
        lambda n: streaming.stream_reports(spark, landing, root, ckpt, max_files_per_trigger=n),
        arrivals_file, landing,
    )
    batch = reports.all_reports(delivered_as_trips(_arrivals(spark, small_dir)))
    assert_same_rows(spark_rows(streaming.read_streamed_reports(spark, root)), spark_rows(batch))


def test_replayed_batch_commits_the_same_table(spark, small_dir, scratch):
    table = f"{scratch}/by_zone"
    write = streaming._commit_each_batch(table, streaming.COUNTS, streaming._parquet)
    batch = counters.trips_by_zone(_arrivals(spark, small_dir))
    write(batch, 7)
    first = spark_rows(streaming.read_snapshot(spark, table, streaming.COUNTS, S.ZONE_COUNTERS))
    write(batch, 7)  # the same micro-batch again, as after a restart
    assert_same_rows(spark_rows(streaming.read_snapshot(spark, table, streaming.COUNTS, S.ZONE_COUNTERS)), first)


@pytest.mark.parametrize("query", ["stream_trips_by_hour", "stream_trips_by_zone", "stream_counters", "stream_ingest_trips", "stream_reports"])
def test_streams_read_a_table_of_several_files(spark, small_dir, scratch, query):
    table = read_arrivals(spark, table_path(small_dir, "trip_arrivals"))
    table.repartition(3).write.parquet(f"{scratch}/trip_arrivals.parquet")
    several, one = (getattr(streams, query)(spark, folder) for folder in (scratch, small_dir))
    assert several.count() > 0
    assert_same_rows(spark_rows(several), spark_rows(one))
