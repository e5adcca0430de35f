"""Trip store layout, report store, counter tables and the batch jobs that write them."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ridelens import schema as S
from ridelens.operators import counters, filters, reports
from ridelens.plans import jobs
from ridelens.sources import store
from ridelens.sources.live import LiveStore
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import DIRTY, GOLDEN, delivered, trips

LONG_CITY = "Brisemont / centre-ville / gare routière " * 8  # made-up junk city text
ODD_CITIES = [
    ("o1", "u", LONG_CITY, "Z01", "Z01", 1.0, 1.0, "2025-03-14 10:00:00"),
    ("o2", "u", "Cal" + "vé" + "rac", "Z01", "Z01", 1.0, 1.0, "2025-03-14 10:00:00"),
    ("o3", "u", "Calvérac", "Z01", "Z01", 1.0, 1.0, "2025-03-14 10:00:00"),
    ("o4", "u", "VAUDRELLE", "Z01", "Z01", 1.0, 1.0, "2025-03-14 11:00:00"),
    ("o5", "u", "a/b=c%d", "Z01", "Z01", 1.0, 1.0, "2025-03-14 11:00:00"),
]


@pytest.fixture(scope="module")
def mixed(spark):
    return trips(spark, GOLDEN + DIRTY + ODD_CITIES).cache()


def _files(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_layout_round_trip(spark, mixed, scratch):
    path = f"{scratch}/trips"
    store.write_trip_store(mixed, path)
    back = store.read_trip_store(spark, path)
    assert back.schema == S.TRIPS
    assert_same_rows(spark_rows(back), spark_rows(mixed))


def test_files_are_in_date_hour_and_time_order(spark, mixed, scratch):
    store.write_trip_store(mixed.orderBy(mixed["trip_id"]), f"{scratch}/trips")
    checked = 0
    for path in glob.glob(f"{scratch}/trips/*/*.parquet"):
        rows = pq.ParquetFile(path).read(["date", "hour", "timestamp"]).to_pylist()
        keys = [(r["date"] is not None, r["date"] or "", r["hour"] or 0, r["timestamp"] or dt.datetime.min) for r in rows]
        assert keys == sorted(keys)
        checked += len(keys)
    assert checked == mixed.count()


def test_only_a_missing_table_counts_as_never_written(spark, scratch):
    assert store.SnapshotTable(spark, f"{scratch}/none").latest_version() is None
    # A report store in a format that can't be read isn't an empty one.
    os.makedirs(f"{scratch}/odd")
    with pytest.raises(AnalysisException):
        store.read_stored_report(spark, f"{scratch}/odd", "daily", format="text")


def test_other_reports_are_served_stored_or_live(spark, mixed, scratch):
    def served(folder, trips, **choice):
        # Stored and live means may round an exact half differently.
        return spark_rows(jobs.serve_other_reports(spark, f"{scratch}/{folder}", trips, **choice).drop("avg_distance"))

    live, nothing = served("none", mixed), mixed.limit(0)
    jobs.materialize_reports(mixed, f"{scratch}/reports")
    assert_same_rows(served("reports", nothing), live)
    jobs.materialize_reports(nothing, f"{scratch}/empty")
    assert_same_rows(served("empty", mixed), live)
    assert not [r for r in served("reports", nothing, city="Vaudrelle") if r[0] == "rush_hours"]


def test_lookup_equals_filter_and_prunes(spark, mixed, scratch):
    path = f"{scratch}/trips"
    store.write_trip_store(mixed, path)
    for city in ("Vaudrelle", "vaudrelle", "VAUDRELLE", "Vaudrelle ", LONG_CITY, "Calvérac",
                 "Cal" + "vé" + "rac", "a/b=c%d", "Paris", "Atlantis"):
        for date in (None, "2025-03-14", "2024-01-01"):
            got = store.lookup_trips(spark, path, city, date)
            assert_same_rows(spark_rows(got), spark_rows(filters.filter_trips(mixed, city, date)))
    plan = store.lookup_trips(spark, path, "Vaudrelle", "2025-03-14")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city_part" in plan and "city_part#" in plan
    assert "PushedFilters: [IsNotNull(city), IsNotNull(date), EqualTo(city,Vaudrelle), EqualTo(date,2025-03-14)]" in plan


def test_append_adds_files_only(spark, scratch):
    path = f"{scratch}/trips"
    store.write_trip_store(trips(spark, GOLDEN), path)
    before = _files(path)
    jobs.append_delivered(delivered(spark, DIRTY), path)
    after = _files(path)
    assert all(after.get(p) == m for p, m in before.items())
    assert len(after) > len(before)
    expected = spark_rows(trips(spark, GOLDEN + DIRTY))
    assert_same_rows(spark_rows(store.read_trip_store(spark, path)), expected)


def test_reports_store_and_serving(spark, mixed, scratch):
    root = f"{scratch}/reports"
    golden = trips(spark, GOLDEN)
    assert jobs.serve_daily_report(spark, root, golden).collect() == reports.daily_counts(golden).collect()
    assert jobs.materialize_reports(mixed, root) == mixed.count()
    for name in S.REPORT_NAMES:
        stored = store.read_stored_report(spark, root, name)
        assert stored.schema == S.REPORT_SCHEMAS[name]
        assert_same_rows(spark_rows(stored), spark_rows(reports.report_from_rows(reports.all_reports(mixed), name)))
    # Null group keys survive the JSON round trip as keys.
    daily = dict(spark_rows(store.read_stored_report(spark, root, "daily")))
    assert daily[None] == 1
    # The stored report is served as a snapshot; a city is always answered live.
    served = jobs.serve_daily_report(spark, root, golden)
    assert served.collect() == store.read_stored_report(spark, root, "daily").collect()
    assert served.collect() != reports.daily_counts(golden).collect()
    assert jobs.serve_daily_report(spark, root, golden, "Paris").collect() == reports.daily_counts(golden, "Paris").collect()


def test_empty_stored_report_falls_back(spark, scratch):
    root = f"{scratch}/reports"
    golden = trips(spark, GOLDEN)
    jobs.materialize_reports(golden.limit(0), root)
    assert jobs.serve_daily_report(spark, root, golden).collect() == reports.daily_counts(golden).collect()


def test_counter_table_folds_each_batch_once(spark, scratch):
    first = delivered(spark, GOLDEN[:4]).withColumn("batch_id", F.lit(1).cast("long"))
    second = delivered(spark, GOLDEN[4:]).withColumn("batch_id", F.lit(2).cast("long"))
    table = store.CounterTable(spark, f"{scratch}/by_hour", S.HOUR_KEYS, S.HOUR_COUNTERS)
    table.initialize(spark.createDataFrame([("Paris", "2024-01-01", 8, 10)], S.HOUR_COUNTERS))
    table.apply(first, counters.arrivals_by_hour)
    table.apply(first, counters.arrivals_by_hour)  # a rerun adds nothing
    table.apply(first.unionByName(second), counters.arrivals_by_hour)  # only batch 2 is new
    got = {(c, d, h): n for c, d, h, n in spark_rows(table.read())}
    expected = {(c, d, h): n for c, d, h, n in spark_rows(counters.trips_by_hour(trips(spark, GOLDEN)))}
    expected[("Paris", "2024-01-01", 8)] += 10
    assert got == expected
    assert table.latest_version() == 3


def test_merge_counts_creates_and_keeps_keys(spark):
    existing = spark.createDataFrame([("Paris", "Zone A", 5), ("Rome", "Zone Z", 1)], S.ZONE_COUNTERS)
    delta = counters.trips_by_zone(trips(spark, GOLDEN + DIRTY[:1]))
    got = {(c, z): n for c, z, n in spark_rows(counters.merge_counts(existing, delta, S.ZONE_KEYS))}
    assert got[("Paris", "Zone A")] == 8 and got[("Rome", "Zone Z")] == 1 and got[(None, "Z01")] == 1


def test_load_is_repeatable(spark, scratch):
    arrivals = delivered(spark, GOLDEN + DIRTY)
    assert jobs.load_trips(spark, arrivals, scratch) == len(GOLDEN + DIRTY)
    assert jobs.load_trips(spark, arrivals, scratch) == len(GOLDEN + DIRTY)
    loaded = LiveStore(spark, scratch)
    assert_same_rows(spark_rows(loaded.counters()), spark_rows(counters.counter_rows(trips(spark, GOLDEN + DIRTY))))
    assert loaded.trips().count() == len(GOLDEN + DIRTY)


def test_reload_of_nothing_reports_empty_tables(spark, scratch):
    counts = dict(spark_rows(jobs.reload_store(spark, trips(spark, GOLDEN).limit(0), scratch)))
    assert counts == {name: 0 for name in jobs.RELOADED_TABLES}


def test_reload_replaces_everything(spark, mixed, scratch):
    jobs.reload_store(spark, trips(spark, GOLDEN), scratch).collect()
    counts = dict(spark_rows(jobs.reload_store(spark, mixed, scratch)))
    assert counts["trips"] == mixed.count()
    assert counts["trips_by_zone"] == mixed.select("city", "zone_start").distinct().count()
    assert counts["by_day_of_week"] == mixed.select("city", "day_of_week").distinct().count()
    assert counts["daily"] == mixed.select("date").distinct().count()


def test_import_job_writes_store_and_quarantine(spark, scratch):
    docs = spark.createDataFrame(
        [("1", '{"trip_id": "a", "city": "X", "timestamp": "2025-01-01 10:00:00"}'), ("2", "[1, 2]")],
        S.TRIP_DOCUMENTS,
    )
    result = jobs.import_documents(docs, f"{scratch}/trips", f"{scratch}/quarantine")
    assert (result.imported, result.quarantined) == (1, 1)
    assert sorted((r.doc_id, r.status) for r in result.documents.collect()) == [("1", "ok"), ("2", "rejected")]
    assert [r.trip_id for r in store.read_trip_store(spark, f"{scratch}/trips").collect()] == ["a"]
    q = spark.read.schema(S.QUARANTINE).parquet(f"{scratch}/quarantine").collect()
    assert [(r.doc_id, r.reason, r.body) for r in q] == [("2", "not_json_object", "[1, 2]")]


def test_every_report_is_served_stored_or_live(spark, mixed, scratch):
    root = f"{scratch}/reports"
    golden = trips(spark, GOLDEN)
    jobs.materialize_reports(mixed, root)
    for name in S.REPORT_NAMES:
        stored = store.read_stored_report(spark, root, name)
        served = jobs.serve_report(spark, root, name, golden)
        if name == "top_zones":
            assert served.collect() == stored.limit(10).collect()
        else:
            assert served.collect() == stored.collect()
    zones = store.read_stored_report(spark, root, "top_zones")
    assert jobs.serve_report(spark, root, "top_zones", golden, limit=2).collect() == zones.limit(2).collect()
    assert jobs.serve_report(spark, root, "rush_hours", golden, "Lyon").collect() == reports.hourly_counts(golden, "Lyon").collect()
    with pytest.raises(ValueError):
        jobs.serve_report(spark, root, "avg_distance", golden, "Lyon")
    with pytest.raises(ValueError):
        jobs.serve_report(spark, root, "top_zones", golden, limit=-1)
    live = jobs.serve_report(spark, f"{scratch}/none", "avg_distance", golden)
    assert live.collect() == reports.city_stats(golden, order_by="trip_count", half_even=True).collect()


def test_snapshot_hides_an_uncommitted_write(spark, scratch):
    table = store.SnapshotTable(spark, f"{scratch}/snap")
    assert table.latest_version() is None and table.current_path("data") is None
    first = trips(spark, GOLDEN)
    table.commit({"data": lambda p: first.write.parquet(p)})
    # A write that dies before its commit: the next version's folder is partly there.
    partial = table.version_path(1, "data")
    first.limit(1).write.parquet(partial)
    assert table.latest_version() == 0
    assert spark.read.parquet(table.current_path("data")).count() == len(GOLDEN)
    second = trips(spark, GOLDEN + DIRTY)
    assert table.commit({"data": lambda p: second.write.mode("overwrite").parquet(p)}) == 1
    assert spark.read.parquet(table.current_path("data")).count() == len(GOLDEN + DIRTY)


def test_history_is_bounded(spark, scratch, monkeypatch):
    monkeypatch.setattr(store.SnapshotTable, "HISTORY", 3)
    table = store.SnapshotTable(spark, f"{scratch}/snap")
    for version in range(7):
        rows = spark.range(version + 1)
        assert table.commit({"data": lambda p, rows=rows: rows.write.mode("overwrite").parquet(p)}) == version
        assert table.latest_version() == version and spark.read.parquet(table.current_path("data")).count() == version + 1
    assert spark.read.parquet(table.version_path(5, "data")).count() == 6  # a reader of an earlier version
    assert len(os.listdir(f"{scratch}/snap")) == 3 + 1 and len(glob.glob(f"{scratch}/snap/_commits/slot=*")) == 3


def test_failed_reload_leaves_the_old_store(spark, mixed, scratch):
    jobs.reload_store(spark, mixed, scratch).collect()
    live = LiveStore(spark, scratch)
    before = spark_rows(live.trips()), spark_rows(live.counters()), live.report("daily").collect()

    def failing(stored):
        raise RuntimeError("made-up failure after the trips were written")

    with pytest.raises(RuntimeError):
        live.replace(trips(spark, GOLDEN), failing)
    assert (spark_rows(live.trips()), spark_rows(live.counters()), live.report("daily").collect()) == before


def test_store_is_reloaded_from_itself(spark, mixed, scratch):
    jobs.reload_store(spark, mixed, scratch).collect()
    live = LiveStore(spark, scratch)
    counts = dict(spark_rows(jobs.reload_store(spark, live.trips().where("city = 'Paris'"), scratch)))
    kept = mixed.where("city = 'Paris'")
    assert counts["trips"] == kept.count()
    assert_same_rows(spark_rows(live.trips()), spark_rows(kept))
    assert_same_rows(spark_rows(live.counters()), spark_rows(counters.counter_rows(kept)))
    assert live.report("daily").collect() == reports.daily_counts(kept).collect()
