"""Readers with declared schemas, over Parquet and JSON, and the plain trip sink."""

from __future__ import annotations

from ridelens.schema import TRIPS
from ridelens.sources.store import write_trips
from ridelens.sources.tables import read_trips, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import DIRTY, GOLDEN, trips


def test_parquet_scan_keeps_every_row(spark, odd_dir):
    path = table_path(odd_dir, "trips")
    df = read_trips(spark, path)
    assert df.schema == TRIPS
    raw = spark.read.parquet(path)
    assert df.count() == raw.count()
    assert_same_rows(spark_rows(df), spark_rows(raw.select(*TRIPS.fieldNames())))


def test_json_round_trip(spark, scratch):
    t = trips(spark, GOLDEN + DIRTY)
    write_trips(t, f"{scratch}/json", mode="overwrite", format="json")
    back = read_trips(spark, f"{scratch}/json", format="json")
    assert back.schema == TRIPS
    assert_same_rows(spark_rows(back), spark_rows(t))


def test_plain_sink_appends(spark, scratch):
    t = trips(spark, GOLDEN)
    write_trips(t, f"{scratch}/p")
    write_trips(t, f"{scratch}/p")
    assert read_trips(spark, f"{scratch}/p").count() == 2 * len(GOLDEN)
