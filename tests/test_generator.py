"""The synthetic trip source: ranges, identifiers and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ridelens.schema import TRIPS
from ridelens.sources.generator import CITIES, ZONES, generate_trips
from tests.compare import assert_same_rows, spark_rows

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_values_in_range(spark):
    trips = generate_trips(spark, 5000, "2025-06-30T12:00:00", seed=7).cache()
    assert [(f.name, f.dataType) for f in trips.schema] == [(f.name, f.dataType) for f in TRIPS]
    r = trips.agg(
        F.min("distance_km"), F.max("distance_km"), F.min("price_eur"), F.max("price_eur"),
        F.min("timestamp"), F.max("timestamp"), F.count_distinct("trip_id"), F.count_distinct("date"),
    ).first()
    assert 0.5 <= r[0] and r[1] <= 50.0 and 1.0 <= r[2] and r[3] <= 25.0
    assert r[4] >= dt.datetime(2025, 6, 30, 12) - dt.timedelta(days=364, hours=23, minutes=59)
    assert r[5] <= dt.datetime(2025, 6, 30, 12)
    assert r[6] == 5000 and 300 <= r[7] <= 366
    assert {c for (c,) in trips.select("city").distinct().collect()} == set(CITIES)
    assert {z for (z,) in trips.select("zone_start").distinct().collect()} <= set(ZONES)
    assert all(UUID4.match(t) for (t,) in trips.select("trip_id").limit(200).collect())
    bad = trips.where(F.round("distance_km", 2) != F.col("distance_km")).count()
    assert bad == 0


def test_same_rows_for_any_partitioning(spark):
    one = generate_trips(spark, 2000, "2025-01-01T00:00:00", seed=3, num_partitions=1)
    many = generate_trips(spark, 2000, "2025-01-01T00:00:00", seed=3, num_partitions=13)
    assert_same_rows(spark_rows(one), spark_rows(many))
    other_seed = generate_trips(spark, 2000, "2025-01-01T00:00:00", seed=4)
    assert one.select("trip_id").intersect(other_seed.select("trip_id")).count() == 0
