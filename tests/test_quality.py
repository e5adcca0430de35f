"""Delivery-batch quality and stored copies, on hand-built deliveries."""

from __future__ import annotations

import datetime as dt

from ridelens.operators.quality import delivery_batch_quality, duplicate_trips
from ridelens.schema import ARRIVALS
from tests.fixtures import GOLDEN, trips

AT = dt.datetime(2026, 1, 10, 12)
# Made-up deliveries: t01 is already stored, n1 is delivered twice, times range from
# minutes to over a year before delivery.
DELIVERIES = [
    (1, 0, AT, "t01", "u", "Paris", "Z01", "Z02", 1.0, 1.0, AT - dt.timedelta(minutes=5)),
    (2, 0, AT, "n1", "u", "Paris", "Z01", "Z02", 1.0, 1.0, AT - dt.timedelta(days=3)),
    (3, 1, AT, "n2", "u", "Paris", "Z01", "Z02", 1.0, 1.0, AT - dt.timedelta(days=400)),
    (4, 1, AT, "n1", "u", "Paris", "Z01", "Z02", 1.0, 1.0, AT - dt.timedelta(days=3)),
    (5, 1, AT, "n3", "u", None, None, None, None, None, None),
]


def test_batch_quality(spark):
    arrivals = spark.createDataFrame(DELIVERIES, ARRIVALS)
    got = [tuple(r) for r in delivery_batch_quality(arrivals, trips(spark, GOLDEN)).collect()]
    assert got == [(0, 2, 0, 1, 1, 0, 0), (1, 3, 1, 0, 2, 1, 1)]


def test_duplicate_trips(spark):
    stored = trips(spark, GOLDEN + GOLDEN[:2] + GOLDEN[:1])
    got = sorted(tuple(r) for r in duplicate_trips(stored).collect())
    assert got == [("t01", 3, "Paris"), ("t02", 2, "Paris")]
