"""Bulk answers to logged API requests, checked against answering each request alone."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators import filters, kpis, reports
from ridelens.operators.requests import (
    _candidates,
    answer_listing_requests,
    answer_stats_requests,
    reject_invalid_requests,
)
from ridelens.schema import API_REQUESTS
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import DIRTY, GOLDEN, trips

AT = dt.datetime(2026, 1, 1)
# Made-up request log: defaults, bounds, variants, unknown values and a retry.
REQUESTS = [
    (1, AT, "/trips", None, None, None),
    (2, AT, "/trips", "Paris", None, 2),
    (3, AT, "/trips", "Paris", "2024-01-01", 0),
    (4, AT, "/trips", "", "2024-01-01", 1001),
    (5, AT, "/trips", "paris", None, -1),
    (6, AT, "/trips", None, "2024-01-01", 3),
    (7, AT, "/trips", "Atlantis", "01/01/2024", 5),
    (8, AT, "/trips", "Vaudrelle", "2025-03-14", 1000),
    (9, AT, "/trips", "Vaudrelle", "2025-03-14", 1000),
    (10, AT, "/stats/daily", None, None, None),
    (11, AT, "/stats/daily", "Paris", None, None),
    (12, AT, "/stats/daily", "", None, None),
    (13, AT, "/stats/hourly", "Vaudrelle ", None, None),
    (14, AT, "/stats/hourly", "Atlantis", None, None),
    (15, AT, "/top-zones", None, None, None),
    (16, AT, "/top-zones", None, None, 0),
    (17, AT, "/top-zones", None, None, -3),
    (18, AT, "/top-zones", None, None, 2),
    (19, AT, "/top-zones", None, None, 500),
    (20, AT, "/stats/cities", None, None, None),
    (21, AT, "/cities", None, None, None),
]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(REQUESTS, API_REQUESTS)


@pytest.fixture(scope="module")
def store(spark):
    return trips(spark, GOLDEN + DIRTY).cache()


def test_rejections(log):
    got = {(r.request_id, r.reason) for r in reject_invalid_requests(log).collect()}
    assert got == {(4, "limit_over_max"), (5, "limit_negative"), (17, "limit_negative")}


def test_listing_equals_one_call_each(log, store):
    expected = []
    for rid, _, endpoint, city, date, limit in REQUESTS:
        limit = 100 if limit is None else limit
        if endpoint != "/trips" or not 0 <= limit <= 1000:
            continue
        page = filters.list_trips(store, city, date, limit).collect()
        expected += [(rid, r.row_no, r.trip_id) for r in page]
    assert_same_rows(spark_rows(answer_listing_requests(log, store)), expected)


def test_stats_equal_one_call_each(log, store):
    expected = []
    for rid, _, endpoint, city, _date, limit in REQUESTS:
        if endpoint == "/stats/daily":
            expected += [(rid, endpoint, d, None, None, n) for d, n in spark_rows(reports.daily_counts(store, city))]
        elif endpoint == "/stats/hourly":
            expected += [(rid, endpoint, None, h, None, n) for h, n in spark_rows(reports.hourly_counts(store, city))]
        elif endpoint == "/top-zones" and (limit is None or limit >= 0):
            top = reports.top_zones(store, 10 if limit is None else limit)
            expected += [(rid, endpoint, None, None, z, n) for z, n in spark_rows(top)]
    assert_same_rows(spark_rows(answer_stats_requests(log, store)), expected)


def test_top_zone_pages_follow_ranking(log, store):
    ranked = [z for z, _ in spark_rows(reports.zone_counts(store))]
    got = answer_stats_requests(log, store).where("request_id = 18").collect()
    assert sorted(r.zone for r in got) == sorted(ranked[:2])
    assert kpis.zone_shares(store, 2).count() == 2


def test_listing_groups_without_times(spark):
    # Made-up store and log: city Q has only trips without a time.
    store_rows = [
        ("q1", "u", "Q", "Z01", "Z01", 1.0, 1.0, None),
        ("q2", "u", "Q", "Z01", "Z01", 1.0, 1.0, None),
        ("r1", "u", "R", "Z01", "Z01", 1.0, 1.0, "2025-01-01 07:00:00"),
    ]
    log = spark.createDataFrame(
        [(1, AT, "/trips", "Q", None, 5), (2, AT, "/trips", None, None, 2), (3, AT, "/trips", "R", "2025-01-01", 1)],
        API_REQUESTS,
    )
    got = sorted(spark_rows(answer_listing_requests(log, trips(spark, store_rows))))
    assert got == [(1, 1, "q1"), (1, 2, "q2"), (2, 1, "r1"), (2, 2, "q1"), (3, 1, "r1")]


# Made-up trips crowded into few days, so that small pages end early and are bounded.
PAGE_TRIPS = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", "e", "f", "g"]),
        st.sampled_from(["Q", "R", "", None]),
        st.sampled_from([None, "2025-01-01 07:00:00", "2025-01-01 09:00:00", "2025-01-02 07:00:00",
                         "2025-01-02 23:00:00", "2025-01-05 12:00:00"]),
    ),
    max_size=30,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=PAGE_TRIPS)
def test_bounded_pages_match_brute_force(spark, raw):
    rows = [(tid, "u", city, "Z01", "Z01", 1.0, 1.0, ts) for tid, city, ts in raw]
    store = trips(spark, rows)
    groups = [(None, None), ("Q", None), ("R", None), (None, "2025-01-01"), (None, "2025-01-02"),
              ("Q", "2025-01-02"), ("R", "2025-01-01")]
    asked = spark.createDataFrame(
        [(i, c, d, 3) for i, (c, d) in enumerate(groups)], "request_id long, city string, date string, limit int"
    )
    got = {(r.by_city, r.by_date, r.city_key, r.date_key, r.rn): r.trip_id
           for r in _candidates(store, asked, page_max=3).collect()}
    expected = {}
    for c, d in groups:
        kept = [r for r in rows if (c is None or r[2] == c) and (d is None or (r[7] or "")[:10] == d)]
        kept.sort(key=lambda r: (r[7] is None, r[7] or "", r[0]))
        for i, r in enumerate(kept[:3]):
            expected[(c is not None, d is not None, c or "", d or "", i + 1)] = r[0]
    assert {k: v for k, v in got.items()} == expected or _same_up_to_ties(got, expected, rows)


def _same_up_to_ties(got, expected, rows):
    # Rows equal in (time, trip id) are interchangeable copies: compare the (time, id) seen at each rank.
    times = {r[0]: r[7] for r in rows}
    return {k: (times[v], v) for k, v in got.items()} == {k: (times[v], v) for k, v in expected.items()}
