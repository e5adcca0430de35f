"""Operators against plain-Python brute force on random trip sets, and invariants on the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.operators import counters, filters, kpis, reports
from ridelens.sources.tables import read_trips, table_path
from tests.fixtures import trips

# Made-up values: a few cities with case, space and empty variants, zones and times.
CITIES = ["Vaudrelle", "vaudrelle", "Vaudrelle ", "Brisemont", "", None]
ZONES = ["Z01", "Z02", "z01", None]
DISTANCES = [0.0, -1.0, 1.25, 2.5, 10.125, 9999.99, None]
TIMES = [None] + [f"2025-0{m}-0{d} {h:02d}:{mi:02d}:00" for m in (1, 2) for d in (1, 2, 3) for h in (0, 8, 23) for mi in (0, 30)]

trip_row = st.tuples(
    st.sampled_from(["a", "b", "c", "d", "e", "f"]),
    st.sampled_from(CITIES),
    st.sampled_from(ZONES),
    st.sampled_from(DISTANCES),
    st.sampled_from(TIMES),
)


def _rows(raw):
    return [(tid, "u", city, zone, "Z01", dist, 1.0, ts) for tid, city, zone, dist, ts in raw]


def _date(ts):
    return None if ts is None else ts[:10]


def _hour(ts):
    return None if ts is None else int(ts[11:13])


def _mean(values, mode=ROUND_HALF_UP):
    vals = [Decimal(str(v)) for v in values if v is not None]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal("0.01"), rounding=mode))


def _key(value):
    return (value is not None, value if value is not None else "")


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(raw=st.lists(trip_row, min_size=0, max_size=25))
def test_reports_match_brute_force(spark, raw):
    rows = _rows(raw)
    t = trips(spark, rows).cache()
    daily = Counter(_date(r[7]) for r in rows)
    assert dict(reports.daily_counts(t).collect()) == daily
    hourly = Counter(_hour(r[7]) for r in rows)
    assert dict(reports.hourly_counts(t).collect()) == hourly
    by_city = defaultdict(list)
    for r in rows:
        by_city[r[2]].append(r[5])
    stats = {r.city: (r.avg_distance, r.trip_count) for r in reports.city_stats(t).collect()}
    assert stats == {c: (_mean(v), len(v)) for c, v in by_city.items()}
    live = {r.city: r.avg_distance for r in reports.city_stats(t, "trip_count", True).collect()}
    assert live == {c: _mean(v, ROUND_HALF_EVEN) for c, v in by_city.items()}
    zones = Counter(r[3] for r in rows)
    assert [tuple(r) for r in reports.zone_counts(t).collect()] == sorted(
        zones.items(), key=lambda kv: (-kv[1], _key(kv[0]))
    )
    t.unpersist()


@SETTINGS
@given(raw=st.lists(trip_row, min_size=0, max_size=25))
def test_headline_figures_match_brute_force(spark, raw):
    rows = _rows(raw)
    t = trips(spark, rows).cache()
    per_city = Counter(r[2] for r in rows)
    hours = Counter(_hour(r[7]) for r in rows)
    if rows:
        best = max(per_city.values())
        top = min((c for c, n in per_city.items() if n == best), key=lambda c: (c is None, c or ""))
        peak_n = max(hours.values())
        known = [h for h, n in hours.items() if n == peak_n and h is not None]
        peak = max(known) if known else None
    else:
        top = best = peak = peak_n = None
    assert [tuple(r) for r in kpis.top_city(t).collect()] == [(top, best)]
    assert [tuple(r) for r in kpis.peak_hour(t).collect()] == [(peak, peak_n)]
    means = []
    for c in per_city:
        m = _mean([r[5] for r in rows if r[2] == c])
        if m is not None:
            means.append(Decimal(str(m)))
    expected = float((sum(means) / len(means)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) if means else 0.0
    assert [tuple(r) for r in kpis.mean_city_distance(t).collect()] == [(expected,)]
    assert [tuple(r) for r in kpis.city_count(t).collect()] == [(len(per_city),)]
    t.unpersist()


@SETTINGS
@given(raw=st.lists(trip_row, min_size=0, max_size=25), limit=st.integers(0, 8), city=st.sampled_from(CITIES))
def test_listing_matches_brute_force(spark, raw, limit, city):
    rows = _rows(raw)
    t = trips(spark, rows)
    kept = [r for r in rows if not city or r[2] == city]
    kept.sort(key=lambda r: (r[7] is None, r[7] or "", r[0]))
    got = [(r.row_no, r.trip_id, r.timestamp) for r in filters.list_trips(t, city, None, limit).collect()]
    expected = [(i + 1, r[0], None if r[7] is None else dt.datetime.fromisoformat(r[7])) for i, r in enumerate(kept[:limit])]
    assert got == expected


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_count_invariants_on_tables(spark, request, tables):
    t = read_trips(spark, table_path(request.getfixturevalue(tables), "trips")).cache()
    total = t.count()
    for report in (reports.daily_counts(t), reports.hourly_counts(t), reports.zone_counts(t),
                   reports.weekday_counts(t), reports.city_stats(t), counters.trips_by_hour(t),
                   counters.trips_by_zone(t), reports.daily_counts_by_city(t)):
        assert report.agg({"trip_count": "sum"}).first()[0] == total
    by_hour = counters.trips_by_hour(t)
    assert sorted(by_hour.groupBy("date").sum("trip_count").collect(), key=str) == sorted(
        reports.daily_counts(t).collect(), key=str
    )
    assert sorted(by_hour.groupBy("hour").sum("trip_count").collect(), key=str) == sorted(
        reports.hourly_counts(t).collect(), key=str
    )
    assert sorted(counters.trips_by_zone(t).groupBy("zone").sum("trip_count").collect(), key=str) == sorted(
        reports.zone_counts(t).collect(), key=str
    )
    t.unpersist()


stored_zone = st.tuples(st.sampled_from(["Vaudrelle", "vaudrelle", "Brisemont"]), st.sampled_from(["Z01", "Z02", "z01"]),
                        st.integers(1, 5))


@SETTINGS
@given(raw=st.lists(trip_row, max_size=20), stored=st.lists(stored_zone, max_size=6, unique_by=lambda r: (r[0], r[1])))
def test_zone_counter_merge_and_reconciliation_match_brute_force(spark, raw, stored):
    from ridelens.schema import ZONE_COUNTERS, ZONE_KEYS

    rows = _rows(raw)
    t = trips(spark, rows)
    existing = spark.createDataFrame(stored, ZONE_COUNTERS)
    counted = Counter((r[2], r[3]) for r in rows)
    held = {(c, z): n for c, z, n in stored}
    merged = {tuple(r[:2]): r[2] for r in counters.merge_counts(existing, counters.trips_by_zone(t), ZONE_KEYS).collect()}
    expected = Counter(held)
    expected.update(counted)
    assert merged == dict(expected)
    got = {(r.city, r.zone): (r.stored_count, r.trip_count, r.difference)
           for r in counters.zone_counter_reconciliation(existing, t).collect()}
    keys = set(held) | set(counted)
    want = {k: (held.get(k, 0), counted.get(k, 0), held.get(k, 0) - counted.get(k, 0)) for k in keys
            if held.get(k, 0) != counted.get(k, 0)}
    assert got == want
