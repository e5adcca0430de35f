"""Golden answers, in order, on the eight-trip fixture, and the edge cases."""

from __future__ import annotations

import math

import pytest

from ridelens.operators import counters, filters, kpis, reports
from tests.fixtures import DIRTY, GOLDEN, empty_trips, trips


@pytest.fixture(scope="module")
def golden(spark):
    return trips(spark, GOLDEN).cache()


@pytest.fixture(scope="module")
def dirty(spark):
    return trips(spark, DIRTY).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_total_and_daily(golden):
    assert rows(reports.total_count(golden)) == [(8,)]
    assert rows(reports.daily_counts(golden)) == [
        ("2023-12-31", 1), ("2024-01-01", 4), ("2024-01-02", 1), ("2024-01-07", 1), ("2024-02-29", 1)
    ]
    assert rows(reports.daily_counts(golden, "Paris")) == [("2024-01-01", 3), ("2024-01-02", 1), ("2024-02-29", 1)]


def test_hourly(golden):
    assert rows(reports.hourly_counts(golden)) == [(0, 1), (8, 3), (18, 3), (23, 1)]
    assert rows(reports.hourly_counts(golden, "Paris")) == [(0, 1), (8, 2), (18, 2)]


def test_city_stats_rounding_and_order(golden):
    assert rows(reports.city_stats(golden)) == [("Marseille", 50.0, 1), ("Lyon", 10.13, 2), ("Paris", 4.1, 5)]
    live = reports.city_stats(golden, order_by="trip_count", half_even=True)
    assert rows(live) == [("Paris", 4.1, 5), ("Lyon", 10.12, 2), ("Marseille", 50.0, 1)]


def test_zones_weekdays_cities(golden):
    assert rows(reports.zone_counts(golden)) == [("Zone A", 3), ("Zone B", 3), ("Zone C", 1), ("Zone D", 1)]
    assert rows(reports.weekday_counts(golden)) == [
        ("Paris", "Monday", 3), ("Paris", "Thursday", 1), ("Paris", "Tuesday", 1),
        ("Marseille", "Sunday", 1), ("Lyon", "Monday", 1), ("Lyon", "Sunday", 1),
    ]
    assert rows(reports.distinct_cities(golden)) == [("Lyon",), ("Marseille",), ("Paris",)]


def test_counters(golden):
    by_hour = {(c, d, h): n for c, d, h, n in rows(counters.trips_by_hour(golden))}
    assert len(by_hour) == 7 and by_hour[("Paris", "2024-01-01", 8)] == 2
    assert sum(by_hour.values()) == 8
    assert sorted(rows(counters.trips_by_zone(golden))) == [
        ("Lyon", "Zone B", 2), ("Marseille", "Zone D", 1), ("Paris", "Zone A", 3), ("Paris", "Zone B", 1), ("Paris", "Zone C", 1)
    ]


def test_kpis(golden):
    assert rows(kpis.city_count(golden)) == [(3,)]
    assert rows(kpis.mean_city_distance(golden)) == [(21.4,)]
    assert rows(kpis.peak_hour(golden)) == [(18, 3)]
    assert rows(kpis.top_city(golden)) == [("Paris", 5)]
    assert rows(kpis.top_city_by_distance(golden)) == [("Marseille", 50.0, 1)]
    assert rows(kpis.kpi_summary(golden)) == [(8, 3, 21.4, 18, "Paris")]
    assert rows(kpis.kpi_summary(golden, "Lyon")) == [(8, 3, 21.4, 23, "Paris")]
    shares = rows(kpis.zone_shares(golden, 3))
    assert [(z, n) for z, n, _ in shares] == [("Zone A", 3), ("Zone B", 3), ("Zone C", 1)]
    assert [round(s, 12) for *_, s in shares] == [round(3 / 7, 12), round(3 / 7, 12), round(1 / 7, 12)]


def test_limits_and_recent(golden):
    assert rows(reports.top_zones(golden, 1)) == [("Zone A", 3)]
    assert rows(reports.recent_daily_counts(golden, 2)) == [("2024-01-07", 1), ("2024-02-29", 1)]
    page = filters.list_trips(golden, date="2024-01-01", limit=3)
    assert [(r.row_no, r.trip_id) for r in page.collect()] == [(1, "t01"), (2, "t06"), (3, "t02")]


def test_limit_bounds(golden):
    assert reports.top_zones(golden, 0).count() == 0
    assert filters.list_trips(golden, limit=0).count() == 0
    with pytest.raises(ValueError):
        reports.top_zones(golden, -1)
    with pytest.raises(ValueError):
        filters.list_trips(golden, limit=1001)
    with pytest.raises(ValueError):
        filters.list_trips(golden, limit=-1)
    with pytest.raises(ValueError):
        reports.recent_daily_counts(golden, -1)


def test_empty_filters_mean_no_filter(golden):
    assert filters.filter_trips(golden, "").count() == 8
    assert filters.filter_trips(golden, None, "").count() == 8
    assert filters.filter_trips(golden, "paris").count() == 0
    assert filters.filter_trips(golden, "Paris", "01/01/2024").count() == 0
    assert rows(reports.daily_counts(golden, "")) == rows(reports.daily_counts(golden))


def test_empty_input(spark):
    none = empty_trips(spark)
    assert reports.daily_counts(none).count() == 0
    assert reports.city_stats(none).count() == 0
    assert rows(reports.total_count(none)) == [(0,)]
    assert rows(kpis.kpi_summary(none)) == [(0, 0, 0.0, None, None)]
    assert rows(kpis.peak_hour(none)) == [(None, None)]
    assert rows(kpis.top_city(none)) == [(None, None)]
    assert rows(kpis.top_city_by_distance(none)) == [(None, None, None)]
    assert rows(kpis.total_trips(none)) == [(0,)]
    assert rows(kpis.city_count(none)) == [(0,)]


def test_dirty_groups(dirty):
    stats = {r.city: (r.avg_distance, r.trip_count) for r in reports.city_stats(dirty).collect()}
    assert stats[None] == (3.0, 1)
    assert stats["Nulldist"] == (None, 1)
    assert stats["Vaudrelle"] == (1.33, 3)  # -1.0, 2.5 and 2.5: repeats count, negatives stay
    assert stats["vaudrelle"] == (9999.99, 1) and stats["Vaudrelle "] == (0.0, 1) and stats[""] == (1.25, 1)
    assert rows(kpis.city_count(dirty)) == [(6,)]
    # Means of 3.0, 1.33, 9999.99, 0.0 and 1.25; the null-distance city is left out.
    assert rows(kpis.mean_city_distance(dirty)) == [(2001.1,)]
    assert rows(kpis.top_city(dirty)) == [("Vaudrelle", 3)]
    assert rows(kpis.top_city_by_distance(dirty)) == [("vaudrelle", 9999.99, 1)]
    daily = dict(rows(reports.daily_counts(dirty)))
    assert daily[None] == 1 and daily["2025-03-14"] == 5
    assert rows(reports.recent_daily_counts(dirty, 5)) == [("2025-03-14", 5), ("2025-03-15", 2)]
    weekday = {(c, d) for c, d, _ in rows(reports.weekday_counts(dirty))}
    assert ("", None) in weekday


def test_peak_hour_null_group_needs_strict_majority(spark):
    # Made-up trips: two with no time, two at 07:00 — a tie the null hour loses.
    rows_ = [
        ("a", "u", "X", "Z01", "Z01", 1.0, 1.0, None),
        ("b", "u", "X", "Z01", "Z01", 1.0, 1.0, None),
        ("c", "u", "X", "Z01", "Z01", 1.0, 1.0, "2025-01-01 07:00:00"),
        ("d", "u", "X", "Z01", "Z01", 1.0, 1.0, "2025-01-02 07:00:00"),
    ]
    t = trips(spark, rows_)
    assert rows(kpis.peak_hour(t)) == [(7, 2)]
    t3 = trips(spark, rows_ + [("e", "u", "X", "Z01", "Z01", 1.0, 1.0, None)])
    assert rows(kpis.peak_hour(t3)) == [(None, 3)]
    assert rows(kpis.peak_hour_by_city(t3)) == [("X", None, 3)]


def test_bulk_forms_equal_single_city_forms(dirty):
    for city in ("Vaudrelle", "vaudrelle", "Vaudrelle ", "Nulldist"):
        by_city = reports.daily_counts_by_city(dirty).where(f"city = '{city}'").select("date", "trip_count")
        assert sorted(rows(by_city), key=str) == sorted(rows(reports.daily_counts(dirty, city)), key=str)
        hours = reports.hourly_counts_by_city(dirty).where(f"city = '{city}'").select("hour", "trip_count")
        assert sorted(rows(hours), key=str) == sorted(rows(reports.hourly_counts(dirty, city)), key=str)
        peak = kpis.peak_hour_by_city(dirty).where(f"city = '{city}'").select("peak_hour", "trip_count")
        assert rows(peak) == rows(kpis.peak_hour(dirty, city))
        recent = reports.recent_daily_counts_by_city(dirty, 1).where(f"city = '{city}'").select("date", "trip_count")
        assert rows(recent) == rows(reports.recent_daily_counts(dirty, 1, city))


def test_dashboard_rows(dirty):
    out = {r.selected_city: r for r in kpis.dashboard_kpis_by_city(dirty).collect()}
    assert set(out) == {None, "Nulldist", "Vaudrelle", "vaudrelle", "Vaudrelle "}
    summary = kpis.kpi_summary(dirty).collect()[0]
    for city, row in out.items():
        assert (row.total_trips, row.city_count, row.mean_distance, row.top_city) == (
            summary.total_trips, summary.city_count, summary.mean_distance, summary.top_city
        )
        assert row.peak_hour == kpis.kpi_summary(dirty, city).collect()[0].peak_hour


def test_report_rollup_equals_single_reports(golden, dirty):
    for t in (golden, dirty):
        rows_ = reports.all_reports(t).cache()
        assert sorted(rows(reports.report_from_rows(rows_, "daily")), key=str) == sorted(rows(reports.daily_counts(t)), key=str)
        assert rows(reports.report_from_rows(rows_, "avg_distance")) == rows(reports.city_stats(t))
        assert rows(reports.report_from_rows(rows_, "rush_hours")) == rows(reports.hourly_counts(t))
        assert rows(reports.report_from_rows(rows_, "top_zones")) == rows(reports.zone_counts(t))
        assert rows(reports.report_from_rows(rows_, "by_day_of_week")) == rows(reports.weekday_counts(t))


def test_listing_pages_reach_rows_without_time(spark):
    # Made-up trips: city X has no times at all, Y has one early and one late trip.
    rows_ = [
        ("a", "u", "X", "Z01", "Z01", 1.0, 1.0, None),
        ("b", "u", "X", "Z01", "Z01", 1.0, 1.0, None),
        ("c", "u", "Y", "Z01", "Z01", 1.0, 1.0, "2025-01-01 07:00:00"),
        ("d", "u", "Y", "Z01", "Z01", 1.0, 1.0, "2025-06-01 07:00:00"),
    ]
    t = trips(spark, rows_)
    assert [r.trip_id for r in filters.list_trips(t, "X", limit=5).collect()] == ["a", "b"]
    assert [r.trip_id for r in filters.list_trips(t, limit=2).collect()] == ["c", "d"]
    assert [r.trip_id for r in filters.list_trips(t, limit=3).collect()] == ["c", "d", "a"]
    assert [r.trip_id for r in filters.list_trips(t, limit=1).collect()] == ["c"]
    bounds = {r.city: r._until for r in filters.first_page_bounds(filters.day_counts(t, ("city",)), ("city",), 1).collect()}
    assert bounds["X"] is None and str(bounds["Y"]) == "2025-01-02 00:00:00"


def test_means_show_every_stored_distance(spark):
    rows = [("a", 1.0), ("a", float("nan")), ("b", 2.0), ("b", float("inf")), ("c", 1e29), ("d", 1.0), ("d", None)]
    stats = reports.city_stats(spark.createDataFrame(rows, "city string, distance_km double"))
    means = {r["city"]: r["avg_distance"] for r in stats.collect()}
    assert math.isnan(means["a"]) and means["b"] == float("inf") and means["c"] == 1e29 and means["d"] == 1.0
