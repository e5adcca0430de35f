"""The physical plans are the intended ones: one scan, pushed filters, pruned columns, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ridelens.operators import filters, reports
from ridelens.plans import dashboard, requests
from ridelens.sources.tables import read_trips, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return read_trips(spark, table_path(small_dir, "trips"))


def test_five_reports_scan_once(stored):
    text = plan(reports.all_reports(stored))
    assert len(re.findall(r"FileScan parquet", plan(reports.all_reports(stored), "simple"))) == 1
    assert "Expand" in text
    assert "ReadSchema: struct<city:string,zone_start:string,distance_km:double,hour:int,day_of_week:string,date:string>" in text


def test_filters_are_pushed_and_columns_pruned(stored):
    text = plan(reports.daily_counts(stored, "Vaudrelle"))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Vaudrelle)]" in text
    assert "ReadSchema: struct<city:string,date:string>" in text


def test_limits_are_top_k(stored):
    assert "TakeOrderedAndProject" in plan(reports.top_zones(stored, 3), "simple")
    assert "TakeOrderedAndProject" in plan(filters.list_trips(stored, limit=10), "simple")


def test_per_group_limits_cut_before_the_shuffle(spark, small_dir):
    text = plan(requests.answer_listing_requests(spark, small_dir), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", text)
    assert not re.search(r"BroadcastExchange[^\n]*\n[^\n]*Generate", text)


@pytest.mark.parametrize(
    "query",
    [getattr(dashboard, n) for n in ("kpi_summary", "dashboard_kpis_by_city", "city_stats", "zone_shares",
                                     "recent_daily_counts_by_city", "peak_hour_by_city", "with_calendar")]
    + [requests.answer_stats_requests],
)
def test_no_python_in_plans(spark, small_dir, query):
    text = plan(query(spark, small_dir), "simple")
    assert not any(node in text for node in PYTHON_NODES)


def test_listing_bound_reaches_the_scan(stored):
    text = plan(filters.list_trips(stored, limit=10))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(timestamp,", text)


def test_listing_pages_rank_in_two_levels(spark, small_dir):
    text = plan(requests.answer_listing_requests(spark, small_dir), "simple")
    assert len(re.findall(r"WindowGroupLimit \[[^\]]*_spread", text)) == 2
    assert len(re.findall(r"WindowGroupLimit ", text)) == 4
