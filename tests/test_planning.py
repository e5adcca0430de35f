"""Clean trips, journeys, revenue, flows and the demand forecast."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ridelens import schema as S
from ridelens.operators import cleaning, counters, journeys, planning
from ridelens.plans import jobs
from ridelens.sources.tables import read_arrivals, read_trips, read_zone_counters, table_path
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import DIRTY, GOLDEN, trips


def _plain_journeys(rows: list[tuple], gap: int) -> set[tuple]:
    by_rider = defaultdict(list)
    for trip, user, city, start, end, distance, time in set(rows):
        if user is not None and time is not None:
            by_rider[user, city].append((time, trip, start, end, distance))
    out = set()
    for (user, city), legs in by_rider.items():
        journey = []
        for leg in [*sorted(legs, key=lambda x: x[:2]), None]:
            if journey and (leg is None or leg[0] - journey[-1][0] > dt.timedelta(minutes=gap)):
                known = [x[4] for x in journey if x[4] is not None]
                out.add((user, city, journey[0][0], journey[-1][0], len(journey), journey[0][2], journey[-1][3], sum(known) if known else None))
                journey = []
            journey.append(leg)
    return out


@pytest.mark.parametrize("gap", [0, 60, 1500])
def test_journeys_equal_a_plain_version_across_midnight(spark, gap):
    rng = random.Random(gap)
    start = dt.datetime(2025, 3, 1, 22)
    rows = []
    for i in range(600):
        time = start + dt.timedelta(minutes=20 * rng.randrange(500))
        rows.append((f"t{i:03d}", rng.choice(["hot", "hot", "hot", "a", None]), rng.choice(["X", "X", None]), rng.choice(["Z1", "Z2", None]), rng.choice(["Z3", None]), rng.choice([1.0, 2.5, None]), time if rng.random() > 0.02 else None))
    # Exactly an hour apart over midnight, and a minute more.
    midnight = dt.datetime(2025, 6, 1)
    rows += [("m1", "m", "X", "A", "B", None, midnight - dt.timedelta(minutes=30)), ("m2", "m", "X", "B", "C", None, midnight + dt.timedelta(minutes=30)), ("m3", "m", "X", "C", "D", None, midnight + dt.timedelta(minutes=91))]
    rows += rows[:50]
    table = spark.createDataFrame(rows, "trip_id string, user_id string, city string, zone_start string, zone_end string, distance_km double, timestamp timestamp_ntz")
    got = journeys.link_journeys(table, gap).collect()
    assert {tuple(r) for r in got} == _plain_journeys(rows, gap)
    assert len(got) == len({tuple(r) for r in got})
    assert journeys.link_journeys(table.limit(0), gap).collect() == []


def test_cleaning_matches_variants_and_is_stable(spark):
    composed, decomposed = "Calvérac", "Calvérac"
    rows = [("a", decomposed), ("b", f"  {composed.upper()}\t"), ("c", "Calverac"), ("d", ""), ("e", None), ("f", "Bris  emont"), ("g", "brisemont ")]
    stored = trips(spark, [(i, "u", city, "z01", " Z02 ", 1.0, 1.0, "2025-03-14 10:00:00") for i, city in rows] * 2)
    delivered = [(9, "b", "new"), (7, "b", "old"), (8, "h", "BRISEMONT")]
    arrivals = spark.createDataFrame([(n, 1, None, i, user, "Brisemont", None, "Z9", None, 2.0, dt.datetime(2025, 1, 5, 23, 59)) for n, i, user in delivered], S.ARRIVALS)
    labels = spark.createDataFrame([(composed, "Z01", 1), ("Brisemont", "Z02", 1)], S.ZONE_COUNTERS)
    clean = cleaning.clean_trips(stored, arrivals, labels)
    found = {r.trip_id: r for r in clean.collect()}
    assert {i: r.city for i, r in found.items()} == {"a": composed, "b": "Brisemont", "c": "Calverac", "d": "", "e": None, "f": "Bris  emont", "g": "Brisemont", "h": "Brisemont"}
    assert (found["a"].zone_start, found["a"].zone_end, found["b"].zone_start, found["b"].zone_end) == ("Z01", "Z02", None, "Z9")
    assert (found["b"].user_id, found["b"].distance_km, found["b"].hour, found["b"].day_of_week, found["b"].date) == ("new", None, 23, "Sunday", "2025-01-05")
    assert clean.count() == len(found)
    assert_same_rows(spark_rows(cleaning.clean_trips(clean, arrivals.limit(0), labels)), spark_rows(clean))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_cleaning_the_tables_again_changes_nothing(spark, request, tables):
    folder = request.getfixturevalue(tables)
    labels = read_zone_counters(spark, table_path(folder, "zone_counters"))
    arrivals = read_arrivals(spark, table_path(folder, "trip_arrivals"))
    once = cleaning.clean_trips(read_trips(spark, table_path(folder, "trips")), arrivals, labels).cache()
    assert_same_rows(spark_rows(cleaning.clean_trips(once, arrivals.limit(0), labels)), spark_rows(once))


def test_revenue_levels_agree_and_copies_count_once(spark):
    table = trips(spark, GOLDEN + DIRTY)
    report = planning.revenue_report(table)
    levels = {r[0]: r[1:] for r in report.groupBy("level").agg(F.sum("trip_count"), F.round(F.sum("revenue"), 6)).collect()}
    assert levels["city_month"] == levels["city"] == levels["total"]
    assert_same_rows(spark_rows(planning.revenue_report(table.unionByName(table))), spark_rows(report))
    assert spark_rows(planning.revenue_report(table.limit(0))) == [("total", None, None, 0, 0.0)]


def test_flows_add_up_to_departures(spark):
    table = trips(spark, GOLDEN + DIRTY)
    flows = planning.zone_flows(table)
    departures = flows.groupBy("city", F.col("zone_start").alias("zone")).agg(F.sum("trip_count").alias("trip_count"), F.sum("share").alias("share"))
    assert all(math.isclose(r.share, 1) for r in departures.collect())
    assert_same_rows(spark_rows(departures.drop("share")), spark_rows(counters.trips_by_zone(table)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_keeps_up_with_recent_means(spark, small_dir, scratch, scale):
    table = read_trips(spark, table_path(small_dir.replace("sf0.001", scale), "trips"))
    rows = jobs.forecast_demand(table, f"{scratch}/next").collect()
    times = [(r.city, r.timestamp) for r in table.where("timestamp IS NOT NULL").collect()]
    last = max(t for _, t in times).date()
    start = last - dt.timedelta(days=27)
    recent, actual = defaultdict(int), defaultdict(int)
    for city, t in times:
        recent[city, t.hour] += start - dt.timedelta(days=56) <= t.date() < start
        actual[city, str(t.date()), t.hour] += 1
    assert {(r.city, r.date, r.hour) for r in rows} == {(c, str(start + dt.timedelta(days=d)), h) for c in {c for c, t in times if t.date() < start} for d in range(28) for h in range(24)}
    assert all(r.trip_count == actual[r.city, r.date, r.hour] and r.predicted_count >= 0 for r in rows)
    error = sum((r.predicted_count - r.trip_count) ** 2 for r in rows)
    assert error <= 1.05 * sum((recent[r.city, r.hour] / 56 - r.trip_count) ** 2 for r in rows)
    ahead = spark.read.parquet(f"{scratch}/next").agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert tuple(ahead) == (str(last + dt.timedelta(days=1)), str(last + dt.timedelta(days=28)), 28 * 24 * len({c for c, _ in times}))


def test_forecast_learns_weekdays_from_earlier_days_alone(spark, scratch):
    start = dt.datetime(2025, 1, 1, 8)
    days = [start + dt.timedelta(days=d) for d in range(120)]
    rows = [("u", None, t) for t in days for _ in range(2 if t.weekday() == 6 else 20)]
    schema = "user_id string, city string, timestamp timestamp_ntz"
    found = jobs.forecast_demand(spark.createDataFrame(rows, schema), f"{scratch}/a").where("hour = 8").collect()
    weekend, weekdays = ([r.predicted_count for r in found if (dt.date.fromisoformat(r.date).weekday() == 6) == sunday] for sunday in (True, False))
    assert max(weekend) < 10 < 17 < min(weekdays)
    other = rows + [("v", None, days[-5])] * 500
    again = jobs.forecast_demand(spark.createDataFrame(other, schema), f"{scratch}/b").where("hour = 8").collect()
    assert {(r.date, r.predicted_count) for r in found} == {(r.date, r.predicted_count) for r in again}
    assert jobs.forecast_demand(spark.createDataFrame([], schema), f"{scratch}/c").collect() == []
