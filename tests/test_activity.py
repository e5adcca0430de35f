"""Open data, vehicles, unusual days, riders who stay, and the archive, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from ridelens.operators import planning, riders
from ridelens.operators.counters import counter_rows
from ridelens.sources.live import LiveStore
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import DIRTY, GOLDEN, empty_trips, trips


def _random_trips(spark, seed: int, users: int = 9, days: int = 500):
    rng = random.Random(seed)
    rows = []
    for i in range(700):
        time = dt.datetime(2024, 11, 20) + dt.timedelta(days=int(days * rng.random() ** 3), hours=rng.choice([7, 8, 18]), minutes=rng.randrange(3))
        rows.append((f"t{i:03d}", rng.choice([None, *(f"u{n}" for n in range(users))]), rng.choice(["X", "X", "X", None, ""]), rng.choice(["A", "B", None]), rng.choice(["A", "B"]), 1.0, 1.0, str(time) if rng.random() > 0.02 else None))
    return rows, trips(spark, rows + rows[:40])


def _plain_open_flows(rows: list[tuple], min_riders: int) -> dict[tuple, int]:
    left, out = [r for r in rows if r[1] is not None and r[7] is not None], {}
    for length in (13, 10, 7, 4):
        groups = defaultdict(list)
        for r in left:
            groups[r[2], r[3], r[4], r[7][:length]].append(r)
        out |= {k: len(g) for k, g in groups.items() if len({r[1] for r in g}) >= min_riders}
        left = [r for k, g in groups.items() if k not in out for r in g]
    return out


@pytest.mark.parametrize("min_riders", [1, 3, 5, 9])
def test_open_flows_use_the_finest_period_with_enough_riders(spark, min_riders):
    rows, table = _random_trips(spark, min_riders)
    got = riders.open_flows(table, min_riders).collect()
    assert {tuple(r[:4]): r.trip_count for r in got} == _plain_open_flows(rows, min_riders)
    assert all(r.trip_count >= min_riders for r in got)


def test_open_flows_never_show_single_riders(spark):
    alone = [(f"t{i}", "u", "X", "A", "B", 1.0, 1.0, "2025-01-01 08:00:00") for i in range(50)]
    assert riders.open_flows(trips(spark, alone)).collect() == []
    assert riders.open_flows(empty_trips(spark)).collect() == []
    with pytest.raises(ValueError, match="min_riders"):
        riders.open_flows(trips(spark, alone), 0)


def test_every_departure_finds_a_vehicle_and_none_is_spare(spark):
    rows, table = _random_trips(spark, 1, days=12)
    days = defaultdict(list)
    for trip, _, city, start, end, _, _, time in rows:
        if None not in (start, end, time):
            days[city, time[:10]].append((time, trip, start, end))
    expected = {}
    for (city, date), moves in days.items():
        standing, lowest, out, into = Counter(), Counter(), Counter(), Counter()
        for _, _, start, end in sorted(moves):
            standing[start] -= 1
            lowest[start] = min(lowest[start], standing[start])
            standing[end] += 1
            out[start] += 1
            into[end] += 1
        expected |= {(city, date, zone): (out[zone], into[zone], -lowest[zone]) for zone in out | into}
    got = {tuple(r[:3]): tuple(r[3:]) for r in planning.vehicle_placement(table).collect()}
    assert got == expected
    assert planning.vehicle_placement(empty_trips(spark)).collect() == []


def test_missing_and_doubled_days_are_unusual(spark):
    start = dt.datetime(2025, 1, 1, 9)
    rows = [(f"t{d}-{i}", "u", None, "A", "B", 1.0, 1.0, str(start + dt.timedelta(days=d))) for d in range(60) for i in range(100) if d != 20]
    rows += [r for r in rows if r[7].startswith("2025-02-10")]
    # Made-up city that starts late: its last day alone, without a week to compare with.
    rows.append(("z", "u", "Z", "A", "B", 1.0, 1.0, str(start + dt.timedelta(days=59))))
    found = {(r.city, r.date): r for r in planning.unusual_days(trips(spark, rows)).collect()}
    assert len(found) == 61
    assert {k for k, r in found.items() if r.unusual} == {(None, "2025-01-21"), (None, "2025-02-10")}
    assert tuple(found[None, "2025-01-21"][2:4]) == (0, 100.0)
    assert tuple(found["Z", "2025-03-01"][2:]) == (1, None, False)
    assert planning.unusual_days(empty_trips(spark)).collect() == []


def test_retention_counts_riders_once_a_month(spark):
    visits = [("a", "2023-12-31 23:59:59"), ("a", "2024-01-01 00:00:00"), ("a", "2024-12-05 10:00:00"), ("b", "2023-12-01 10:00:00"), ("", "2024-01-02 10:00:00"), (None, "2022-01-01 10:00:00"), ("c", None)]
    rows = [(f"t{i}", user, "X", "A", "B", 1.0, 1.0, time) for i, (user, time) in enumerate(visits)]
    expected = [("2023-12", 0, 2, 2, 1.0), ("2023-12", 1, 2, 1, 0.5), ("2023-12", 12, 2, 1, 0.5), ("2024-01", 0, 1, 1, 1.0)]
    assert sorted(map(tuple, riders.rider_retention(trips(spark, rows * 3)).collect())) == expected
    assert riders.rider_retention(empty_trips(spark)).collect() == []


def test_archiving_moves_each_old_trip_once(spark, scratch, monkeypatch):
    store = LiveStore(spark, scratch)
    assert not store.archive_until(dt.datetime(2024, 1, 1))
    store.replace(trips(spark, DIRTY), lambda stored: (counter_rows(stored), None))
    store.add(trips(spark, GOLDEN), "s", 0)
    store.add(trips(spark, DIRTY[:2]), "s", 1)
    everything, counts = spark_rows(store.trips()), spark_rows(store.counters())
    last = dt.datetime(2024, 1, 1, 8, 59, 59)

    commit = LiveStore._commit
    monkeypatch.setattr(LiveStore, "_commit", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.archive_until(last)
    assert_same_rows(spark_rows(store.trips()), everything)
    assert store.archive().count() == 0
    monkeypatch.setattr(LiveStore, "_commit", commit)
    # The next load takes the number of the one that was never committed.
    store.add(empty_trips(spark), "s", 2)
    assert_same_rows(spark_rows(store.trips()), everything)

    reader = store.trips()
    assert store.archive_until(last)
    assert not store.archive_until(last)
    assert {r.trip_id for r in store.archive().collect()} == {"t01", "t02", "t06", "t08"}
    assert_same_rows(spark_rows(store.trips().unionByName(store.archive())), everything)
    assert_same_rows(spark_rows(reader), everything)
    assert_same_rows(spark_rows(store.counters()), counts)
    # Only the load with old trips was written anew.
    assert (store.first_load(), store.progress().replaced) == (0, (1,))
    assert not store.add(trips(spark, GOLDEN), "s", 2)

    store.empty_replaced()
    assert spark.read.parquet(f"{scratch}/trips").where("load = 1").count() == 0
    assert store.archive_until(dt.datetime(2030, 1, 1))
    assert {r.trip_id for r in store.trips().collect()} == {"d06"}
    assert_same_rows(spark_rows(store.trips().unionByName(store.archive())), everything)
    store.replace(store.trips(), lambda stored: (counter_rows(stored), None))
    assert (store.trips().count(), store.archive().count()) == (1, len(everything) - 1)
