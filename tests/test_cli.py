"""The command-line runner lists the queries and runs one."""

from __future__ import annotations

from ridelens.__main__ import available_queries, main


def test_lists_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("city_stats", "materialize_reports", "answer_listing_requests", "stream_counters"):
        assert name in out
    assert len(available_queries()) >= 50


def test_runs_a_query_and_writes_it(spark, small_dir, scratch):
    assert main(["run", "city_stats", small_dir, "--out", f"{scratch}/cities"], spark=spark) == 0
    assert spark.read.parquet(f"{scratch}/cities").count() > 0
