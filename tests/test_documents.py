"""The document import, checked row by row against a plain-Python model."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ridelens.schema import TRIP_COLUMNS, TRIP_DOCUMENTS
from ridelens.sources.documents import import_trip_documents, parse_trip_documents, quarantine_trip_documents
from ridelens.sources.tables import read_trip_documents, table_path
from tests.compare import _norm
from tests.document_model import import_document

# Made-up documents covering every accepted and rejected form.
BODIES = {
    "iso": '{"trip_id": "a", "city": "Calv\\u00e9rac", "distance_km": 12.5, "price_eur": "3.10",'
           ' "timestamp": {"$date": "2025-03-30T02:30:00.125Z"}, "hour": 99}',
    "millis_text": '{"trip_id": "b", "distance_km": "12,34", "timestamp": {"$date": {"$numberLong": "1735725600000"}}}',
    "millis_number": '{"trip_id": "c", "timestamp": {"$date": {"$numberLong": 1735725600123}}, "zone_start": "z03"}',
    "plain": '{"timestamp": "2025-12-31 23:59:59", "trip_id": "d", "notes": "' + "x" * 5000 + '", "app_version": "1.2"}',
    "repeated_key": '{"trip_id": "x", "trip_id": "k", "city": "A", "timestamp": "2025-01-01 10:00:00"}',
    "repeated_inside": '{"trip_id": "n", "timestamp": "2025-01-01 10:00:00", "app": {"v": 1, "v": 2}}',
    "repeated_in_time": '{"trip_id": "o", "timestamp": {"$date": "x", "$date": "2025-01-01T10:00:00.000Z"}}',
    "words_after": '{"trip_id": "p", "timestamp": "2025-01-01 10:00:00"} and more',
    "two_objects": '{"trip_id": "p", "timestamp": "2025-01-01 10:00:00"} {"trip_id": "q"}',
    "repeated_words_after": '{"trip_id": "p", "trip_id": "p", "timestamp": "2025-01-01 10:00:00"} x',
    "single_quotes": "{'trip_id': 'p', 'timestamp': '2025-01-01 10:00:00'}",
    "not_a_number": '{"trip_id": "p", "timestamp": "2025-01-01 10:00:00", "distance_km": NaN}',
    "repeated_in_array": '[{"trip_id": "p", "trip_id": "q"}]',
    "iso_no_fraction": '{"trip_id": "l", "timestamp": {"$date": "2025-01-01T10:00:00Z"}}',
    "plain_fraction": '{"trip_id": "m", "timestamp": "2025-01-01 10:00:00.5"}',
    "numeric_id": '{"trip_id": 123, "timestamp": "2025-01-01 10:00:00"}',
    "null_id": '{"trip_id": null, "timestamp": "2025-01-01 10:00:00"}',
    "no_id": '{"timestamp": "2025-01-01 10:00:00"}',
    "day_first": '{"trip_id": "e", "timestamp": "31/12/2025"}',
    "null_time": '{"trip_id": "f", "timestamp": null}',
    "no_time": '{"trip_id": "g"}',
    "bad_day": '{"trip_id": "h", "timestamp": "2025-02-30 10:00:00"}',
    "truncated": '{"trip_id": "i", "timestamp": "2025-01-01 10:00:00"',
    "array": '[{"trip_id": "j", "timestamp": "2025-01-01 10:00:00"}]',
    "text": '"just text"',
    "empty_object": "{}",
}

NOT_JSON = ("words_after", "two_objects", "repeated_words_after", "single_quotes", "not_a_number", "repeated_in_array")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(BODIES.items()), TRIP_DOCUMENTS)


def test_forms(documents):
    out = {r.doc_id: r for r in import_trip_documents(documents).collect()}
    assert out["iso"].status == "ok"
    assert out["iso"].timestamp == dt.datetime(2025, 3, 30, 2, 30, 0, 125000)
    assert (out["iso"].hour, out["iso"].day_of_week, out["iso"].date) == (2, "Sunday", "2025-03-30")
    assert (out["iso"].city, out["iso"].distance_km, out["iso"].price_eur) == ("Calvérac", 12.5, 3.1)
    assert out["millis_text"].timestamp == dt.datetime(2025, 1, 1, 10, 0)
    assert out["millis_text"].distance_km is None
    assert out["millis_number"].timestamp == dt.datetime(2025, 1, 1, 10, 0, 0, 123000)
    assert out["plain"].timestamp == dt.datetime(2025, 12, 31, 23, 59, 59)
    assert out["repeated_inside"].trip_id == "n" and out["repeated_in_time"].hour == 10
    assert (out["repeated_key"].trip_id, out["repeated_key"].city) == ("k", "A")
    rejected = {k for k, r in out.items() if r.status == "rejected"}
    assert rejected == {"numeric_id", "null_id", "no_id", "day_first", "null_time", "no_time", "bad_day",
                        "iso_no_fraction", "plain_fraction", "truncated", "array", "text", "empty_object", *NOT_JSON}
    assert all(out[k].trip_id is None and out[k].timestamp is None for k in rejected)


def test_quarantine_reasons(documents):
    reasons = {r.doc_id: r.reason for r in quarantine_trip_documents(documents).collect()}
    assert reasons == {
        "numeric_id": "bad_trip_id", "null_id": "bad_trip_id", "no_id": "bad_trip_id", "empty_object": "bad_trip_id",
        "day_first": "bad_timestamp", "null_time": "bad_timestamp", "no_time": "bad_timestamp",
        "iso_no_fraction": "bad_timestamp", "plain_fraction": "bad_timestamp",
        "bad_day": "bad_timestamp", "truncated": "not_json_object", "array": "not_json_object",
        "text": "not_json_object", **dict.fromkeys(NOT_JSON, "not_json_object"),
    }
    bodies = {r.doc_id: r.body for r in quarantine_trip_documents(documents).collect()}
    assert bodies["truncated"] == BODIES["truncated"]


def test_wall_clock_ignores_session_zone(spark, documents):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        out = {r.doc_id: r for r in import_trip_documents(documents).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    # 02:30 on 2025-03-30 does not exist in Paris; as a wall-clock time it is kept.
    assert out["iso"].timestamp == dt.datetime(2025, 3, 30, 2, 30, 0, 125000) and out["iso"].hour == 2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_export_matches_model(spark, request, tables):
    docs = read_trip_documents(spark, table_path(request.getfixturevalue(tables), "trip_documents"))
    imported = {r[0]: tuple(_norm(v) for v in r) for r in import_trip_documents(docs).collect()}
    quarantined = {r.doc_id: r.reason for r in quarantine_trip_documents(docs).collect()}
    for doc_id, body in ((r.doc_id, r.body) for r in docs.collect()):
        model = import_document(doc_id, body)
        status = "ok" if model[1] is None else "rejected"
        assert imported[doc_id] == tuple(_norm(v) for v in (doc_id, status, *model[2:])), body[:200]
        assert quarantined.get(doc_id) == model[1]
    assert set(quarantined) <= set(imported)


def test_parse_keeps_every_document(spark, documents):
    parsed = parse_trip_documents(documents)
    assert parsed.count() == len(BODIES)
    assert set(parsed.columns) >= {"doc_id", "reason", "body", *TRIP_COLUMNS}
    assert json.loads(BODIES["iso"])["hour"] == 99  # stored calendar fields are ignored
