"""A plain-Python model of the document import, one document at a time.

Used only by the tests to check the Spark import row by row.
"""

from __future__ import annotations

import datetime as dt
import json
import re

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{3})Z$")
PLAIN = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})()$")
DECIMAL = re.compile(r"^[+-]?\d+\.\d+$")
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
TEXTS = ("trip_id", "user_id", "city", "zone_start", "zone_end")


def _clock(text, pattern):
    m = pattern.match(text) if isinstance(text, str) else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def _time(value):
    if isinstance(value, str):
        return _clock(value, PLAIN)
    if isinstance(value, dict) and "$date" in value:
        inner = value["$date"]
        if isinstance(inner, str):
            return _clock(inner, ISO)
        if isinstance(inner, dict) and "$numberLong" in inner:
            try:
                ms = int(inner["$numberLong"])
            except (TypeError, ValueError):
                return None
            return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return None


def _number(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and DECIMAL.match(value):
        return float(value)
    return None


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":")) if isinstance(value, (dict, list)) else str(value)


def import_document(doc_id: str, body: str) -> tuple:
    """(doc_id, reason, trip columns...) for one document."""
    empty = (None,) * 11
    try:
        doc = json.loads(body)
    except ValueError:
        return (doc_id, "not_json_object", *empty)
    if not isinstance(doc, dict):
        return (doc_id, "not_json_object", *empty)
    if not isinstance(doc.get("trip_id"), str):
        return (doc_id, "bad_trip_id", *empty)
    ts = _time(doc.get("timestamp"))
    if ts is None:
        return (doc_id, "bad_timestamp", *empty)
    texts = [_text(doc.get(c)) for c in TEXTS]
    return (
        doc_id, None, *texts,
        _number(doc.get("distance_km")), _number(doc.get("price_eur")),
        ts, ts.hour, WEEKDAYS[ts.weekday()], ts.strftime("%Y-%m-%d"),
    )
