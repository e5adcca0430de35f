"""Credentials in texts, with the parts of a credential linked to each other.

Three kinds are certain enough to be reported wherever they stand: a value assigned to a
secret's name, an access key id and a long hexadecimal string. Other parts are weak: a short
assigned value, a bare 40-character key, a user or client name and an endpoint occur in harmless
text too. An interval join within each document links parts whose spans lie at most ``scope``
characters apart, and a weak part is reported only if its complement is there: a name or an
endpoint needs a secret, a secret needs a name or an endpoint. Spans of one kind don't overlap, so of
those that start early enough only the last can reach a part, and a binary search finds it.

Everything is done by Spark's own expressions on one row at a time, without a shuffle. Positions
are code points, ends exclusive. A null or empty text has no spans; repeated rows each have theirs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Characters that an assigned value has at least to be certain.
LONG_VALUE = 8

#: Kind of a span, its pattern and its role; matches of a pattern are leftmost and don't overlap.
KINDS = {
    "assign": (ASSIGNED, "secret"),
    "access": (r"AKIA[A-Z0-9]{12,}+", "name"),
    "hex": (r"[0-9a-f]{32,}+", "secret"),
    "key": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", "secret"),
    "user": (r"""(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}+""", "name"),
    "endpoint": (r"""(?i:https?|ftp|postgres|mysql|mongodb|redis)://[^\x00-\x20"'<>]++""", "endpoint"),
}
#: All kinds in the order in which spans with the same start are listed.
ORDER = ["assign", "access", "hex", "short", "key", "user", "endpoint"]
CERTAIN = ORDER[:3]

SPAN = "struct<start: int, kind: int, end: int>"
#: Matches that are placed together; an array grows by copying it, so long ones are put together from blocks.
BLOCK = 256


def _all_spans(text: Column, kind: str) -> Column:
    """The spans of every match of a kind's pattern, from the lengths of matches and of the text between them."""
    pattern, _ = KINDS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def pairs(found: Column) -> Column:
        between = F.split(text, pattern, -1)
        return F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, gap: F.struct(m.alias("match"), F.length(gap).alias("gap")))

    def placed(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK)), lambda i: F.slice(pairs, i * BLOCK + 1, BLOCK))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.flatten(F.aggregate(blocks, empty, with_block, lambda done: done["blocks"]))

    def with_block(done: Column, block: Column) -> Column:
        start = F.struct(done["at"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
        new = F.array(F.aggregate(block, start, lambda so_far, pair: _next(so_far, pair, kind)))
        return F.transform(new, lambda new: F.struct(new["at"].alias("at"), F.concat(done["blocks"], F.array(new["spans"])).alias("blocks")))[0]

    # A transform or filter over a one-element array names a value, so that it is computed once.
    some = F.filter(F.array(matches), lambda found: F.size(found) > 0)
    return F.flatten(F.transform(F.transform(some, pairs), placed))


def _next(done: Column, pair: Column, kind: str) -> Column:
    start = done["at"] + pair["gap"]
    end = start + F.length(pair["match"])
    number = F.lit(ORDER.index(kind))
    if kind == "assign":
        number = F.when(F.length(F.regexp_extract(pair["match"], ASSIGNED, 1)) >= LONG_VALUE, number).otherwise(ORDER.index("short"))
    span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
    return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))


def _kinds(*roles: str) -> list[int]:
    """The kinds with one of these roles, as places in ORDER; a short assigned value is a secret like a long one."""
    return [ORDER.index(k) for k, (_, role) in KINDS.items() if role in roles] + [ORDER.index("short")] * ("secret" in roles)


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _reaches(others: Column, first: Column, last: Column) -> Column:
    """Whether one of ``others``, spans in order that don't overlap, starts at ``last`` or before and ends at ``first`` or after."""
    steps = F.filter(F.array(*(F.lit(1 << i) for i in range(29, -1, -1))), lambda step: step <= F.size(others))

    def further(n: Column, step: Column) -> Column:
        return F.when(F.get(others, n + step - 1)["start"] <= last, n + step).otherwise(n)

    return F.aggregate(steps, F.lit(0), further, lambda n: F.coalesce(F.get(others, n - 1)["end"] >= first, F.lit(False)))


def _reported(span: Column, by_kind: Column, scope: int) -> Column:
    """Whether a span is certain, or weak with its complement nearby and no certain span over it."""

    def near(*roles: str) -> Column:
        return reduce(Column.__or__, (_reaches(by_kind[k], span["start"] - scope, span["end"] + scope) for k in _kinds(*roles)))

    complement = F.when(span["kind"].isin(_kinds("secret")), near("name", "endpoint")).otherwise(near("secret"))
    covered = reduce(Column.__or__, (_reaches(by_kind[k], span["start"] + 1, span["end"] - 1) for k in range(len(CERTAIN))))
    return (span["kind"] < len(CERTAIN)) | (complement & ~covered)


def find_spans(text: Column, scope: int = 200) -> Column:
    """All reported spans of a text column by start, then kind: an array of (start, kind as its place in ORDER, end)."""
    text = F.coalesce(text, F.lit(""))
    found = F.filter(F.array(F.array_sort(F.concat(*(_all_spans(text, kind) for kind in KINDS)))), lambda spans: F.size(spans) > 0)

    def reported(spans: Column) -> Column:
        by_kind = F.array(F.array(*(F.filter(spans, _of_kind(k)) for k in range(len(ORDER)))))
        return F.flatten(F.transform(by_kind, lambda by_kind: F.filter(spans, lambda span: _reported(span, by_kind, scope))))

    return F.flatten(F.transform(found, reported))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, instead: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        kept = F.when(span["start"] >= done["at"], F.array(text.substr(done["at"] + 1, span["start"] - done["at"]), F.lit(instead)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["parts"], F.coalesce(kept, F.array().cast("array<string>"))).alias("parts"))

    def end(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), text.substr(done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, end)).otherwise(text)
