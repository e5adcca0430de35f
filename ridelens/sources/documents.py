"""Import of the document store's raw JSON export into typed trips.

Each body is parsed once into Spark's VARIANT type, which keeps JSON value types:
that is what tells a string ``trip_id`` from a numeric one, or an object from an
array, which a struct schema would silently coerce. The fields of the declared
``TRIP_DOCUMENT`` schema are then read by name with their declared types;
nothing is inferred from the data.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampNTZType

from ridelens.functions.calendar import with_calendar
from ridelens.schema import DELIVERED_COLUMNS, IMPORTED_DOCUMENTS, QUARANTINE, TRIP_COLUMNS, TRIP_DOCUMENT

# Quarantine reasons, in the order the checks run.
NOT_JSON_OBJECT = "not_json_object"
BAD_TRIP_ID = "bad_trip_id"
BAD_TIMESTAMP = "bad_timestamp"

# Accepted wall-clock texts: {"$date": "2025-06-23T18:37:03.979Z"} and "2025-06-23 18:37:03".
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
PLAIN_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A decimal number written as text, with a point and never a comma.
DECIMAL_TEXT_PATTERN = r"^[+-]?\d+\.\d+$"
EPOCH = "1970-01-01 00:00:00"


def _kind(value: Column) -> Column:
    """JSON type of a variant value: STRING, OBJECT<...>, ARRAY<...>, VOID (null), a number type..."""
    return F.schema_of_variant(value)


def _wall_clock(text: Column, pattern: str) -> Column:
    # The pattern fixes the layout; the cast then reads the digits as wall-clock time with no
    # zone and no shift, and gives null for a day that does not exist.
    return F.when(text.rlike(pattern), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz"))


def _timestamp(ts: Column) -> Column:
    """The trip time from any accepted form; null for anything else."""
    kind = _kind(ts)
    as_text = F.try_variant_get(ts, "$", "string")
    date = F.variant_get(ts, '$["$date"]', "variant")
    date_kind = _kind(date)
    millis = F.try_variant_get(date, '$["$numberLong"]', "bigint")
    from_millis = F.timestamp_add("MILLISECOND", millis, F.lit(EPOCH).cast("timestamp_ntz"))
    return (
        F.when(kind == "STRING", _wall_clock(as_text, PLAIN_TIME_PATTERN))
        .when(kind.startswith("OBJECT") & (date_kind == "STRING"),
              _wall_clock(F.try_variant_get(date, "$", "string"), ISO_DATE_PATTERN))
        .when(kind.startswith("OBJECT") & date_kind.startswith("OBJECT"), from_millis)
    )


def _number(value: Column) -> Column:
    """A JSON number, or a text holding a decimal with a point, as a double; else null."""
    kind = _kind(value)
    text = F.try_variant_get(value, "$", "string")
    is_number = kind.rlike(r"^(DOUBLE|FLOAT|DECIMAL|BIGINT|INT|SMALLINT|TINYINT)")
    return F.when(is_number, F.try_variant_get(value, "$", "double")).when(
        (kind == "STRING") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double")
    )


def _read_field(doc: Column, field: StructField) -> Column:
    """One declared field of a document, read by name with its declared type."""
    value = F.variant_get(doc, f"$.{field.name}", "variant")
    if isinstance(field.dataType, StringType):
        return F.try_variant_get(value, "$", "string")
    if isinstance(field.dataType, DoubleType):
        return _number(value)
    if isinstance(field.dataType, TimestampNTZType):
        return _timestamp(value)
    raise TypeError(f"no reader for {field.dataType.simpleString()} field {field.name}")


def read_fields(body: str | None) -> str | None:
    """The declared fields of a JSON object, as JSON in which no key repeats; the last value counts.

    ``None`` for anything but a single, complete value of strict JSON; another value than an object gives an empty array.
    """

    def refuse(constant: str):
        raise ValueError(f"{constant} isn't JSON")

    try:
        document = json.loads(body, parse_constant=refuse)
    except (TypeError, ValueError, RecursionError):
        return None
    return json.dumps({k: v for k, v in document.items() if k in TRIP_DOCUMENT.fieldNames()} if isinstance(document, dict) else [])


def _parsed(body: Column) -> Column:
    """The body as a variant.

    Spark's parser stops after the first value, whatever follows. So the body is parsed within an array and within
    an object: only a single value can stand in both. The parser also refuses objects that repeat a key, though
    they are JSON; only what it refuses is read in Python.
    """
    within_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    within_object = F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}")))
    direct = F.when(within_object.isNotNull(), F.variant_get(within_array, "$[0]", "variant"))
    others = F.pandas_udf(lambda bodies: bodies.map(read_fields, na_action="ignore"), StringType())
    return F.coalesce(direct, F.try_parse_json(others(F.when(direct.isNull(), body))))


def parse_trip_documents(documents: DataFrame) -> DataFrame:
    """Every document with its first failing check (``reason``, null when readable),
    its raw ``body`` and the trip fields of the declared ``TRIP_DOCUMENT`` schema,
    calendar columns recomputed from the time.
    """
    parsed = documents.select("doc_id", "body", _parsed(F.col("body")).alias("_v"))
    doc = F.col("_v")
    fields = {f.name: _read_field(doc, f) for f in TRIP_DOCUMENT.fields}
    trip_id = F.variant_get(doc, "$.trip_id", "variant")
    reason = (
        F.when(doc.isNull() | ~_kind(doc).startswith("OBJECT"), F.lit(NOT_JSON_OBJECT))
        .when(trip_id.isNull() | (_kind(trip_id) != "STRING"), F.lit(BAD_TRIP_ID))
        .when(fields["timestamp"].isNull(), F.lit(BAD_TIMESTAMP))
    )
    typed = parsed.select(
        "doc_id",
        "body",
        reason.alias("reason"),
        *[fields[c].cast(TRIP_DOCUMENT[c].dataType).alias(c) for c in DELIVERED_COLUMNS],
    )
    return with_calendar(typed)


def import_trip_documents(documents: DataFrame) -> DataFrame:
    """One row per document: ``status`` 'ok' with its typed trip, or 'rejected' with nulls."""
    return import_status(parse_trip_documents(documents))


def import_status(parsed: DataFrame) -> DataFrame:
    """:func:`import_trip_documents` from the rows of :func:`parse_trip_documents`."""
    ok = F.col("reason").isNull()
    return parsed.select(
        "doc_id",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        *[F.when(ok, F.col(c)).alias(c) for c in TRIP_COLUMNS],
    ).select(*IMPORTED_DOCUMENTS.fieldNames())


def quarantine_trip_documents(documents: DataFrame) -> DataFrame:
    """The documents that cannot become trips, with the reason and the raw body."""
    parsed = parse_trip_documents(documents)
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE.fieldNames())


def accepted_trips(parsed: DataFrame) -> DataFrame:
    """The readable documents of :func:`parse_trip_documents` as trip rows."""
    return parsed.where(F.col("reason").isNull()).select(*TRIP_COLUMNS)
