"""Trips stored once each, with standard labels for cities and zones."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridelens import schema as S
from ridelens.functions.calendar import with_calendar
from ridelens.operators.joins import broadcast_if_small

# The label columns, and the kind of label each holds.
LABELLED = {"city": "city", "zone_start": "zone", "zone_end": "zone"}


def fold(text: str) -> str:
    """Equal for texts that differ only in letter case, outer white space and composed or decomposed accents."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", text.strip()).casefold())


@F.pandas_udf(StringType())
def folded(texts: pd.Series) -> pd.Series:
    return texts.map(fold, na_action="ignore")


def latest_trips(trips: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per trip_id: the trip's last delivery, or the stored row if it was never delivered."""
    columns = [c for c in S.DELIVERED_COLUMNS if c != "trip_id"]
    stored = trips.select("trip_id", F.lit(None).cast("long").alias("arrival_id"), F.struct(*columns).alias("row"))
    both = stored.unionByName(arrivals.select("trip_id", "arrival_id", F.struct(*columns).alias("row")))
    last = F.max_by("row", F.coalesce("arrival_id", F.lit(-(2**63))))
    return both.groupBy("trip_id").agg(last.alias("row")).select("trip_id", "row.*")


def standard_labels(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """(kind, value, label) for every value in ``trips`` that is a variant of a standard label.

    ``labels`` has ``city`` and ``zone``. Values are compared once each, however many trips carry them. If
    several labels match, the smallest counts; a value that is a label itself can become that one too.
    """
    def pairs(columns: dict[str, str]) -> list:
        return [F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for c, kind in columns.items()]

    values = trips.select(F.explode(F.array(*pairs(LABELLED))).alias("v")).select("v.*").distinct().dropna()
    known = labels.select(F.explode(F.array(*pairs({"city": "city", "zone": "zone"}))).alias("v")).select("v.*").distinct().dropna()
    known = known.groupBy("kind", folded("value").alias("key")).agg(F.min("value").alias("label"))
    return values.withColumn("key", folded("value")).join(known, ["kind", "key"]).where("value <> label").select("kind", "value", "label")


def clean_trips(trips: DataFrame, arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored and delivered trips once each, with standard labels and calendar columns from their time.

    Values that match no label stay as they are. Cleaning the result again changes nothing.
    """
    out = latest_trips(trips, arrivals)
    variants = broadcast_if_small(standard_labels(trips.select(*LABELLED).unionByName(arrivals.select(*LABELLED)), labels))
    for column, kind in LABELLED.items():
        of_kind = variants.where(F.col("kind") == kind).select(F.col("value").alias("_value"), F.col("label").alias("_label"))
        out = out.join(of_kind, F.col(column) == F.col("_value"), "left")
        out = out.withColumn(column, F.coalesce("_label", column)).drop("_value", "_label")
    return with_calendar(out).select(*S.TRIP_COLUMNS)
