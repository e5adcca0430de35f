"""Calendar keys of a trip, derived from its wall-clock start time.

Timestamps carry no zone (``timestamp_ntz``), so every expression here is pure
calendar arithmetic: the session time zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# English weekday names in the order of Spark's dayofweek(): 1 is Sunday, 7 is Saturday.
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(ts: str | Column) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def hour_of_day(ts: str | Column) -> Column:
    """Hour of day, 0 to 23; null for a null time."""
    return F.hour(_col(ts)).cast("int")


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name, independent of locale and session zone."""
    day = F.dayofweek(_col(ts))
    # element_at does not return null for a null index, so a null time is handled first.
    return F.when(day.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), day))


def date_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD`` text of the calendar date, zero-padded."""
    return F.to_date(_col(ts)).cast("string")


def with_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add (or replace) ``hour``, ``day_of_week`` and ``date`` derived from ``ts``.

    All three are null when the time is null. The columns are appended after the
    existing ones, matching the trip schema when ``df`` holds the delivered columns.
    """
    return df.withColumns(
        {"hour": hour_of_day(ts), "day_of_week": weekday_name(ts), "date": date_text(ts)}
    )
