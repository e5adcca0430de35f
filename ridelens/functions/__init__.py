"""Column expressions shared by the operators: calendar keys, measures, parameters."""

from ridelens.functions.calendar import date_text, hour_of_day, weekday_name, with_calendar
from ridelens.functions.measures import (
    distance_count,
    distance_total,
    rounded_mean,
    trip_count,
)
from ridelens.functions.params import check_limit, optional_text

__all__ = [
    "check_limit",
    "date_text",
    "distance_count",
    "distance_total",
    "hour_of_day",
    "optional_text",
    "rounded_mean",
    "trip_count",
    "weekday_name",
    "with_calendar",
]
