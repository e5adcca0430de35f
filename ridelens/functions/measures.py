"""Aggregate measures of the reports.

Mean distances are sums of doubles over counts, so every stored value takes part, very large,
infinite and NaN ones too. The order in which rows are added can change a sum's last digits, far
below the decimals that reports show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trip_count(name: str = "trip_count") -> Column:
    """Every row counts, repeats and rows with nulls included."""
    return F.count(F.lit(1)).alias(name)


def distance_total(col: str = "distance_km", name: str = "distance_total") -> Column:
    """Sum of the non-null distances."""
    return F.sum(col).alias(name)


def distance_count(col: str = "distance_km", name: str = "distance_n") -> Column:
    """Number of non-null distances, the divisor of the mean."""
    return F.count(col).alias(name)


def rounded_mean(
    total: str | Column,
    n: str | Column,
    digits: int = 2,
    half_even: bool = False,
) -> Column:
    """``total / n`` rounded to ``digits`` decimals; null when ``n`` is 0.

    Rounds half up (away from zero) by default, half to even with ``half_even``. Decimals are
    divided and rounded as decimals; the result is a double.
    """
    total = F.col(total) if isinstance(total, str) else total
    n = F.col(n) if isinstance(n, str) else n
    # Ten decimals first: they drop the sum's last digits, so that an exact half rounds as one.
    mean = F.round(F.when(n > 0, total / n), 10)
    rounded = F.bround(mean, digits) if half_even else F.round(mean, digits)
    return rounded.cast("double")
