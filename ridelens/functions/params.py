"""Validation of request parameters, applied on the driver before a plan is built."""

from __future__ import annotations


def optional_text(value: str | None) -> str | None:
    """A filter value; ``None`` and the empty string both mean "no filter"."""
    if value is None or value == "":
        return None
    return value


def check_limit(limit: int, maximum: int | None = None, name: str = "limit") -> int:
    """Return ``limit`` as an int; raise ``ValueError`` below 0 or above ``maximum``.

    0 is valid and selects no rows.
    """
    if isinstance(limit, bool) or int(limit) != limit:
        raise ValueError(f"{name} must be an integer, got {limit!r}")
    limit = int(limit)
    if limit < 0:
        raise ValueError(f"{name} must not be negative, got {limit}")
    if maximum is not None and limit > maximum:
        raise ValueError(f"{name} must be at most {maximum}, got {limit}")
    return limit
