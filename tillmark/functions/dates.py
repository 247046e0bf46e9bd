"""Calendar helpers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, month, trunc, year


def date_literal(value: date | None) -> Column:
    """Return a date literal, or a typed null for ``None``."""
    return lit(value and value.isoformat()).cast("date")


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
