"""Numeric expressions with defined results for empty sums and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_DECIMALS = 4


def double_literal(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None``."""
    return lit(value).cast("double")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_money(amount: Column | str) -> Column:
    """Round a monetary amount for comparison, removing floating-point error that depends on summation order."""
    return F.round(amount, MONEY_DECIMALS)


def round_ratio(ratio: Column) -> Column:
    """Round a ratio to two decimals for reports, removing floating-point error first so ties are deterministic."""
    return F.round(F.round(ratio, 8), 2)
