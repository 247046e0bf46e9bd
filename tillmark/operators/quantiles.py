"""Exact quantiles at scale, without sorting the values or collecting them in a single task.

Spark's ``percentile`` holds every distinct value in a single buffer. Here each pass builds a histogram with a
bounded number of bins, and refines only the bins that contain a target position and multiple distinct values.
Prices in cents resolve in the first pass; arbitrary doubles need at most a few passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, expr, lit, posexplode

from tillmark.sources.literals import literal_table

BINS = 4096
_BELOW_SMALLEST_EXPONENT = -1100


@dataclass(frozen=True)
class Quantiles:
    """The value count and one quantile per probability (``None`` for empty input)."""

    count: int
    values: tuple[float | None, ...]


def column_quantiles(
    df: DataFrame, columns: Sequence[Column], probabilities: Sequence[float]
) -> list[Quantiles]:
    """Compute exact quantiles for each column, processing all columns in the same passes."""
    values = array(*[column.cast("double") for column in columns])
    stacked = df.select(
        posexplode(values).alias("series", "value"), lit(1).alias("weight")
    )
    return series_quantiles(stacked, len(columns), probabilities)


def series_quantiles(
    values: DataFrame, num_series: int, probabilities: Sequence[float]
) -> list[Quantiles]:
    """Compute linearly interpolated quantiles of ``value`` for each zero-based ``series``.

    Each row is counted ``weight`` times. Null and NaN values are ignored.
    """
    values = values.filter("value IS NOT NULL AND NOT isnan(value)")
    log_bin_expr = (
        f"sign(value) * rint((log2(abs(value)) - {_BELOW_SMALLEST_EXPONENT}) * {BINS})"
    )
    binned = values.selectExpr(
        "*",
        "0L AS below",
        "bigint(NULL) AS total",
        f"coalesce({log_bin_expr}, 0) AS bin",
    )
    resolved_bins: list[list[Row]] = [[] for _ in range(num_series)]
    while True:
        unresolved_bins = []
        for bin_row in _find_quantile_bins(binned, probabilities):
            (
                resolved_bins[bin_row.series]
                if bin_row.low == bin_row.high
                else unresolved_bins
            ).append(bin_row)
        if not unresolved_bins:
            return [_interpolate(bins, probabilities) for bins in resolved_bins]
        binned = _refine_bins(values, unresolved_bins)


def _find_quantile_bins(binned: DataFrame, probabilities: Sequence[float]) -> list[Row]:
    """Collect the bins that bracket each quantile position: at most two per series and probability."""
    parent_bin_window = Window.partitionBy("series", "below")
    quantile_predicates = [
        f"(ceil({p}D * (total - 1)) >= below AND floor({p}D * (total - 1)) < below + size)"
        for p in probabilities
    ]
    return (
        binned.groupBy("series", "below", "total", "bin")
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            "series",
            "low",
            "high",
            "size",
            (
                col("below")
                + F.sum("size").over(parent_bin_window.orderBy("bin"))
                - col("size")
            ).alias("below"),
            coalesce("total", F.sum("size").over(parent_bin_window)).alias("total"),
        )
        .filter(" OR ".join(quantile_predicates))
        .collect()
    )


def _refine_bins(values: DataFrame, bins: list[Row]) -> DataFrame:
    """Reassign the values in the given bins to finer equal-width bins."""
    schema = (
        "series int, low double, high double, size bigint, below bigint, total bigint"
    )
    return (
        values.join(
            broadcast(literal_table(values.sparkSession, bins, schema)), "series"
        )
        .filter("value BETWEEN low AND high")
        .withColumn("bin", expr(f"rint((value - low) / (high - low) * {BINS})"))
    )


def _interpolate(bins: list[Row], probabilities: Sequence[float]) -> Quantiles:
    if not bins:
        return Quantiles(0, (None,) * len(probabilities))

    def get_value_at(position: int) -> float:
        return next(
            bin_row.low
            for bin_row in bins
            if bin_row.below <= position < bin_row.below + bin_row.size
        )

    def interpolate_at(position: float) -> float:
        lower = get_value_at(math.floor(position))
        upper = get_value_at(math.ceil(position))
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    total = bins[0].total
    return Quantiles(
        total, tuple(interpolate_at(p * (total - 1)) for p in probabilities)
    )
