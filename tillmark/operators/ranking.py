"""Global row numbers, ranks and running sums, without a single-partition window over the whole table.

The table is range-partitioned and materialized, so later passes see the same partition boundaries even after
an executor is lost. Each partition is then processed independently and offset by the preceding partitions' totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
    when,
)

from tillmark.sources.scratch import materialize


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add the 1-based row number ``position`` and the row count ``total_rows``. The ordering must have no ties."""
    return _with_global_position(_range_partition(df, order_by)).select(
        *df.columns, "position", "total_rows"
    )


def with_rank(df: DataFrame, value_col: str, order_by: Sequence[Column]) -> DataFrame:
    """Add the ``with_position`` columns and ``rank``, the lowest position among rows with the same ``value_col``.

    ``order_by`` must sort by ``value_col`` first. Ties of any size are supported, as they can span partitions.
    """
    positioned = _with_global_position(_range_partition(df, order_by))
    # Only a partition's last value can continue into later ones, so both lookups have at most one row per partition.
    last_values = positioned.groupBy("_slice").agg(
        max_by(value_col, "position").alias("_value")
    )
    tie_starts = (
        positioned.join(broadcast(last_values), "_slice")
        .filter(col(value_col).eqNullSafe(col("_value")))
        .groupBy("_value")
        .agg(F.min("position").alias("_tie_start"))
    )
    local_tie_start = F.min("position").over(Window.partitionBy("_slice", value_col))
    return positioned.join(
        broadcast(tie_starts), col(value_col).eqNullSafe(col("_value")), "left"
    ).select(
        *df.columns,
        "position",
        "total_rows",
        coalesce("_tie_start", local_tie_start).alias("rank"),
    )


def with_running_sums(
    df: DataFrame, group_col: str, order_by: Column, amount_cols: Sequence[str]
) -> DataFrame:
    """Add ``running_<amount>`` and ``total_<amount>`` within each group. Supports groups of any size."""
    partitioned = _range_partition(df, [col(group_col), order_by])
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .agg(*[F.sum(c).alias(c) for c in amount_cols])
        .select(
            group_col,
            "_slice",
            *[
                coalesce(F.sum(c).over(preceding_window), lit(0)).alias(f"_before_{c}")
                for c in amount_cols
            ],
            *[F.sum(c).over(group_window).alias(f"total_{c}") for c in amount_cols],
        )
    )
    partition_window = Window.partitionBy(group_col, "_slice").orderBy(order_by)
    return partitioned.join(offsets, [group_col, "_slice"]).select(
        *df.columns,
        *[
            (col(f"_before_{c}") + F.sum(c).over(partition_window)).alias(
                f"running_{c}"
            )
            for c in amount_cols
        ],
        *[f"total_{c}" for c in amount_cols],
    )


def tile(position: Column, total_rows: Column, num_tiles: int) -> Column:
    """Return the SQL ``ntile`` bucket for a position. Bucket sizes differ by at most one row, larger ones first."""
    tile_size = floor(total_rows / num_tiles)
    num_larger_tiles = total_rows % num_tiles
    return (
        when(
            position <= num_larger_tiles * (tile_size + 1),
            ceil(position / (tile_size + 1)),
        )
        .otherwise(ceil(try_divide(position - num_larger_tiles, tile_size)))
        .cast("int")
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(ordered.withColumns(id_columns))


def _with_global_position(partitioned: DataFrame) -> DataFrame:
    cumulative_window = Window.orderBy("_slice")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            "_slice",
            (F.sum("size").over(cumulative_window) - col("last_serial")).alias(
                "_shift"
            ),
            F.sum("size").over(full_window).alias("total_rows"),
        )
    )
    # The offsets are safe to broadcast: one row per shuffle partition.
    return partitioned.join(broadcast(offsets), "_slice").withColumn(
        "position", col("_serial") + col("_shift")
    )
