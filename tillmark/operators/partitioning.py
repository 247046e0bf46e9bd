"""Repartition rows into partitions of bounded size before aggregation.

Spark runs a partial aggregation in each scan task. When keys are nearly unique, this does not reduce the data and
spills to disk on large tables. Repartitioning first shuffles the rows once and lets them be aggregated in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

ROWS_PER_TASK = 1_000_000
# Customers above this line count (e.g. a shared guest checkout ID) are hot keys, never shuffled to a single task.
BUSY_LINES = 100_000
# Sample fraction used to detect hot keys. It affects only partitioning, never the results.
PROBED_SHARE = 0.001

Aggregator = Callable[[DataFrame], DataFrame]


def repartition_by_key(table: DataFrame, key: str, estimated_rows: float) -> DataFrame:
    """Repartition by key based on an estimated row count. Small tables are left to adaptive query execution to size."""
    num_partitions = math.ceil(estimated_rows / ROWS_PER_TASK)
    is_large = num_partitions > table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_partitions, key) if is_large else table.repartition(key)
    )


def aggregate_per_customer(
    lines: DataFrame, gathered: Aggregator, spread: Aggregator
) -> DataFrame:
    """Aggregate lines per customer, handling skew with two aggregators that must produce the same result.

    ``gathered`` receives lines partitioned by customer. ``spread`` receives hot-key lines without repartitioning
    and must not shuffle a customer's lines into one partition. If the remaining lines fit in a single task,
    ``spread`` receives the whole table.
    """
    customer_hash = xxhash64("customer_id")
    estimated_rows = col("count") / PROBED_SHARE
    hot_keys, non_skewed_rows = (
        lines.sample(PROBED_SHARE, seed=0)
        .groupBy(customer_hash.alias("customer"))
        .count()
        .agg(
            collect_list(when(estimated_rows > BUSY_LINES, col("customer"))),
            F.sum(when(estimated_rows <= BUSY_LINES, estimated_rows)),
        )
        .first()
    )
    if (non_skewed_rows or 0) <= ROWS_PER_TASK:
        return spread(lines)
    is_hot_key = customer_hash.isin(hot_keys)
    non_skewed_result = gathered(
        repartition_by_key(lines.filter(~is_hot_key), "customer_id", non_skewed_rows)
    )
    return (
        non_skewed_result.unionByName(spread(lines.filter(is_hot_key)))
        if hot_keys
        else non_skewed_result
    )
