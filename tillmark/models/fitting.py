"""Shared helpers for iterative training: input partitioning, checkpointing and feature importances."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillmark.sources.filesystem import TemporaryFolder
from tillmark.sources.literals import literal_table
from tillmark.sources.scratch import checkpoint_dir

SEED = 42
# Partitions stay at this size until there are SMALL_TASKS of them, then grow up to MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 25_000
SMALL_TASKS = 64
MAX_ROWS_PER_TASK = 1_000_000
# Each concurrent fit caches its own copy of the training data, at up to 0.5 KB per row.
CACHED_ROWS_PER_CORE = 500_000


def repartition_for_training(
    df: DataFrame,
    key_cols: Sequence[str],
    n_rows: int,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and checkpoint a DataFrame for many short passes, scaling the partition count with its size.

    Rows are partitioned and sorted by key, so seeded fits are reproducible on any cluster. Checkpointing
    preserves that layout after executor loss and truncates the lineage that would be sent with each task.
    """
    checkpoint_dir(df.sparkSession)
    partitions = max(
        min(math.ceil(n_rows / min_rows_per_task), SMALL_TASKS),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        1,
    )
    return (
        df.repartition(partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .checkpoint()
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows can run concurrently without evicting each other's caches to disk."""
    return max(
        spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE // max(n_rows, 1),
        1,
    )


def to_spark_step_size(learning_rate: float) -> float:
    """Convert a learning rate to a boosting step size. Spark ML's losses have twice the usual gradient."""
    return learning_rate / 2


def boosting_gains(spark: SparkSession, model: Model) -> list[float]:
    """Return each feature's total gain: the reduction in a boosted model's summed training loss from its splits.

    The first tree fits the labels, so its gains are unscaled. A later tree with weight w fits twice the residuals,
    so its gains are scaled by w * (1 - w). This is exact for squared error and holds to second order for log loss.
    Spark's built-in importances ignore tree weights, and node data is only accessible from the saved model.
    """
    tmp = TemporaryFolder(spark, checkpoint_dir(spark), "trees")
    try:
        model.save(f"{tmp.path}/model")
        splits = (
            spark.read.parquet(f"{tmp.path}/model/data")
            .select("treeID", "nodeData.*")
            .filter("leftChild >= 0")
        )
        rows = (
            splits.groupBy("treeID", "split.featureIndex")
            .agg(F.sum(col("gain") * col("rawCount")))
            .collect()
        )
    finally:
        tmp.release()
    gains = [0.0] * model.numFeatures
    weights = model.treeWeights
    for tree_id, feature_idx, gain in sorted(rows):
        gains[feature_idx] += gain * (
            weights[tree_id] * (1 - weights[tree_id]) if tree_id else 1
        )
    return gains


def to_proportions(values: Sequence[float]) -> list[float]:
    """Normalise values to sum to 1. All-zero input returns zeros."""
    total = sum(values)
    return [float(value / (total or 1)) for value in values]


def top_features(
    spark: SparkSession, importances: Iterable[tuple[str, float]], top_n: int
) -> DataFrame:
    """Return the ``top_n`` most important features, ranked from 1 with ties broken by name."""
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))[:top_n]
    rows = [
        (position, name, importance)
        for position, (name, importance) in enumerate(ranked, 1)
    ]
    return literal_table(spark, rows, "position int, feature string, importance double")
