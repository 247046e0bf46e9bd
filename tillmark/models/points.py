"""Vector operations on DataFrame rows: distances as Spark expressions and batched NumPy aggregations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    explode,
    expr,
    lit,
    row_number,
    struct,
)

KeyedSums = tuple[np.ndarray, np.ndarray]

# Sized so that one batch of distances fits in the CPU cache.
_DISTANCES_PER_BATCH = 65_536


@dataclass(frozen=True)
class Points:
    """A DataFrame with a unique ``key`` column and one zero-centred column per axis."""

    table: DataFrame
    key: str
    axes: Sequence[str]

    def dot(self, vector: Sequence[float]) -> Column:
        return expr(
            " + ".join(
                f"{axis} * {float(weight)!r}D"
                for axis, weight in zip(self.axes, vector)
            )
        )

    def nearest(self, centres: Sequence[Sequence[float]]) -> Column:
        """Return the index of the nearest centre, choosing the lowest index on ties."""
        candidates = [
            struct(
                (self.dot(-2 * centre) + float(centre @ centre)).alias("gap"),
                lit(index).alias("number"),
            )
            for index, centre in enumerate(np.asarray(centres))
        ]
        return array_min(array(*candidates))["number"]

    def squared_distance(
        self, centres: Sequence[Sequence[float]], centre_idx: Column
    ) -> Column:
        """Return the squared distance to the centre at ``centre_idx``."""
        by_axis = zip(self.axes, np.transpose(centres).tolist())
        offsets = [col(axis) - lit(values)[centre_idx] for axis, values in by_axis]
        return sum(offset * offset for offset in offsets)

    def landmarks(
        self, groups: Column, sample_size: int, seed: int
    ) -> dict[int, np.ndarray]:
        """Sample up to ``sample_size`` points per group, weighted heavily towards outliers.

        ``groups`` is an array column of the groups each row belongs to. Each task keeps only its top
        candidates per group, so a large group is never shuffled in full.
        """
        uniform = (
            f"(shiftrightunsigned(xxhash64({self.key}, {seed}), 12) + 0.5D) / {2**52}"
        )
        weight = " + ".join(
            [str(len(self.axes)), *[f"{axis} * {axis}" for axis in self.axes]]
        )
        sampling_key = expr(f"-ln({uniform}) / ({weight})")
        sampled_df = (
            self.table.select(
                explode(groups).alias("group"), sampling_key.alias("lot"), *self.axes
            )
            .withColumn(
                "place", row_number().over(Window.partitionBy("group").orderBy("lot"))
            )
            .filter(col("place") <= sample_size)
            .select("group", *self.axes)
        )
        matrix = _to_matrix(sampled_df.toArrow())
        group_ids = matrix[:, 0].astype(int)
        coords = matrix[:, 1:].round(6)
        return {
            int(group): np.unique(coords[group_ids == group], axis=0)
            for group in np.unique(group_ids)
        }

    def sum_by_key(
        self,
        agg_fn: Callable[..., KeyedSums],
        n_sums: int,
        label_cols: Sequence[str] = (),
    ) -> KeyedSums:
        """Apply ``agg_fn`` to each batch of points and sum the results by key.

        ``agg_fn`` takes the batch as a matrix, followed by each label column, and returns integer keys with
        ``n_sums`` sums each. The caller must bound the number of keys, as the totals are collected to the driver.
        Batches are pre-aggregated within each partition, so a task emits each key only once.
        """
        sum_cols = [f"sum_{index}" for index in range(n_sums)]
        n_dims = len(self.axes)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = np.empty(0, np.int64)
            totals = np.empty((0, n_sums))
            for matrix in map(_to_matrix, batches):
                batch_keys, batch_sums = agg_fn(
                    matrix[:, :n_dims], *matrix[:, n_dims:].T.astype(int)
                )
                keys, key_idx = np.unique(
                    np.concatenate([keys, batch_keys]), return_inverse=True
                )
                totals = grouped_sums(
                    key_idx, np.concatenate([totals, batch_sums]), len(keys)
                )
            if len(keys):
                yield pa.record_batch(
                    [keys, *np.ascontiguousarray(totals.T)], ["key", *sum_cols]
                )

        schema = ", ".join(["key bigint", *[f"{name} double" for name in sum_cols]])
        partial_sums_df = self.table.select(*self.axes, *label_cols).mapInArrow(
            aggregate_partition, schema
        )
        totals = _to_matrix(
            partial_sums_df.groupBy("key").sum(*sum_cols).toArrow().sort_by("key")
        )
        return totals[:, 0].astype(int), totals[:, 1:]


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance matrix, with one row per point and one column per centre."""
    distances = points @ (-2 * centres.T)
    distances += np.einsum("ij,ij->i", points, points)[:, None]
    distances += np.einsum("ij,ij->i", centres, centres)
    return np.maximum(distances, 0, out=distances)


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, computing distances in chunks to limit memory use."""
    chunks = np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(1) for chunk in chunks]
    )


def grouped_sums(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the column sums of ``values`` for each of ``n_groups`` groups."""
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [np.asarray(column, dtype=float) for column in table.columns]
    )
