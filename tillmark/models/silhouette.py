"""Approximate Euclidean silhouette scores for all rows in linear time.

The exact silhouette requires all pairwise distances, and Spark ML's optimisation applies only to squared
distances. Here each group is split into cells: thin concentric shells around a few landmarks. A cell's moments
give the exact mean and variance of a row's squared distances to its members, from which the mean distance is
closely approximated. Every row is scored and every row counts as a neighbour. A group with no more rows than
landmarks has one row per cell, so its distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, isnan, lit, when

from tillmark.models.fitting import SEED
from tillmark.models.points import KeyedSums, Points, grouped_sums, squared_distances
from tillmark.sources.scratch import materialize

LANDMARKS_PER_GROUP = 16
# Shells per landmark. The radius doubles with each shell, and the middle shell has radius 1.
SHELLS = 32
_CELLS_PER_GROUP = LANDMARKS_PER_GROUP * SHELLS
_ROWS_PER_CHUNK = 512
# Mean distances below this tolerance are treated as floating-point error.
_APART = 1e-5
# Number of groups whose cell statistics are collected to the driver at once (at most 30 MB).
GROUPS_PER_BLOCK = 128


@dataclass(frozen=True)
class GroupSilhouettes:
    """The size and mean silhouette score of each group in one labelling."""

    sizes: np.ndarray
    means: np.ndarray

    @property
    def overall(self) -> float:
        return float(np.average(self.means, weights=self.sizes))


def silhouettes(
    points: Points, labellings: Mapping[str, int], seed: int = SEED
) -> dict[str, GroupSilhouettes]:
    """Compute silhouette scores for several labellings in three shared passes over the data.

    ``labellings`` maps each column of contiguous, zero-based group IDs to its number of groups (at least two).
    """
    if not labellings:
        return {}
    labels = list(labellings)
    ends = np.cumsum(list(labellings.values())).tolist()
    group_ranges = [range(start, end) for start, end in zip([0, *ends], ends)]
    memberships = array(
        *[col(label) + groups.start for label, groups in zip(labels, group_ranges)]
    )
    stats = _compute_cell_stats(
        points,
        labels,
        group_ranges,
        points.landmarks(memberships, LANDMARKS_PER_GROUP, seed),
    )

    def aggregate_batch(batch: np.ndarray, *label_arrays: np.ndarray) -> KeyedSums:
        sums = np.zeros((ends[-1], 2))
        for row_slice in _chunk_slices(len(batch)):
            chunk = batch[row_slice]
            products = _pair_products(_append_ones_column(chunk))
            for group_ids, groups in zip(label_arrays, group_ranges):
                scores = _silhouette_scores(
                    chunk,
                    products,
                    group_ids[row_slice],
                    [stats[group] for group in groups],
                )
                sums[groups] += grouped_sums(
                    group_ids[row_slice],
                    _append_ones_column(scores[:, None]),
                    len(groups),
                )
        return np.arange(len(sums)), sums

    totals, sizes = points.sum_by_key(aggregate_batch, 2, labels)[1].T
    return {
        label: GroupSilhouettes(
            sizes[groups].astype(int), totals[groups] / sizes[groups]
        )
        for label, groups in zip(labels, group_ranges)
    }


def blockwise_silhouettes(
    points: Points, label: str, count: int, seed: int = SEED
) -> GroupSilhouettes:
    """Score one labelling with any number of groups, updating each row's distances one block of groups at a time."""
    df = points.table.select(
        *points.axes, label, lit(np.nan).alias("within"), lit(np.inf).alias("between")
    )
    for offset in range(0, count, GROUPS_PER_BLOCK):
        groups = range(min(GROUPS_PER_BLOCK, count - offset))
        reindexed_df = points.table.withColumn(label, col(label) - offset)
        block = replace(
            points, table=reindexed_df.filter(col(label).between(0, groups[-1]))
        )
        landmarks = block.landmarks(array(label), LANDMARKS_PER_GROUP, seed)
        stats = _compute_cell_stats(block, [label], [groups], landmarks)
        df = materialize(
            _update_block_distances(
                df, points.axes, label, offset, [stats[group] for group in groups]
            )
        )
    denom = greatest("within", "between")
    score = when(
        ~isnan("within") & (denom > _APART), (col("between") - col("within")) / denom
    ).otherwise(0.0)
    _, sizes, means = zip(
        *sorted(df.groupBy(label).agg(F.count("*"), avg(score)).collect())
    )
    return GroupSilhouettes(np.array(sizes), np.array(means))


def _update_block_distances(
    df: DataFrame, axes: Sequence[str], label: str, offset: int, stats: list[_CellStats]
) -> DataFrame:
    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in _chunk_slices(len(batch))
        ):
            chunk = np.column_stack([sub_batch[axis] for axis in axes])
            group_ids = sub_batch[label].to_numpy() - offset
            within, between = _mean_distances(
                chunk, _pair_products(_append_ones_column(chunk)), group_ids, stats
            )
            updated = [
                np.fmin(within, sub_batch["within"]),
                np.minimum(between, sub_batch["between"]),
            ]
            yield pa.record_batch(
                [*sub_batch.columns[:-2], *updated], sub_batch.schema.names
            )

    return df.mapInArrow(update_partition, df.schema)


@dataclass(frozen=True)
class _CellStats:
    """Summary statistics for the non-empty cells of one group.

    For a member y of a cell with landmark l, ``|x - y|^2 = |x - l|^2 + (x, 1) . w``, where w depends only on y.
    Each cell stores the mean of that sum as coefficients of (x, 1, |x|^2), and the covariance of w as coefficients
    of the pairwise products of (x, 1).
    """

    landmarks: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(
        cls, landmarks: np.ndarray, cell_ids: np.ndarray, moments: np.ndarray
    ) -> _CellStats:
        """Build the statistics from ``moments``, each cell's summed pairwise products of (w, 1)."""
        n_terms = landmarks.shape[1] + 1
        left, right = np.triu_indices(n_terms + 1)
        averages = moments / moments[:, -1:]
        is_quadratic = right < n_terms
        means = averages[:, ~is_quadratic][:, :n_terms]
        covariances = (averages[:, is_quadratic] - _pair_products(means)) * np.where(
            left == right, 1, 2
        )[is_quadratic]
        cell_landmarks = landmarks[cell_ids // SHELLS]
        landmark_coeffs = np.column_stack(
            [-2 * cell_landmarks, np.square(cell_landmarks).sum(1)]
        )
        return cls(
            landmarks,
            cell_ids,
            moments[:, -1],
            _append_ones_column(means + landmark_coeffs),
            covariances,
        )

    def summed_distances(
        self, terms: np.ndarray, products: np.ndarray, is_member: np.ndarray
    ) -> np.ndarray:
        """Estimate the sum of distances from each row, given as (x, 1, |x|^2), to the members of the group."""
        chunk = terms[:, :-2]
        mean = terms @ self.means.T
        variance = products @ self.covariances.T

        # Exclude each member's zero self-distance from the moments of its own cell.
        row_idx = np.flatnonzero(is_member)
        cell_idx = np.searchsorted(
            self.numbers[:-1], _locate(chunk[row_idx], self.landmarks)[0]
        )
        neighbour_fraction = 1 - 1 / self.sizes[cell_idx]
        correction = 1 / np.maximum(neighbour_fraction, 0.5)
        adjusted_mean = mean[row_idx, cell_idx] * correction
        adjusted_variance = (
            variance[row_idx, cell_idx] + mean[row_idx, cell_idx] ** 2
        ) * correction - adjusted_mean**2
        distances = _gamma_mean_sqrt(mean, variance)
        distances[row_idx, cell_idx] = (
            _gamma_mean_sqrt(adjusted_mean, adjusted_variance) * neighbour_fraction
        )
        return distances @ self.sizes


def _compute_cell_stats(
    points: Points,
    labels: list[str],
    group_ranges: list[range],
    landmarks: dict[int, np.ndarray],
) -> dict[int, _CellStats]:
    def aggregate_batch(batch: np.ndarray, *label_arrays: np.ndarray) -> KeyedSums:
        keys, sums = [], []
        for group_ids, groups in zip(label_arrays, group_ranges):
            for group_id in np.unique(group_ids):
                cell_ids, terms = _locate(
                    batch[group_ids == group_id], landmarks[groups[group_id]]
                )
                unique_cells, cell_idx = np.unique(cell_ids, return_inverse=True)
                keys.append(groups[group_id] * _CELLS_PER_GROUP + unique_cells)
                sums.append(
                    grouped_sums(
                        cell_idx,
                        _pair_products(_append_ones_column(terms)),
                        len(unique_cells),
                    )
                )
        return np.concatenate(keys), np.concatenate(sums)

    n_terms = len(points.axes) + 2
    keys, moments = points.sum_by_key(
        aggregate_batch, n_terms * (n_terms + 1) // 2, labels
    )
    cell_groups, cell_ids = np.divmod(keys, _CELLS_PER_GROUP)
    return {
        group: _CellStats.from_moments(
            group_landmarks,
            cell_ids[cell_groups == group],
            moments[cell_groups == group],
        )
        for group, group_landmarks in landmarks.items()
    }


def _locate(
    members: np.ndarray, landmarks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each member's cell ID and its vector w, as defined in ``_CellStats``."""
    nearest = squared_distances(members, landmarks).argmin(1)
    centres = landmarks[nearest]
    offsets = members - centres
    radius = np.maximum(np.linalg.norm(offsets, axis=1), np.finfo(float).tiny)
    shell = np.clip(np.frexp(radius)[1] + SHELLS // 2, 0, SHELLS - 1)
    return nearest * SHELLS + shell, np.column_stack(
        [-2 * offsets, (offsets * (members + centres)).sum(1)]
    )


def _silhouette_scores(
    chunk: np.ndarray,
    products: np.ndarray,
    group_ids: np.ndarray,
    stats: list[_CellStats],
) -> np.ndarray:
    """Return the silhouette score of each row, or 0 for a row in a singleton group."""
    within, between = _mean_distances(chunk, products, group_ids, stats)
    denom = np.maximum(within, between)
    return np.divide(
        between - within, denom, out=np.zeros(len(chunk)), where=denom > _APART
    )


def _mean_distances(
    chunk: np.ndarray,
    products: np.ndarray,
    group_ids: np.ndarray,
    stats: list[_CellStats],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean distance to the other rows in its group (NaN if none) and to the nearest other group."""
    is_member = group_ids[:, None] == np.arange(len(stats))
    terms = np.column_stack([_append_ones_column(chunk), np.square(chunk).sum(1)])
    distance_sums = [
        group.summed_distances(terms, products, mask)
        for group, mask in zip(stats, is_member.T)
    ]
    n_neighbours = np.array([group.sizes.sum() for group in stats]) - is_member
    mean = np.column_stack(distance_sums) / np.where(
        n_neighbours > 0, n_neighbours, np.nan
    )
    return np.fmin.reduce(np.where(is_member, mean, np.nan), axis=1), np.where(
        is_member, np.inf, mean
    ).min(1)


def _gamma_mean_sqrt(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Approximate E[sqrt(X)] for a gamma-distributed X with the given moments. Exact when the variance is zero.

    Both arguments are overwritten in place, since allocating new arrays would cost more than the arithmetic.
    """
    mean = np.maximum(mean, 1e-30, out=mean)
    dispersion = np.maximum(variance, 0, out=variance)
    dispersion /= mean
    dispersion /= mean
    # With s = variance / mean^2, evaluate 1 + s / 2 + s^2 / 8 as (s + 2)^2 / 8 + 1 / 2.
    dispersion += 2
    dispersion *= dispersion
    dispersion *= 0.125
    dispersion += 0.5
    mean /= np.sqrt(dispersion, out=dispersion)
    return np.sqrt(mean, out=mean)


def _append_ones_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])


def _pair_products(matrix: np.ndarray) -> np.ndarray:
    """Return the element-wise product of every pair of columns (i, j) with i <= j."""
    left, right = np.triu_indices(matrix.shape[1])
    return matrix[:, left] * matrix[:, right]


def _chunk_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _ROWS_PER_CHUNK)
        for start in range(0, n_rows, _ROWS_PER_CHUNK)
    )
