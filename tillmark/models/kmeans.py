"""K-means with multiple initialisations, fitted for several values of k at once.

Spark ML's KMeans uses one initialisation per fit, so ten runs for seven values of k would scan the data thousands
of times. Here one pass reduces all rows to a coreset of a few hundred weighted means, used to initialise the runs.
Each subsequent pass over the full data updates the centroids of all runs together, until every run has converged.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillmark.errors import ConvergenceError
from tillmark.models.fitting import SEED
from tillmark.models.points import (
    KeyedSums,
    Points,
    grouped_sums,
    nearest_centres,
    squared_distances,
)

STARTS = 10
SUMMARY_CELLS = 800
# A run has converged when at most this fraction of rows is closer to another cluster's mean.
SETTLED_SHARE = 0.005
MAX_STEPS = 300


@dataclass(frozen=True)
class Clustering:
    """State of a k-means run. Rows are assigned to the nearest of ``centres``; ``means`` are those clusters' means."""

    centres: np.ndarray
    means: np.ndarray
    inertia: float = np.inf
    unsettled_share: float = 1.0


def fit_best_clusterings(
    points: Points, k_values: Iterable[int], n_init: int = STARTS, seed: int = SEED
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering for each k, capping k at the number of distinct points."""
    coreset, weights = _build_coreset(points, seed)
    inits_per_k = [
        [
            _init_centroids(coreset, weights, k, np.random.default_rng([seed, k, n]))
            for n in range(n_init)
        ]
        for k in sorted(
            {min(requested_k, len(coreset)) for requested_k in k_values} - {0}
        )
    ]
    return fit_best_of_starts(
        points,
        [centroids for inits in inits_per_k for centroids in np.unique(inits, axis=0)],
    )


def fit_best_of_starts(
    points: Points, initial_centroids: Iterable[np.ndarray]
) -> dict[int, Clustering]:
    """Run every initialisation to convergence, without pruning poor runs, and return the best for each k."""
    active_runs = [Clustering(centroids, centroids) for centroids in initial_centroids]
    finished_runs = []
    for step in range(MAX_STEPS + 1):
        if not active_runs:
            break
        results = _run_lloyd_step(points, active_runs)
        active_runs = []
        for evaluated, updated in results:
            if updated is None or (
                step > 0 and evaluated.unsettled_share <= SETTLED_SHARE
            ):
                finished_runs.append((step == 0 or updated is None, evaluated))
            else:
                active_runs.append(updated)
    if active_runs:
        raise ConvergenceError(
            f"{len(active_runs)} k-means starts have not settled after {MAX_STEPS} steps"
        )
    # A run that stopped to avoid an empty cluster is used only if no run converged for that k.
    worst_first = sorted(
        finished_runs, key=lambda entry: (entry[0], entry[1].inertia), reverse=True
    )
    return dict(sorted({len(run.means): run for _, run in worst_first}.items()))


def _run_lloyd_step(
    points: Points, runs: list[Clustering]
) -> list[tuple[Clustering, Clustering | None]]:
    """Evaluate all runs in one pass, pairing each with its Lloyd update, or None if that would empty a cluster."""
    centroid_pairs = [(run.centres, run.means) for run in runs]

    def aggregate_batch(batch: np.ndarray) -> KeyedSums:
        sums = _compute_cluster_sums(batch, centroid_pairs)
        return np.arange(len(sums)), sums

    _, sums = points.sum_by_key(aggregate_batch, 3 + len(points.axes))
    results = []
    for run, run_sums in zip(
        runs, np.split(sums, np.cumsum([len(run.means) for run in runs]))
    ):
        sizes, (n_rows, inertia, n_reassigned) = (
            run_sums[:, :1],
            run_sums[:, :3].sum(0).tolist(),
        )
        updated = (
            Clustering(run.means, run_sums[:, 3:] / sizes) if sizes.all() else None
        )
        results.append(
            (
                Clustering(run.centres, run.means, inertia, n_reassigned / n_rows),
                updated,
            )
        )
    return results


def _compute_cluster_sums(
    batch: np.ndarray, centroid_pairs: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the count, inertia, reassignment count and coordinate sums of the rows nearest each mean of each run.

    All runs share one transposed copy of the batch, so each distance matrix takes a single matrix multiplication.
    """
    terms = np.ascontiguousarray(
        np.vstack([np.ones(len(batch)), np.einsum("ij,ij->i", batch, batch), batch.T])
    )
    row_stats = np.vstack([terms[:1], terms])
    row_idx = np.arange(len(batch))
    run_sums = []

    def sq_distances_to(targets: np.ndarray) -> np.ndarray:
        distances = (
            np.column_stack(
                [np.square(targets).sum(1), np.ones(len(targets)), -2 * targets]
            )
            @ terms
        )
        return np.maximum(distances, 0, out=distances)

    for centroids, means in centroid_pairs:
        sq_dists_to_means = sq_distances_to(means)
        assigned = _fast_argmin(sq_distances_to(centroids))
        nearest = _fast_argmin(sq_dists_to_means)
        row_stats[1], row_stats[2] = (
            sq_dists_to_means[assigned, row_idx],
            nearest != assigned,
        )
        run_sums.append(
            (nearest == np.arange(len(means))[:, None]).astype(float) @ row_stats.T
        )
    return np.concatenate(run_sums)


def _fast_argmin(distances: np.ndarray) -> np.ndarray:
    """Compute the equivalent of ``argmin(0)``, which is slow in NumPy over such a short axis."""
    above_min = distances > distances.min(0)
    all_above = above_min[0]
    min_idx = np.zeros(distances.shape[1], np.intp)
    for next_above in above_min[1:]:
        min_idx += all_above
        all_above &= next_above
    return min_idx


def _build_coreset(points: Points, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample landmarks from the distinct points and return the means and sizes of their Voronoi cells."""
    distinct_df = points.table.groupBy(*points.axes).agg(
        F.min(points.key).alias(points.key)
    )
    landmarks = (
        Points(distinct_df, points.key, points.axes)
        .landmarks(lit([0]), SUMMARY_CELLS, seed)
        .get(0)
    )
    if landmarks is None:
        return np.empty((0, len(points.axes))), np.empty(0)

    def aggregate_batch(batch: np.ndarray) -> KeyedSums:
        cell_ids = nearest_centres(batch, landmarks)
        sums = grouped_sums(
            cell_ids, np.column_stack([np.ones(len(batch)), batch]), len(landmarks)
        )
        return np.arange(len(sums)), sums

    _, sums = points.sum_by_key(aggregate_batch, 1 + len(points.axes))
    sums = sums[sums[:, 0] > 0]
    return sums[:, 1:] / sums[:, :1], sums[:, 0]


def _init_centroids(
    coreset: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return sorted initial centroids from greedy k-means++ followed by Lloyd steps on the weighted coreset."""
    chosen = [rng.choice(len(coreset), p=weights / weights.sum())]
    sq_dists = np.square(coreset - coreset[chosen[0]]).sum(1)
    while len(chosen) < k:
        candidates = rng.choice(
            len(coreset),
            size=2 + int(np.log(k)),
            p=weights * sq_dists / (weights @ sq_dists),
        )
        candidate_sq_dists = np.minimum(
            sq_dists, np.square(coreset - coreset[candidates, None]).sum(2)
        )
        best_idx = (candidate_sq_dists @ weights).argmin()
        chosen.append(candidates[best_idx])
        sq_dists = candidate_sq_dists[best_idx]

    last_valid = centroids = coreset[chosen]
    weighted = np.column_stack([weights, coreset * weights[:, None]])
    for _ in range(MAX_STEPS):
        sums = grouped_sums(
            squared_distances(coreset, centroids).argmin(1), weighted, k
        )
        if not sums[:, 0].all():
            break
        last_valid = centroids
        centroids = sums[:, 1:] / sums[:, :1]
        if np.array_equal(last_valid, centroids):
            break
    return last_valid[np.lexsort(last_valid.T)]
