import numpy as np
import pytest

from tillmark.models import kmeans


@pytest.mark.parametrize("rows", [1, 500])
def test_cluster_sums_are_computed_per_run_with_ties_broken_by_lowest_index(rows):
    rng = np.random.default_rng(0)
    batch = rng.integers(-2, 3, (rows, 3)).astype(float)
    runs = [tuple(rng.integers(-2, 3, (2, k, 3)).astype(float)) for k in (1, 2, 8, 5)]
    expected = []
    for centroids, means in runs:
        sums = np.zeros((len(means), 6))
        for point in batch:
            centroid_sq_dists = np.square(point - centroids).sum(1)
            mean_sq_dists = np.square(point - means).sum(1)
            old_cluster = centroid_sq_dists.argmin()
            new_cluster = mean_sq_dists.argmin()
            sums[new_cluster] += [
                1,
                mean_sq_dists[old_cluster],
                new_cluster != old_cluster,
                *point,
            ]
        expected.extend(sums.tolist())
    assert kmeans._compute_cluster_sums(batch, runs).tolist() == expected
