import tracemalloc

import numpy as np

from tillmark.models import silhouette


def test_gamma_mean_sqrt_matches_formula_without_allocating_a_copy():
    mean, variance = np.random.default_rng(0).random((2, 500, 100))
    variance[0] = 0
    relative_variance = variance / mean**2
    expected = (
        np.sqrt(mean) * (1 + relative_variance / 2 + relative_variance**2 / 8) ** -0.25
    )
    tracemalloc.start()
    try:
        actual = silhouette._gamma_mean_sqrt(mean, variance)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < mean.nbytes
    assert np.allclose(actual, expected, rtol=1e-12, atol=0)
