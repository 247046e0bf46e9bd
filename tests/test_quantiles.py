import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import table
from tillmark.operators.quantiles import Quantiles, column_quantiles, series_quantiles

PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)


def test_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    samples = [
        np.array([1.0, 2, 3, 10]),
        np.array([5.0]),
        np.array([-0.0, 0.0, -5e-324, 5e-324]),
        rng.normal(size=4001),
        1e9 + rng.random(3000) * 1e-4,
        1 + np.arange(1000) * np.finfo(float).eps,
        rng.choice([-1, 1], 2000) * 10 ** rng.uniform(-300, 300, 2000),
        np.concatenate([np.full(2000, 9.99), rng.uniform(9.98, 10, 2002)]),
    ]
    rows = [
        (series_id, value, 1)
        for series_id, sample in enumerate(samples)
        for value in sample
    ]
    actual = series_quantiles(
        table(spark, rows, "series int, value double, weight int"),
        len(samples),
        PROBABILITIES,
    )
    for quantiles, sample in zip(actual, samples, strict=True):
        assert quantiles.count == len(sample)
        assert quantiles.values == pytest.approx(
            np.quantile(sample, PROBABILITIES), rel=4e-16, abs=1e-323
        )


def test_weights_are_treated_as_row_counts(spark):
    rows = [(0, 1.0, 3 * 10**12), (0, 2.0, 1), (0, 7.0, 3 * 10**12)]
    df = table(spark, rows, "series int, value double, weight long")
    assert series_quantiles(df, 1, [0.25, 0.5, 0.75]) == [
        Quantiles(6 * 10**12 + 1, (1.0, 2.0, 7.0))
    ]


def test_ignores_null_and_nan_but_includes_infinity(spark):
    df = table(
        spark,
        [(None, None), (math.nan, None), (1.0, None), (3.0, None), (math.inf, None)],
        "a double, b int",
    )
    assert column_quantiles(df, [col("a"), col("b")], [0.5]) == [
        Quantiles(3, (3.0,)),
        Quantiles(0, (None,)),
    ]
