"""Z-score standardisation that can be fitted on one DataFrame and applied to others."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from tillmark.sources.schemas import DOUBLE, STRING, columns

SCHEMA = columns(
    features=ArrayType(STRING), means=ArrayType(DOUBLE), deviations=ArrayType(DOUBLE)
)


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises features by mean and population standard deviation. Constant features use a scale of 1."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        stat_exprs = [
            f"array(avg({f}), stddev_pop({f}), min({f}), max({f}))" for f in features
        ]
        means, stddevs = [], []
        for mean, stddev, min_value, max_value in df.selectExpr(*stat_exprs).first():
            # Compare with a tolerance: equal sums can differ by floating-point error, which scaling would amplify.
            has_variance = mean is not None and not math.isclose(
                min_value, max_value, rel_tol=1e-12
            )
            means.append(mean if has_variance else min_value or 0.0)
            stddevs.append(stddev if has_variance else 1.0)
        return cls(list(features), means, stddevs)

    @property
    def names(self) -> list[str]:
        return [f"z_{feature}" for feature in self.features]

    def columns(self) -> list[Column]:
        """Return the scaled feature columns, aliased to ``names``."""
        return [
            ((col(feature) - mean) / stddev).alias(name)
            for feature, mean, stddev, name in zip(
                self.features, self.means, self.deviations, self.names
            )
        ]

    def unscale(self, vector: Sequence[float]) -> list[float]:
        return [
            z * stddev + mean
            for z, mean, stddev in zip(vector, self.means, self.deviations)
        ]
