"""Principal component analysis (PCA) for visualising points in two dimensions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from tillmark.models.points import Points

COMPONENTS = 2


@dataclass(frozen=True)
class PcaProjection:
    """Unit principal components and their explained variance ratios, largest first. All zero for constant data."""

    directions: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, points: Points, n_components: int = COMPONENTS) -> PcaProjection:
        """Fit from the covariance matrix, computed in one aggregation whose size depends only on the dimensionality."""
        axes = points.axes
        tril_idx = np.tril_indices(len(axes))
        covariance_exprs = [
            f"coalesce(avg({axes[i]} * {axes[j]}), 0)" for i, j in zip(*tril_idx)
        ]
        covariance = np.zeros((len(axes), len(axes)))
        covariance[tril_idx] = list(points.table.selectExpr(*covariance_exprs).first())
        if np.isclose(covariance.trace(), 0):
            return cls(np.zeros((n_components, len(axes))), np.zeros(n_components))
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        components = np.array(
            [_normalise_sign(vector) for vector in eigenvectors.T[::-1][:n_components]]
        )
        return cls(
            components, eigenvalues[::-1][:n_components].clip(min=0) / eigenvalues.sum()
        )

    def coordinates(self, points: Points) -> list[Column]:
        return [
            points.dot(component).alias(f"pc{n}")
            for n, component in enumerate(self.directions, 1)
        ]


def _normalise_sign(component: np.ndarray) -> np.ndarray:
    """Orient a component so its largest-magnitude entry is positive, using the first entry on ties."""
    magnitudes = np.abs(component)
    return component * np.sign(
        component[np.isclose(magnitudes, magnitudes.max(), rtol=0, atol=1e-10).argmax()]
    )
