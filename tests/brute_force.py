"""NumPy reference implementation of churn feature encoding and logistic regression, to validate the Spark versions."""

import numpy as np
import pandas as pd

from tillmark.models.encoding import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def exact_logistic_probabilities(
    train_df: pd.DataFrame, test_df: pd.DataFrame, c: float = 0.01
) -> np.ndarray:
    """Predict probabilities with a class-balanced, L2-regularised model fitted to convergence by Newton's method."""

    def build_design_matrix(df):
        numeric_cols = list(NUMERIC_FEATURES)
        scaled = (df[numeric_cols] - train_df[numeric_cols].mean()) / train_df[
            numeric_cols
        ].std(ddof=0).replace(0, 1)
        one_hot = [
            df[name].map(repr) == category
            for name in CATEGORICAL_FEATURES
            for category in train_df[name].map(repr).unique()
        ]
        return np.column_stack([np.ones(len(df)), scaled, *one_hot]).astype(float)

    x = build_design_matrix(train_df)
    y = train_df.future_churn.to_numpy()
    weights = c * len(y) / (2 * np.bincount(y)[y])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    coefficients = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ coefficients))
        gradient = x.T @ (weights * (p - y)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (x.T * weights * p * (1 - p)) @ x + penalty, gradient
        )
    return 1 / (1 + np.exp(-build_design_matrix(test_df) @ coefficients))
