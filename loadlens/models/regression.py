"""Least absolute deviations (LAD) regression, since load forecasts are evaluated on absolute error.

Spark ML supports only squared and Huber loss. Iteratively reweighted least squares (IRLS) needs one aggregation
per iteration and collects only the normal equations, a few dozen sums, to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

# Caps the IRLS weights so that rows with near-zero residuals do not dominate. Assumes normalized labels.
RESIDUAL_FLOOR = 0.005
# L2 regularization that keeps the normal equations solvable with few rows or a constant feature.
RIDGE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per feature column. Null features are treated as zero."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> Column:
        """Return the predicted label as a column expression."""
        return sum(
            (zeroifnull(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_least_absolute(
    df: DataFrame, features: Sequence[str], label: str, passes: int = 4
) -> LinearModel:
    """Regress ``label`` on ``features``, scanning ``df`` once per pass. On empty input the model predicts zero."""
    terms = [lit(1.0), *map(zeroifnull, features), col(label)]
    upper_idx = np.triu_indices(len(terms))
    products = [
        F.sum(col("_weight") * terms[i] * terms[j])
        for i, j in zip(*upper_idx, strict=True)
    ]
    model, weight = LinearModel(0.0, {}), lit(1.0)
    for _ in range(passes):
        sums = df.withColumn("_weight", weight).agg(*products).first()
        if sums[0] is None:
            break
        moments = np.zeros((len(terms), len(terms)))
        moments[upper_idx] = moments.T[upper_idx] = np.array(sums) / sums[0]
        solution = np.linalg.solve(
            moments[:-1, :-1] + RIDGE * np.eye(len(terms) - 1), moments[:-1, -1]
        )
        model = LinearModel(
            float(solution[0]), dict(zip(features, solution[1:].tolist(), strict=True))
        )
        weight = 1 / greatest(F.abs(col(label) - model.predict()), lit(RESIDUAL_FLOOR))
    return model
