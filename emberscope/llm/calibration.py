"""Platt scaling: a logistic curve that turns a model's score into a probability."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, greatest, least, lit

_MAX_ABS_SCORE = 50.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters. The defaults map every score to a probability of 0.5."""

    slope: float = 0.0
    intercept: float = 0.0

    def probability(self, score: Column) -> Column:
        """Return the probability of a positive label given ``score``."""
        return 1 / (1 + exp(-self.slope * score - self.intercept))


def fit_calibration(holdout: DataFrame) -> Calibration:
    """Fit Platt scaling on held-out rows with a ``score`` and a boolean ``label``.

    Spark aggregates the rows into a histogram of at most 10,001 bins. Returns the default
    calibration if either class is missing.
    """
    clipped = greatest(least("score", lit(_MAX_ABS_SCORE)), lit(-_MAX_ABS_SCORE))
    bins = holdout.groupBy(F.round(clipped, 2)).agg(
        count_if("label"), count_if(~col("label"))
    )
    scores, positives, negatives = (
        np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    )
    if not positives.any() or not negatives.any():
        return Calibration()
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    counts = positives + negatives
    design = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - counts * probs))
    return Calibration(*coefficients.tolist())
