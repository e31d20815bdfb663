"""Single-pass means and covariances, and SQL helpers for the linear models fitted from them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame


class Moments(NamedTuple):
    """The row count, mean vector and population covariance matrix of a set of columns."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute moments of non-null double columns. Empty input gives zero mean and covariance."""
    upper = np.triu_indices(len(columns))
    mean_sql = ", ".join(f"coalesce(avg({column}), 0)" for column in columns)
    cov_sql = ", ".join(
        f"coalesce(covar_pop({columns[i]}, {columns[j]}), 0)" for i, j in zip(*upper)
    )
    stats = df.selectExpr("count(*)", f"array({mean_sql})", f"array({cov_sql})")
    count, mean, upper_values = stats.first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper] = covariance.T[upper] = upper_values
    return Moments(count, np.array(mean), covariance)


def double(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def centred_dot_sql(
    columns: Sequence[str], centre: np.ndarray, weights: np.ndarray
) -> str:
    """Build SQL for the dot product of ``columns - centre`` and ``weights``."""
    terms = zip(columns, centre, weights)
    return " + ".join(
        f"({name} - {double(coord)}) * {double(weight)}"
        for name, coord, weight in terms
    )
