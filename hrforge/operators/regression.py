"""Least squares on grouped rows.

Spark reduces the rows to one cell per combination of the regressors, with its size, mean and spread; these hold
all that the sums of products need, without their loss of digits. The number of cells depends on the values the
regressors take, not on the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Fit:
    """Coefficients with their standard errors and two-sided p-values; NaN where the rows don't determine them."""

    coefficients: np.ndarray
    errors: np.ndarray
    p_values: np.ndarray
    rows: int
    r_squared: float


def _beta_share(x: float, a: float, b: float) -> float:
    """Regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(1 - x, b, a)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    # evaluated from the front as a ratio of two running terms
    upper, lower, value = 1.0, 1 / (1 - (a + b) * x / (a + 1)), 1 / (1 - (a + b) * x / (a + 1))
    for m in range(1, 10_000):
        before = value
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            upper, lower = 1 + step / upper, 1 / (1 + step * lower)
            value *= upper * lower
        if abs(value - before) <= 1e-15 * abs(value):
            break
    return front * value


def t_test(t: float, freedom: int) -> float:
    """Chance of a value at least as far from 0 as ``t`` under Student's distribution."""
    return math.nan if math.isnan(t) else _beta_share(freedom / (freedom + t * t), freedom / 2, 0.5)


def least_squares(regressors: np.ndarray, sizes: np.ndarray, means: np.ndarray, spreads: np.ndarray) -> Fit:
    """Ordinary least squares over all rows of the cells: ``regressors`` has a row for each cell (the intercept
    is a column like any other), ``spreads`` the sums of squares around each cell's mean.

    Regressors may depend on each other. A coefficient that then isn't determined is NaN; the others hold
    whatever base the dependent ones are measured from."""
    rows, terms = int(sizes.sum()), regressors.shape[1]
    unknown = np.full(terms, math.nan)
    if not rows:
        return Fit(unknown, unknown, unknown, 0, math.nan)
    centre = (sizes * means).sum() / rows
    weight = np.sqrt(sizes)
    left, values, right = np.linalg.svd(regressors * weight[:, None], full_matrices=False)
    held = values > values[0] * max(regressors.shape) * np.finfo(float).eps
    left, values, right = left[:, held], values[held], right[held]
    found = right.T @ ((left.T @ (weight * (means - centre))) / values)
    residual = (spreads.sum() + (sizes * (means - centre - regressors @ found) ** 2).sum())
    total = spreads.sum() + (sizes * (means - centre) ** 2).sum()
    determined = (right**2).sum(axis=0) > 1 - 1e-9
    freedom = rows - len(values)
    errors = np.sqrt(((right / values[:, None]) ** 2).sum(axis=0) * residual / freedom) if freedom > 0 else unknown
    with np.errstate(divide="ignore", invalid="ignore"):
        p_values = np.array([t_test(t, freedom) for t in found / errors])
    keep = lambda x: np.where(determined, x, math.nan)
    return Fit(keep(found), keep(errors), keep(p_values), rows, 1 - residual / total if total > 0 else math.nan)
