"""Least-squares kernels on sufficient statistics, in plain NumPy.

These run on the driver for a handful of global fits and inside Arrow tasks
for per-group fits, so the module depends on NumPy only and is shipped to
Python workers by value: tasks do not need the package installed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

# Relative residual variance below which a feature counts as a linear
# combination of the features kept before it.
ALIAS_TOLERANCE = 1e-9


def pair_name(i: int, j: int) -> str:
    return f"_xx_{i}_{j}"


# Variance, as a share of the squared mean, that rounding alone can leave in raw sums.
ROUNDING = 1e-12


def without_rounding(mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """The covariance with exact zeros for columns whose variance is only rounding."""
    constant = np.diag(cov) <= ROUNDING * mean**2
    cov = cov.copy()
    cov[constant, :] = cov[:, constant] = 0.0
    return cov


@dataclass
class Moments:
    """Count, means and population covariance of some columns."""

    n: int
    mean: np.ndarray
    cov: np.ndarray

    @classmethod
    def from_sums(cls, n, sums, products) -> "Moments":
        n = int(n or 0)
        k = len(sums)
        if n == 0:
            return cls(0, np.zeros(k), np.zeros((k, k)))
        s = np.array([float(v) for v in sums])
        xx = np.zeros((k, k))
        for (i, j), v in products.items():
            xx[i, j] = xx[j, i] = float(v)
        mean = s / n
        return cls(n, mean, without_rounding(mean, xx / n - np.outer(mean, mean)))

    @classmethod
    def from_row(cls, row, k: int) -> "Moments":
        sums = [row[f"_s_{i}"] for i in range(k)]
        products = {(i, j): row[pair_name(i, j)] for i in range(k) for j in range(i, k)}
        return cls.from_sums(row["_n"], sums, products)

    def raw(self):
        """(n, sums, second moments) so statistics of disjoint sets can be added."""
        return self.n, self.mean * self.n, (self.cov + np.outer(self.mean, self.mean)) * self.n

    @classmethod
    def from_raw(cls, n, s, xx) -> "Moments":
        if n == 0:
            return cls(0, np.zeros(len(s)), np.zeros((len(s), len(s))))
        mean = s / n
        return cls(int(n), mean, without_rounding(mean, xx / n - np.outer(mean, mean)))

    def minus(self, other: "Moments") -> "Moments":
        n1, s1, x1 = self.raw()
        n2, s2, x2 = other.raw()
        return Moments.from_raw(n1 - n2, s1 - s2, x1 - x2)


def independent_columns(m: Moments, names, tolerance: float = ALIAS_TOLERANCE) -> list[str]:
    """Greedy, in order: keep a column unless it is (nearly) a combination of those kept."""
    kept: list[int] = []
    for j in range(len(names)):
        var_j = m.cov[j, j]
        if not np.isfinite(var_j) or var_j <= 0:
            continue
        scale = max(var_j, 1e-300)
        if kept:
            a = m.cov[np.ix_(kept, kept)]
            b = m.cov[kept, j]
            coef, *_ = np.linalg.lstsq(a, b, rcond=None)
            resid = var_j - float(b @ coef)
        else:
            resid = var_j
        if resid > tolerance * scale:
            kept.append(j)
    return [names[i] for i in kept]


@dataclass
class LeastSquares:
    """Minimum-norm least-squares solution from moments of features followed by the label."""

    intercept: float
    coefficients: np.ndarray
    features: list[str] = field(default_factory=list)

    @classmethod
    def solve(cls, m: Moments, features, ridge: float = 0.0) -> "LeastSquares":
        k = len(features)
        cxx = m.cov[:k, :k]
        cxy = m.cov[:k, k]
        # Solved on standardized features and label: the scales of elevation and
        # the cyclical terms differ by orders of magnitude, and a penalty applies
        # to standardized coefficients as in MLlib's normal solver.
        sd = np.sqrt(np.clip(np.diag(cxx), 0, None))
        scale = np.where(sd > 0, sd, 1.0)
        sdy = float(np.sqrt(max(m.cov[k, k], 0.0))) or 1.0
        corr = cxx / np.outer(scale, scale)
        corr_y = cxy / (scale * sdy)
        gamma = np.linalg.pinv(corr + ridge * np.eye(k), rcond=1e-10, hermitian=True) @ corr_y
        beta = np.where(sd > 0, gamma * sdy / scale, 0.0)
        intercept = float(m.mean[k] - beta @ m.mean[:k])
        return cls(intercept, beta, list(features))


def logistic_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """What one Newton step needs from some rows: log-likelihood, gradient and Hessian, in a row.

    ``x`` has a leading column of ones; ``y`` is 0 or 1. Sums of disjoint rows can be added.
    """
    score = x @ beta
    p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
    likelihood = (y * score - np.logaddexp(0, score)).sum()
    hessian = (x * (p * (1 - p))[:, None]).T @ x
    return np.concatenate([[likelihood], x.T @ (y - p), hessian.ravel()])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
