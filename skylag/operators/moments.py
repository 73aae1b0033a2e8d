"""Least squares from sums of products, gathered in one pass and solved for any grouping.

Ordinary least squares and its errors need only the sums of products of the
features and labels.  One aggregation gathers them per group; the groups can then be
added up in any way (all carriers, all months before a date) and solved for any
choice of features, without reading the rows again.  The groups must be few (carriers,
months, parts of a split), because their sums are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smallest eigenvalue of the features' correlations below which no unique fit exists.
_SINGULAR = 1e-12


@dataclass(frozen=True)
class Moments:
    """Sums of products of 1 and the columns ``names`` over some rows."""

    names: tuple[str, ...]
    products: np.ndarray

    @property
    def rows(self) -> int:
        """The number of rows behind the sums."""
        return int(self.products[0, 0])

    def with_constant(self, name: str, value: float) -> Moments:
        """The same rows with one more column that holds ``value`` everywhere."""
        row = np.append(self.products[0] * value, self.products[0, 0] * value**2)
        products = np.vstack([np.column_stack([self.products, row[:-1]]), row])
        return Moments((*self.names, name), products)

    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """The means of the columns and their covariances."""
        n = self.products[0, 0]
        mean = self.products[0, 1:] / n
        return mean, self.products[1:, 1:] / n - np.outer(mean, mean)


def add_up(moments: Iterable[Moments]) -> Moments | None:
    """The sums over the rows of all ``moments`` together; None for none."""
    moments = list(moments)
    return Moments(moments[0].names, sum(m.products for m in moments)) if moments else None


def gather_moments(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> dict[tuple, Moments]:
    """The moments of ``columns`` in every group of ``rows`` with equal values of ``by``."""
    values = [F.lit(1.0), *(F.col(c).cast("double") for c in columns)]
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    sums = rows.groupBy(*by).agg(*(F.sum(values[i] * values[j]).alias(f"p_{i}_{j}") for i, j in pairs))
    found = {}
    for row in sums.collect():
        products = np.zeros((len(values), len(values)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row[f"p_{i}_{j}"]
        found[tuple(row[c] for c in by)] = Moments(tuple(columns), products)
    return found


def carrier_order(counts: dict[str, int]) -> dict[str, float]:
    """The carrier index: most frequent carrier 0, ties by code."""
    return {c: float(i) for i, c in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))}


def fit(train: Moments | None, features: Sequence[str], label: str) -> np.ndarray | None:
    """Intercept and coefficients of the least-squares fit; None where there is no unique one."""
    if train is None or train.rows <= len(features):
        return None
    mean, cov = train.centred()
    x, y = [train.names.index(f) for f in features], train.names.index(label)
    scale = np.sqrt(np.maximum(cov[x, x], 0))
    # Rounding leaves a constant column a spread of about 1e-8 of its mean.
    if (scale <= 1e-7 * np.abs(mean[x])).any() or not scale.all():
        return None
    correlation = cov[np.ix_(x, x)] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULAR:
        return None
    beta = np.linalg.solve(correlation, cov[x, y] / scale) / scale
    return np.append(mean[y] - beta @ mean[x], beta)


def rmse(test: Moments | None, coefficients: np.ndarray | None, features: Sequence[str], label: str) -> float | None:
    """Root mean squared error of a fit on the rows behind ``test``; None without rows or fit."""
    if test is None or coefficients is None or not test.rows:
        return None
    mean, cov = test.centred()
    residual = np.zeros(len(test.names))
    residual[[test.names.index(f) for f in features]] = -coefficients[1:]
    residual[test.names.index(label)] += 1
    bias = residual @ mean - coefficients[0]
    return float(np.sqrt(max(residual @ cov @ residual, 0.0) + bias**2))
