"""Exact model fitting from sufficient statistics.

Spark computes the statistics in a single pass, and their size depends only on the model. The
resulting equations are then solved on the driver with NumPy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hailfare.errors import ConvergenceError
from hailfare.functions.clock import hour_of_week

HOURS_PER_WEEK = 7 * 24

_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearFit:
    """Fitted coefficients by term (``intercept`` first) and the training row count."""

    coefficients: dict[str, float]
    rows: int


def least_squares(
    rows: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearFit:
    """Fit ordinary least squares. With constant or collinear features, return one optimal fit."""
    columns = [*feature_cols, label_col]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    count, means, covariances = rows.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in columns)),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)),
    ).first()
    if not count:
        return LinearFit({}, 0)

    cov_matrix = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(pairs, covariances, strict=True):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    stddev = np.sqrt(cov_matrix.diagonal()[:-1])
    stddev[stddev == 0] = 1
    corr_matrix = cov_matrix[:-1, :-1] / np.outer(stddev, stddev)
    slopes = (
        np.linalg.lstsq(corr_matrix, cov_matrix[:-1, -1] / stddev, rcond=1e-12)[0]
        / stddev
    )
    intercept = means[-1] - slopes @ means[:-1]
    terms = zip(["intercept", *feature_cols], [intercept, *slopes], strict=True)
    return LinearFit({term: float(value) for term, value in terms}, count)


@dataclass(frozen=True)
class DemandFit:
    """Fitted demand model: expected hourly trips = hour-of-week rate * weather factor."""

    rates: list[float]
    factors: dict[str, float]
    hours: dict[str, int]
    trips: dict[str, int]


def fit_poisson_demand(hours: DataFrame) -> DemandFit:
    """Fit a Poisson model to rows of ``hour_start``, ``weather_class`` and ``trip_count``.

    The maximum-likelihood estimate depends only on the totals per hour of week and weather class,
    a table of 168 rows and a few columns. It is computed by iterative proportional fitting.
    """
    grouped = hours.groupBy(hour_of_week("hour_start"), "weather_class")
    cells = grouped.agg(F.count("*"), F.sum("trip_count")).collect()
    classes = sorted({name for _, name, _, _ in cells})
    exposure, observed = np.zeros((2, HOURS_PER_WEEK, len(classes)), dtype=np.int64)
    for hour_index, name, hour_count, trip_count in cells:
        exposure[hour_index, classes.index(name)] = hour_count
        observed[hour_index, classes.index(name)] = trip_count

    factors = np.ones(len(classes))
    for _ in range(_MAX_SWEEPS):
        rates = _safe_divide(observed.sum(axis=1), exposure @ factors)
        prev_factors = factors
        factors = _safe_divide(observed.sum(axis=0), rates @ exposure)
        if np.allclose(prev_factors, factors, rtol=1e-14, atol=0):
            break
    else:
        raise ConvergenceError(
            f"The demand model has not settled after {_MAX_SWEEPS} sweeps"
        )

    def key_by_class(values: np.ndarray) -> dict:
        return dict(zip(classes, values.tolist(), strict=True))

    return DemandFit(
        rates=rates.tolist(),
        factors=key_by_class(factors),
        hours=key_by_class(exposure.sum(axis=0)),
        trips=key_by_class(observed.sum(axis=0)),
    )


def _safe_divide(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.divide(
        observed, expected, out=np.zeros(len(observed)), where=expected > 0
    )
