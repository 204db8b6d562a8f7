"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

MCD fits the subset of a group's points whose covariance has the smallest determinant, which makes
it robust to outliers. The fit starts at the group's median and runs concentration steps (Rousseeuw
and Van Driessen, 1999): select the points nearest to the current estimate, then refit.

Coordinates must be scaled so that a difference of 1 is negligible. Unit variance is added to each
as regularization, which keeps the covariance invertible when most points have identical values.
"""

from collections.abc import Iterator
from itertools import combinations_with_replacement
from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hailfare.operators.joins import broadcast_if_small
from hailfare.storage.scratch import materialize

# Points are aggregated into distance bins (rings), so a step sorts a few hundred bins, not a group.
_RINGS_PER_LOG_UNIT = 64
# Round coordinates to this grid so that their sums are exact regardless of summation order.
_GRID = 64
_MIN_IMPROVEMENT = 0.01
_REWEIGHTED_SHARE = 0.975


def fit_mcd(points: DataFrame, dimensions: int, support: float = 0.75) -> DataFrame:
    """Return each ``group``'s ``size`` and MCD ``estimate``, using all of its vectors ``x``.

    ``support`` is the fraction of points assumed to be inliers. Concentration steps run until no
    group's log determinant improves by more than the tolerance. The standard reweighting step then
    refits the estimate to all points within the chi-square cutoff.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least 0.5 and below 1")
    rounded = _array_expr(
        f"rint(x[{i}] * {_GRID}) / {_GRID}" for i in range(dimensions)
    )
    points = materialize(points.selectExpr("group", f"{rounded} AS x"))

    models = broadcast_if_small(_initial_estimates(points, dimensions))
    while not models.filter("improved").isEmpty():
        models = broadcast_if_small(
            _run_concentration_step(points.join(models, "group"), dimensions, support)
        )

    cutoff = chi_square_quantile(_REWEIGHTED_SHARE, dimensions)
    inliers = points.join(models, "group").filter(
        squared_mahalanobis_distance(dimensions) <= cutoff
    )
    moments = inliers.groupBy("group", "size").agg(*_moment_sums(dimensions))
    return _estimate_from_moments(moments, dimensions, _REWEIGHTED_SHARE).select(
        "group", "size", "estimate"
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of column ``x``, given column ``estimate``."""
    terms = (
        f"{1 + (i != j)} * estimate.precision[{flat_index}]"
        f" * (x[{i}] - estimate.mean[{i}]) * (x[{j}] - estimate.mean[{j}])"
        for flat_index, (i, j) in enumerate(_upper_triangle_indices(dimensions))
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        if _chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 50))
    return sum(
        exp(power * log(value / 2) - value / 2 - lgamma(power + 1)) for power in powers
    )


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    # An exact median stores one count per distinct value; grid rounding keeps cardinality low.
    medians = _array_expr(f"median(x[{i}])" for i in range(dimensions))
    identity = _array_expr(
        f"{int(i == j)}D" for i, j in _upper_triangle_indices(dimensions)
    )
    return points.groupBy("group").agg(
        F.count("*").alias("size"),
        F.expr(f"struct({medians} AS mean, {identity} AS precision)").alias("estimate"),
        F.lit(float("inf")).alias("lowest"),
        F.lit(True).alias("improved"),
    )


def _run_concentration_step(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Refit to the nearest points, giving the last included distance bin a fractional weight."""
    distance_bin = F.floor(
        F.log1p(squared_mahalanobis_distance(dimensions)) * _RINGS_PER_LOG_UNIT
    ).alias("ring")
    bins = points.groupBy("group", "size", "lowest", distance_bin).agg(
        *_moment_sums(dimensions)
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("group").orderBy("ring")
    ) - F.col("n")
    bin_weight = F.least(
        F.lit(1.0), (F.ceil(F.col("size") * support) - preceding_count) / F.col("n")
    )
    nearest_bins = bins.withColumn("part", bin_weight).filter("part > 0")
    moments = nearest_bins.groupBy("group", "size", "lowest").agg(
        *(F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(dimensions))
    )
    return _estimate_from_moments(moments, dimensions, support).selectExpr(
        "group",
        "size",
        "estimate",
        "least(lowest, log_determinant) AS lowest",
        f"log_determinant < lowest - {_MIN_IMPROVEMENT} AS improved",
    )


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Add ``estimate`` and ``log_determinant``, computed from each group's inlier moments."""
    # Trimming a normal sample underestimates its variance; this factor corrects the bias.
    consistency_factor = support / _chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    covariances = (
        f"{consistency_factor}D * (s{i}_{j} / n - s{i} / n * s{j} / n) + {int(i == j)} AS {_cell_name(i, j)}"
        for i, j in _upper_triangle_indices(dimensions)
    )
    matrix = moments.selectExpr("*", "0D AS log_determinant", *covariances)
    # Sweeping every pivot yields the negated inverse; the determinant is the product of the pivots.
    for pivot in range(dimensions):
        sweep_exprs = (
            f"{_sweep_expr(i, j, pivot)} AS {_cell_name(i, j)}"
            for i, j in _upper_triangle_indices(dimensions)
        )
        log_det_expr = (
            f"log_determinant + ln({_cell_name(pivot, pivot)}) AS log_determinant"
        )
        matrix = matrix.selectExpr(*moments.columns, log_det_expr, *sweep_exprs)
    mean = _array_expr(f"s{i} / n" for i in range(dimensions))
    precision = _array_expr(
        f"-{_cell_name(i, j)}" for i, j in _upper_triangle_indices(dimensions)
    )
    return matrix.selectExpr(
        "*", f"struct({mean} AS mean, {precision} AS precision) AS estimate"
    )


def _sweep_expr(i: int, j: int, pivot: int) -> str:
    if i == j == pivot:
        return f"-1 / {_cell_name(pivot, pivot)}"
    if pivot in (i, j):
        return f"{_cell_name(i, j)} / {_cell_name(pivot, pivot)}"
    return f"{_cell_name(i, j)} - {_cell_name(i, pivot)} * {_cell_name(pivot, j)} / {_cell_name(pivot, pivot)}"


def _moment_terms(dimensions: int) -> dict[str, str]:
    first_order = {f"s{i}": f"x[{i}]" for i in range(dimensions)}
    return (
        {"n": "1"}
        | first_order
        | {
            f"s{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in _upper_triangle_indices(dimensions)
        }
    )


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _upper_triangle_indices(dimensions: int) -> Iterator[tuple[int, int]]:
    """Return the upper-triangle indices of a symmetric matrix in storage order."""
    return combinations_with_replacement(range(dimensions), 2)


def _cell_name(i: int, j: int) -> str:
    return f"c{min(i, j)}_{max(i, j)}"


def _array_expr(items: Iterator[str]) -> str:
    return f"array({', '.join(items)})"
