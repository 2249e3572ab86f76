"""Minimum covariance determinant (MCD) estimation for many cohorts at once, using only DataFrame functions.

The estimate is the mean and covariance of the half of a cohort with the smallest covariance determinant,
so it is robust to arbitrary outliers in the other half. It is computed by concentration steps (Rousseeuw
and Van Driessen, 1999): select the nearest half under the current estimate, then re-estimate. Initialisation
is deterministic (Hubert, Rousseeuw and Verdonck, 2012), and each covariance is regularised by adding the
identity matrix (following Boudt et al., 2020), so that ties and duplicates cannot make it singular.

Each step scans every point, but pre-aggregates moments into narrow distance bins (shells) before the
shuffle. A cohort's points are never sorted or collected, regardless of its size.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log,
    log2,
    median,
    posexplode,
    rint,
    sequence,
    struct,
    transform,
    when,
)

from bindery.operators.joins import lookup_join
from bindery.operators.ranking import first_per_group
from bindery.sources.scratch import Scratch

# An estimate has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.005
_SHELLS_PER_DOUBLING = 32
# Points are rounded to multiples of 1/_GRID so that their sums are exact and independent of row order.
_GRID = 64


def fit(points: DataFrame, dimensions: int, scratch: Scratch) -> DataFrame:
    """Estimate the ``center`` and ``precision`` (row-major inverse covariance) of the ``point`` arrays per ``cohort``.

    Scale the points so that differences below one unit are negligible, since regularisation adds unit variance.
    """
    points = points.withColumn(
        "point", transform("point", lambda value: rint(value * _GRID) / _GRID)
    )
    points = scratch.table(points, "points")
    estimates = scratch.table(_build_initial_estimates(points, dimensions), "estimates")
    while not (unconverged := estimates.filter("moving")).isEmpty():
        updated = _run_concentration_step(
            lookup_join(points, unconverged, "cohort", spread_by="key"), dimensions
        )
        previous = estimates
        estimates = scratch.table(
            estimates.filter("NOT moving").unionByName(updated), "estimates"
        )
        scratch.release(previous)
    best_estimates = first_per_group(
        estimates, ["cohort"], ["log_determinant", "start"]
    )
    return scratch.table(best_estimates.select("cohort", "center", "precision"), "fits")


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``center`` under ``precision``."""
    terms = (
        f"{1 if row == column else 2} * precision[{row * dimensions + column}]"
        f" * (point[{row}] - center[{row}]) * (point[{column}] - center[{column}])"
        for row, column in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_squared_cdf(x: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = degrees_of_freedom / 2, x / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(1000)
    )


def chi_squared_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-squared quantile (inverse CDF) by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if chi_squared_cdf(mid, degrees_of_freedom) < probability
            else (low, mid)
        )
    return high


def _build_initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Build two identity-covariance estimates per cohort, centered on its coordinate-wise median and its mean."""
    coordinates = [col("point")[axis] for axis in range(dimensions)]
    # An exact median buffers every distinct value, so round to integers to keep the cardinality low.
    medians = array([median(rint(coordinate)) for coordinate in coordinates])
    centers = array(medians, array([avg(coordinate) for coordinate in coordinates]))
    identity = [
        float(row == column) for row, column in product(range(dimensions), repeat=2)
    ]
    return (
        points.groupBy("cohort")
        .agg(centers.alias("centers"))
        .select("cohort", posexplode("centers").alias("start", "center"))
        .withColumns(
            {
                "precision": lit(identity),
                "log_determinant": lit(math.inf),
                "moving": lit(True),
            }
        )
    )


def _run_concentration_step(points: DataFrame, dimensions: int) -> DataFrame:
    """Re-estimate from the nearest half of the points. Points in the boundary shell split the remaining weight."""
    axes = range(dimensions)
    pairs = list(combinations_with_replacement(axes, 2))
    moments = {f"m{axis}": f"point[{axis}]" for axis in axes}
    moments |= {
        f"m{row}_{column}": f"point[{row}] * point[{column}]" for row, column in pairs
    }

    shell = floor(
        log2(squared_mahalanobis_distance(dimensions) + 1 / _GRID)
        * _SHELLS_PER_DOUBLING
    ).alias("shell")
    shells = points.groupBy("cohort", "start", shell).agg(
        count("*").alias("size"),
        F.min("log_determinant").alias("before"),
        *(expr(f"sum({term}) AS {name}") for name, term in moments.items()),
    )
    estimate_window = Window.partitionBy("cohort", "start")
    support_size = floor((F.sum("size").over(estimate_window) + dimensions + 1) / 2)
    remaining_support = (
        support_size
        - F.sum("size").over(estimate_window.orderBy("shell"))
        + col("size")
    )
    support_shells = shells.withColumn(
        "weight", least(remaining_support / col("size"), lit(1.0))
    ).filter("weight > 0")
    means = support_shells.groupBy("cohort", "start").agg(
        F.min("before").alias("before"),
        *(
            expr(f"sum(weight * {name}) / sum(weight * size) AS {name}")
            for name in moments
        ),
    )

    # The innermost half of a normal distribution underestimates its covariance by this factor.
    consistency_factor = 0.5 / chi_squared_cdf(
        chi_squared_quantile(0.5, dimensions), dimensions + 2
    )
    covariance_entries = (
        f"{consistency_factor}D * (m{min(row, column)}_{max(row, column)} - m{row} * m{column}) + {int(row == column)}"
        for row, column in product(axes, repeat=2)
    )
    inverted = means.withColumn(
        "inverse",
        _invert_matrix(expr(f"array({', '.join(covariance_entries)})"), dimensions),
    )
    return inverted.select(
        "cohort",
        "start",
        array([f"m{axis}" for axis in axes]).alias("center"),
        col("inverse.matrix").alias("precision"),
        "inverse.log_determinant",
        (col("inverse.log_determinant") < col("before") - TOLERANCE).alias("moving"),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by in-place Gauss-Jordan elimination.

    Returns a struct of the inverse ``matrix`` and the input's ``log_determinant``.
    """

    def eliminate(state: Column, step: Column) -> Column:
        entries = state["matrix"]
        pivot = entries[step * size + step]

        def update_entry(value: Column, index: Column) -> Column:
            row = (index / size).cast("int")
            column = index % size
            pivot_row_value = (
                when(column == step, 1).otherwise(entries[step * size + column]) / pivot
            )
            reduced_value = (
                when(column == step, 0).otherwise(value)
                - entries[row * size + step] * pivot_row_value
            )
            return when(row == step, pivot_row_value).otherwise(reduced_value)

        log_determinant = state["log_determinant"] + log(pivot)
        return struct(
            transform(entries, update_entry).alias("matrix"),
            log_determinant.alias("log_determinant"),
        )

    initial_state = struct(matrix.alias("matrix"), lit(0.0).alias("log_determinant"))
    return aggregate(sequence(lit(0), lit(size - 1)), initial_state, eliminate)
