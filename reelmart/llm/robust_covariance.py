"""Minimum covariance determinant (MCD) estimation for many populations at once, using only SQL expressions.

The estimate is the mean and covariance of the half of a population with the smallest covariance determinant. It is
found by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initial estimates, then
reweighted. A variance floor on the diagonal keeps the matrix invertible when most points have the same value in a
coordinate (Boudt et al., 2020).

Each step is one aggregation. Points are bucketed into narrow distance bins (shells) around their population's current
centre. The nearest bins form the next half-sample, with the last one weighted fractionally. This avoids sorting or
collecting any population, and neither points nor estimates leave the cluster.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import Scratch, materialize

SHELLS_PER_LOG_UNIT = 32
REWEIGHTING_LEVEL = 0.975
POPULATIONS_PER_TASK = 2_000


@cache
def chi_square_share(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, degrees / 2
    return sum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(500)
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Return the squared Mahalanobis distance that encloses the given ``probability`` mass of a normal distribution."""
    low, high = 0.0, 400.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_share(middle, degrees) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Compute the squared Mahalanobis distance of each row's ``point`` from its ``centre``, using ``precision``."""
    deltas = [f"(point[{i}] - centre[{i}])" for i in range(dimensions)]
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * {deltas[i]} * {deltas[j]}"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def robust_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    min_points: int,
    tolerance: float = 0.01,
    max_steps: int = 30,
) -> DataFrame:
    """Estimate the ``centre`` and row-major ``precision`` matrix of each ``population`` with at least ``min_points``.

    ``point`` is an array with one coordinate per entry in ``std_floors``, the minimum standard deviations. Coordinates
    should be quantized to a grid to bound the memory needed for exact quartiles. Iteration stops once no
    log-determinant decreases by at least ``tolerance``.
    """
    dimensions = len(std_floors)
    with Scratch(points.sparkSession) as scratch:
        points = scratch.keep(points.select("population", "point"), "points")
        initial = scratch.keep(
            _initial_estimates(points, std_floors).filter(F.col("size") >= min_points),
            "starts",
        )
        num_partitions = initial.count() // POPULATIONS_PER_TASK + 1

        def compute_distances(estimates: DataFrame) -> DataFrame:
            joined = lookup(
                points,
                estimates,
                "population",
                "inner",
                spread_by="point",
                origin=points,
            )
            return joined.withColumn("distance", squared_distance(dimensions))

        estimates = scratch.keep(initial.coalesce(num_partitions), "estimates")
        for _ in range(max_steps):
            estimates = scratch.keep(
                _concentration_step(compute_distances(estimates), std_floors).coalesce(
                    num_partitions
                ),
                "estimates",
            )
            if estimates.filter(
                F.col("previous") - F.col("log_determinant") >= tolerance
            ).isEmpty():
                break

        rank = F.row_number().over(
            Window.partitionBy("population").orderBy("log_determinant", "start")
        )
        best = estimates.withColumn("place", rank).filter("place = 1")
        inliers = compute_distances(best).filter(
            F.col("distance") <= chi_square_quantile(REWEIGHTING_LEVEL, dimensions)
        )
        sums = inliers.groupBy("population").agg(*_moment_sums(dimensions))
        final = _estimate_from_moments(sums, std_floors, REWEIGHTING_LEVEL).select(
            "population", "centre", "precision"
        )
        return materialize(final.coalesce(num_partitions), "estimates")


def _moment_terms(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum over points for the mean and covariance, keyed by column name."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    first_moments = {f"sum_{i}": f"point[{i}]" for i in range(dimensions)}
    return (
        {"points": "1D"}
        | first_moments
        | {f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs}
    )


def _moment_sums(dimensions: int) -> list[Column]:
    return [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(dimensions).items()
    ]


def _initial_estimates(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Build two initial estimates at the coordinate-wise median: one scaled by the IQR, one by ``std_floors`` alone."""
    axes = range(len(std_floors))
    quartiles = points.groupBy("population").agg(
        F.count("*").alias("size"),
        *(
            F.expr(f"percentile(point[{i}], array(0.25, 0.5, 0.75)) AS q{i}")
            for i in axes
        ),
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    diagonal = [
        f"1 / (start * pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {std_floors[i] ** 2}D)"
        for i in axes
    ]
    return quartiles.withColumn("start", F.explode(F.lit([0, 1]))).selectExpr(
        "population",
        "start",
        "size",
        f"array({', '.join(f'q{i}[1]' for i in axes)}) AS centre",
        f"array({', '.join(diagonal[i] if i == j else '0D' for i in axes for j in axes)}) AS precision",
        "double('inf') AS log_determinant",
        "double('inf') AS previous",
    )


def _concentration_step(distances: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Re-estimate from the nearest half of each population; ``previous`` holds the lowest earlier log-determinant."""
    dimensions = len(std_floors)
    group_keys = ["population", "start", "size", "previous"]
    distance_bin = F.floor(F.log1p(F.abs("distance")) * SHELLS_PER_LOG_UNIT).alias(
        "shell"
    )
    distances = distances.withColumn("previous", F.least("previous", "log_determinant"))
    bins = distances.groupBy(*group_keys, distance_bin).agg(*_moment_sums(dimensions))
    preceding_count = F.sum("points").over(
        Window.partitionBy(*group_keys).orderBy("shell")
    ) - F.col("points")
    support_size = F.floor((F.col("size") + dimensions + 1) / 2)
    support = bins.withColumn(
        "part", F.least((support_size - preceding_count) / F.col("points"), F.lit(1.0))
    ).filter("part > 0")
    sums = support.groupBy(*group_keys).agg(
        *(F.expr(f"sum(part * {name}) AS {name}") for name in _moment_terms(dimensions))
    )
    return _estimate_from_moments(sums, std_floors, 0.5).select(
        *group_keys, "centre", "precision", "log_determinant"
    )


def _estimate_from_moments(
    sums: DataFrame, std_floors: Sequence[float], support_fraction: float
) -> DataFrame:
    """Compute centre, precision and log-determinant from sums over the central ``support_fraction`` of a population."""
    size = len(std_floors)
    # Trimming shrinks a normal population's covariance by a known factor, so apply a consistency correction.
    correction = support_fraction / chi_square_share(
        chi_square_quantile(support_fraction, size), size + 2
    )
    covariance = (
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / points) / points"
        + (f" + {std_floors[i] ** 2}D" if i == j else "")
        for i in range(size)
        for j in range(size)
    )
    # Applying the sweep operator to every pivot of a symmetric matrix yields its negated inverse.
    # The product of the pivots is its determinant.
    pivot = f"state.cells[k * {size + 1}]"
    row = f"int(cell div {size})"
    column = f"cell % {size}"
    sweep_sql = f"""aggregate(
        sequence(0, {size - 1}),
        named_struct('cells', array({", ".join(covariance)}), 'log_determinant', 0D),
        (state, k) -> named_struct(
            'cells', transform(state.cells, (value, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / value
                WHEN {row} = k OR {column} = k THEN value / {pivot}
                ELSE value - state.cells[{row} * {size} + k] * state.cells[k * {size} + {column}] / {pivot} END),
            'log_determinant', state.log_determinant + ln({pivot})))"""
    return sums.withColumn("swept", F.expr(sweep_sql)).selectExpr(
        "*",
        f"array({', '.join(f'sum_{i} / points' for i in range(size))}) AS centre",
        "transform(swept.cells, value -> -value) AS precision",
        "swept.log_determinant",
    )
