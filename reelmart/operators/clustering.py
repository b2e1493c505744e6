"""Deterministic k-means over numeric columns.

Spark's built-in k-means samples its initial centroids per partition, so its result depends on the partitioning.
This implementation starts from the points with the lowest hashes and uses exact sums, so only the data matters.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier
from reelmart.storage.scratch import Scratch

# Fixed-point resolution: values are summed as integer multiples of this, making sums order-independent.
# Features are expected to be scaled to a spread of about 1.
UNIT = 2.0**-20


def with_cluster(
    df: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.002
) -> DataFrame:
    """Add a 1-based ``cluster`` column. No cluster is empty if there are at least ``k`` distinct points.

    Duplicate points are fitted as a single weighted point. Fitting stops when an iteration reduces the sum of squared
    distances by less than the relative ``tolerance``.
    """
    with Scratch(df.sparkSession) as scratch:
        points = scratch.keep(df.groupBy(*features).count(), "points")
        seeds = (
            points.select(*features).orderBy(F.xxhash64(*features), *features).take(k)
        )
        if not seeds:
            return df.withColumn("cluster", F.lit(1))
        centroids, previous_cost = list(map(tuple, seeds)), math.inf
        while True:
            cost, means, outliers = _kmeans_step(points, features, centroids)
            if len(means) == len(seeds) and cost >= previous_cost * (1 - tolerance):
                return df.withColumn(
                    "cluster", _nearest_centroid(features, centroids)["cluster"]
                )
            # Reseed empty clusters with the farthest points of the remaining clusters.
            centroids, previous_cost = means + outliers[: len(seeds) - len(means)], cost


def _nearest_centroid(features: Sequence[str], centroids: list[tuple]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``cluster``."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    diffs = (
        f"{identifier(name)} - centre[{axis}]" for axis, name in enumerate(features)
    )
    struct_sql = f"named_struct('distance', {' + '.join(f'pow({diff}, 2)' for diff in diffs)}, 'cluster', place + 1)"
    return F.expr(
        f"array_min(transform(array({centroids_sql}), (centre, place) -> {struct_sql}))"
    )


def _kmeans_step(
    points: DataFrame, features: Sequence[str], centroids: list[tuple]
) -> tuple[float, list, list]:
    """Return the total cost, the means of the non-empty clusters, and their farthest points by descending distance."""

    def exact_weighted_sum(value: Column) -> Column:
        return (
            F.sum((value * F.col("count") / UNIT).cast("decimal(28)")).cast("double")
            * UNIT
        )

    distance = F.col("nearest.distance")
    by_cluster = points.withColumn(
        "nearest", _nearest_centroid(features, centroids)
    ).groupBy("nearest.cluster")
    stats_df = by_cluster.agg(
        F.sum("count").alias("weight"),
        exact_weighted_sum(distance).alias("cost"),
        F.array(*(exact_weighted_sum(F.col(name)) for name in features)).alias("sums"),
        F.max(F.array(distance, *features)).alias("farthest"),
    )
    stats = sorted(stats_df.collect())
    means = [
        tuple(total / cluster.weight for total in cluster.sums) for cluster in stats
    ]
    outliers = [
        tuple(point)
        for _, *point in sorted((cluster.farthest for cluster in stats), reverse=True)
    ]
    return sum(cluster.cost for cluster in stats), means, outliers
