"""Sketch-based approximations for reports whose exact result would require shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import elapsed_hours, month_of_key
from reelmart.operators.frames import union_by_name
from reelmart.operators.frequent import frequent_values
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.model import Star

ALL_TIME_MONTH_KEY = 0

# 2**14 registers give a standard error of about 0.8%, using at most 16 kB per sketch.
HLL_LG_CONFIG_K = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Keys with at least 1% of rows must be reported and those below 0.5% must not, so use the midpoint.
HEAVY_HITTER_MIN_SHARE = 0.0075
RENTAL_KEYS = ("customer_id", "inventory_id", "staff_id")


def monthly_customer_sketches(star: Star) -> DataFrame:
    """Return the exact rental count and a HyperLogLog sketch of customers per category and month."""
    rentals = star.rentals_with(star["bridge_film_category"]).dropna(
        subset="date_key_rental"
    )
    sketches = rentals.groupBy(
        "category_key", month_of_key(F.col("date_key_rental")).alias("month_key")
    ).agg(
        F.count("*").alias("total_rentals"),
        F.hll_sketch_agg("customer_key", HLL_LG_CONFIG_K).alias("customers"),
    )
    categories = star.select("dim_category", "category_key", "category_id")
    return categories.join(sketches, "category_key").drop("category_key")


def estimate_customers_by_category(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category and month from sketches alone. Month 0 holds the all-time rollup."""
    all_time = sketches.groupBy(
        "category_id", F.lit(ALL_TIME_MONTH_KEY).alias("month_key")
    ).agg(
        F.sum("total_rentals").alias("total_rentals"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return union_by_name([sketches, all_time]).select(
        "category_id",
        "month_key",
        "total_rentals",
        F.hll_sketch_estimate("customers").alias("approx_customers"),
    )


def duration_percentiles(source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 rental duration in hours per category.

    The fact table stores only whole days, so this reads the source timestamps of the loaded rentals.
    """
    star = StarBuilder(source, numbered=False)
    start = F.col("rental_date")
    end = F.col("return_date")
    estimates = F.percentile_approx(
        elapsed_hours(start, end), list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentiles = (
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return (
        star.loaded_rentals(
            star["bridge_film_category"].toDF("film_key", "category_id")
        )
        .filter(end >= start)
        .groupBy("category_id")
        .agg(F.count("*").alias("total_rentals"), *percentiles)
    )


def find_heavy_hitters(rentals: DataFrame) -> DataFrame:
    """Return the customer, inventory and staff IDs that account for roughly 1% or more of the given rental rows."""
    return frequent_values(rentals, RENTAL_KEYS, HEAVY_HITTER_MIN_SHARE).dropna(
        subset="key_value"
    )
