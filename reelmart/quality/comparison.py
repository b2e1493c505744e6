"""Compare the results of the default and strict rule sets on the same source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import cents_total, total
from reelmart.operators.frames import drill_across
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT, STRICT, Rules


def compare_rule_sets(source: Source) -> DataFrame:
    """Return rental counts, late returns and revenue per store under each rule set.

    ``late_only_strict`` counts the rentals that are late by calendar days but not by 24-hour periods. Strict
    rentals are a subset of default rentals, so both durations are computed on the strict rentals, which avoids
    joining the two fact tables.
    """

    def aggregate_rentals(rules: Rules, *extra_aggs) -> DataFrame:
        counts = F.count("*").alias(f"{rules.name}_rentals"), total(
            "is_late_return"
        ).alias(f"{rules.name}_late")
        return (
            StarBuilder(source, rules, numbered=False)
            .loaded_rentals()
            .groupBy("store_id")
            .agg(*counts, *extra_aggs)
        )

    def aggregate_revenue(rules: Rules) -> DataFrame:
        payments = StarBuilder(source, rules, numbered=False).select(
            "fact_payment", "store_key", "payment_amount"
        )
        by_store = payments.dropna(subset="store_key").groupBy(
            F.col("store_key").alias("store_id")
        )
        return by_store.agg(
            cents_total("payment_amount").alias(f"{rules.name}_revenue")
        )

    default_duration_days = DEFAULT.days_kept(
        F.col("rental_date"), F.col("return_date")
    )
    is_on_time_default = default_duration_days <= F.col("expected_duration_days")
    late_only_strict = F.count_if(
        (F.col("is_late_return") == 1) & is_on_time_default
    ).alias("late_only_strict")
    metric_dfs = [
        source["store"].select("store_id"),
        aggregate_rentals(DEFAULT),
        aggregate_rentals(STRICT, late_only_strict),
        aggregate_revenue(DEFAULT),
        aggregate_revenue(STRICT),
    ]
    return (
        drill_across(metric_dfs, "store_id")
        .fillna(0)
        .select(
            "store_id",
            "default_rentals",
            "strict_rentals",
            "default_late",
            "strict_late",
            "late_only_strict",
            "default_revenue",
            "strict_revenue",
        )
    )
