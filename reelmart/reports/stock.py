"""Inventory utilization report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import percentage, total
from reelmart.operators.lookup import Link, apply_lookups
from reelmart.star.build import StarBuilder
from reelmart.storage.scratch import materialize

_OPEN_RENTAL_END_DAY = 2**31 - 1


def film_stock_utilization(star: StarBuilder) -> DataFrame:
    """Return copies, never-rented copies, rentals and the percentage of days on loan per stocked film and store.

    A copy is on loan from its rental date through its return date, or through the last activity date if unreturned.
    Days covered by overlapping rentals count once. Rentals with a null rental date or a negative duration are excluded.
    The fact table has no ``inventory_id``, so this report reads from the source.
    """
    intervals = materialize(_rentals_by_start_day(star), "loans")
    last_activity_day = F.greatest(F.max("first_day"), F.max("last_return"))
    first_day, last_day = intervals.agg(F.min("first_day"), last_activity_day).first()
    period_days = 0 if first_day is None else last_day - first_day + 1

    # Window over each copy's daily aggregates, not individual rentals. Each interval adds only days not yet covered.
    preceding_window = (
        Window.partitionBy("inventory_id")
        .orderBy("first_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_day = F.least("last_day", F.lit(last_day)).cast("long")
    incremental_days = end_day - F.greatest(
        F.max(end_day).over(preceding_window), F.col("first_day") - 1
    )
    usage_by_copy = (
        intervals.withColumn("days", F.greatest(incremental_days, F.lit(0)))
        .groupBy("inventory_id")
        .agg(F.sum("rentals").alias("rentals"), F.sum("days").alias("days"))
    )

    inventory = star.source["inventory"]
    lookups = [
        Link("film_id", lambda: star.select("dim_film", "film_id"), required=True),
        Link("store_id", lambda: star.select("dim_store", "store_id"), required=True),
    ]
    return (
        apply_lookups(inventory, lookups, spread_by="inventory_id", origin=inventory)
        .join(usage_by_copy, "inventory_id", "left")
        .groupBy("film_id", "store_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_if(F.isnull("rentals")).alias("idle_copies"),
            total("rentals").alias("total_rentals"),
            total("days").alias("days_on_loan"),
        )
        .withColumn(
            "utilization_pct",
            percentage(F.col("days_on_loan"), F.col("copies") * period_days, 2),
        )
    )


def _rentals_by_start_day(star: StarBuilder) -> DataFrame:
    """Aggregate rentals by inventory item and start date, with dates as days since the Unix epoch."""
    rental_day, return_day = (
        F.unix_date(F.col(column).cast("date"))
        for column in ("rental_date", "return_date")
    )
    valid_rentals = star.loaded_rentals().filter(
        F.coalesce("return_date", "rental_date") >= F.col("rental_date")
    )
    return valid_rentals.groupBy("inventory_id", rental_day.alias("first_day")).agg(
        F.count("*").alias("rentals"),
        F.max(return_day).alias("last_return"),
        F.max(F.coalesce(return_day, F.lit(_OPEN_RENTAL_END_DAY))).alias("last_day"),
    )
