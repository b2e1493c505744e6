"""Reconcile the fact tables with their source and explain any differences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import (
    MONEY_TOTAL,
    cents_total,
    money_total,
    total,
    within_tolerance,
)
from reelmart.operators.distinct import partial_distinct_counts
from reelmart.operators.frames import drill_across, union_by_name
from reelmart.operators.lookup import Link, apply_lookups, lookup, existence_lookup
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.schema import FACTS, natural_id, subject

RENTAL_COUNT = "Total Rentals"
PAYMENT_COUNT = "Total Payments"
PAYMENT_AMOUNT = "Payment Amount Match"
PASSED, FAILED = "✓ PASS", "✗ FAIL"
SOURCE_PAYMENTS = "OLTP Total Payment Amount"
STORED_PAYMENTS = "DW Total Payment Amount"


def source_totals(source: Source, fact: str) -> DataFrame:
    """Return one row of source totals for a fact table: ``source_count``, plus ``source_amount`` for payments."""
    if source.is_reduced(subject(fact)):
        amount_aggs = (
            [cents_total("amount").alias("source_amount")]
            if fact == "fact_payment"
            else []
        )
        return source[subject(fact)].agg(
            F.lit(fact).alias("table_name"),
            F.count("*").alias("source_count"),
            *amount_aggs,
        )
    counts = F.lit(fact).alias("table_name"), total("distinct_values").alias(
        "source_count"
    )
    if fact == "fact_rental":
        return partial_distinct_counts(source.delivered("rental"), "rental_id").agg(
            *counts
        )
    # Duplicates have the same amount as the original, so counting distinct ids per amount counts each payment once.
    payments = partial_distinct_counts(
        source.delivered("payment"), "payment_id", "amount"
    )
    return payments.agg(
        *counts,
        money_total(F.col("amount") * F.col("distinct_values")).alias("source_amount"),
    )


def stored_totals(star: Star, fact: str) -> DataFrame:
    """Return one row of stored totals for a fact table: ``stored_count``, plus ``stored_amount`` for payments."""
    amount_aggs = (
        [cents_total("payment_amount").alias("stored_amount")]
        if fact == "fact_payment"
        else []
    )
    return star[fact].agg(
        F.lit(fact).alias("table_name"),
        F.count("*").alias("stored_count"),
        *amount_aggs,
    )


def fact_totals(source: Source, star: Star) -> DataFrame:
    """Return the source and stored totals for each fact table."""
    totals_dfs = [
        totals
        for fact in FACTS
        for totals in (source_totals(source, fact), stored_totals(star, fact))
    ]
    return drill_across(totals_dfs, "table_name")


def reconcile(source: Source, star: Star) -> DataFrame:
    """Reconcile rental count, payment count and revenue with the source. A one-cent or one-row difference fails."""

    def build_check(name: str, fact: str, measure: str):
        value_columns = (
            F.col(f"{prefix}_{measure}").cast(MONEY_TOTAL).alias(alias)
            for prefix, alias in (("source", "oltp_value"), ("stored", "dw_value"))
        )
        return F.when(
            F.col("table_name") == fact,
            F.struct(F.lit(name).alias("check_name"), *value_columns),
        )

    checks = F.array(
        build_check(RENTAL_COUNT, "fact_rental", "count"),
        build_check(PAYMENT_COUNT, "fact_payment", "count"),
        build_check(PAYMENT_AMOUNT, "fact_payment", "amount"),
    )
    difference = (F.col("oltp_value") - F.col("dw_value")).cast(MONEY_TOTAL)
    status = F.when(within_tolerance(difference), PASSED).otherwise(FAILED)
    checks_df = fact_totals(source, star).select(F.inline(F.array_compact(checks)))
    return checks_df.withColumns({"difference": difference, "status": status})


def control_totals(source: Source, star: Star) -> DataFrame:
    """Return the total amount and record count for source payments, stored payments and stored rentals."""
    columns = ("total_records", "total_amount")
    totals = {
        SOURCE_PAYMENTS: source_totals(source, "fact_payment"),
        STORED_PAYMENTS: stored_totals(star, "fact_payment"),
        "fact_rental": stored_totals(star, "fact_rental"),
    }
    labelled_dfs = (
        df.withColumn("table_name", F.lit(label)).toDF(
            "source", *columns[: len(df.columns) - 1]
        )
        for label, df in totals.items()
    )
    return union_by_name(labelled_dfs).select("source", "total_amount", "total_records")


def find_dropped_rows(source: Source, star: Star) -> DataFrame:
    """Return the rentals and payments dropped by the default rules, each with the dimension lookups that failed."""

    def dim_lookup(name: str) -> Link:
        key = natural_id(f"dim_{name}")
        return existence_lookup(star.select(f"dim_{name}", key), key, f"has_{name}")

    def flag_inventory_matches() -> DataFrame:
        inventory = source["inventory"]
        return apply_lookups(
            inventory,
            [dim_lookup("film"), dim_lookup("store")],
            spread_by="inventory_id",
            origin=inventory,
        )

    lookups = [
        dim_lookup("staff"),
        Link("inventory_id", flag_inventory_matches),
        dim_lookup("customer"),
    ]
    rentals = apply_lookups(
        source["rental"],
        lookups,
        spread_by="rental_id",
        origin=source.delivered("rental"),
    )
    unmatched_dims = (
        F.when(F.col(f"has_{name}").isNull(), name)
        for name in ("customer", "film", "store", "staff")
    )
    dropped_rentals = rentals.select(
        F.lit("fact_rental").alias("table_name"),
        F.col("rental_id").alias("row_id"),
        F.concat_ws(",", *unmatched_dims).alias("reasons"),
    ).filter(F.col("reasons") != "")

    payments = source.delivered("payment")
    customers = star.select("dim_customer", "customer_id")
    orphan_payments = lookup(
        payments,
        customers,
        "customer_id",
        "left_anti",
        spread_by="payment_id",
        origin=payments,
    )
    dropped_payments = orphan_payments.select(
        F.lit("fact_payment").alias("table_name"),
        F.col("payment_id").alias("row_id"),
        F.lit("customer").alias("reasons"),
        "amount",
    ).distinct()
    return union_by_name([dropped_rentals, dropped_payments])


def build_stats(star: Star) -> DataFrame:
    """Return one row with the date range, the returned, unreturned and late rental counts, and total revenue."""
    stats = union_by_name(
        [
            star.select("dim_date", "full_date").agg(
                F.min("full_date").alias("first_date"),
                F.max("full_date").alias("last_date"),
            ),
            star.select("fact_rental", "is_returned", "is_late_return").agg(
                total("is_returned").alias("returned_count"),
                total(1 - F.col("is_returned")).alias("unreturned_count"),
                total("is_late_return").alias("late_count"),
            ),
            star.select("fact_payment", "payment_amount").agg(
                cents_total("payment_amount").alias("total_revenue")
            ),
        ]
    )
    return drill_across([stats])
