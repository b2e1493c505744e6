"""Reports on outstanding rentals, replacement cost exposure and payment balances."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import date_of_key, each_day
from reelmart.functions.measures import MONEY_TOTAL, cents_total, money_total, total
from reelmart.operators.frames import order_by_measure
from reelmart.operators.lookup import Link, apply_lookups
from reelmart.reports.totals import sum_payments
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize


def unreturned_rentals(
    star: Star, as_of: date | None = None, oldest_first: bool = False
) -> DataFrame:
    """List unreturned rentals with customer contact details, sorted by descending replacement cost or age.

    Age is measured up to ``as_of``, which defaults to today. Rentals with a null rental date are excluded.
    """
    outstanding = _outstanding_rentals(
        star, "rental_id", "film_key", "customer_key", "date_key_rental"
    )
    contact_columns = ("customer_key", "full_name", "email", "phone", "city")
    lookups = [
        Link(
            "film_key", lambda: star.films("title", "replacement_cost"), required=True
        ),
        Link(
            "customer_key",
            lambda: star.select("dim_customer", *contact_columns),
            required=True,
        ),
    ]
    dated_rentals = outstanding.dropna(subset="date_key_rental")
    rentals = apply_lookups(
        dated_rentals,
        lookups,
        spread_by="rental_id",
        origin=star.stored.get("fact_rental"),
    )
    rental_date = date_of_key(F.col("date_key_rental"))
    report = rentals.select(
        "rental_id",
        "title",
        "replacement_cost",
        F.col("full_name").alias("customer_name"),
        "email",
        "phone",
        "city",
        rental_date.alias("rental_date"),
        F.datediff(F.lit(as_of) if as_of else F.current_date(), rental_date).alias(
            "days_since_rental"
        ),
    )
    return order_by_measure(
        report, "days_since_rental" if oldest_first else "replacement_cost", "rental_id"
    )


def unreturned_exposure(star: Star) -> DataFrame:
    """Return one row with the count and total replacement cost of unreturned rentals, or zeros if there are none."""
    counts_by_film = _outstanding_rentals(star, "film_key").groupBy("film_key").count()
    counts_with_cost = counts_by_film.join(star.films("replacement_cost"), "film_key")
    return counts_with_cost.agg(
        money_total(F.col("replacement_cost") * F.col("count")).alias(
            "total_replacement_value"
        ),
        total("count").alias("unreturned_count"),
    )


def rental_payment_balance(star: Star) -> DataFrame:
    """Return each rental's amount paid, balance against the rental rate, and status (unpaid, short or covered)."""
    payments = star.select("fact_payment", "rental_id", "payment_amount").dropna(
        subset="rental_id"
    )
    rentals = star.rentals_with(star.films("rental_rate"))
    rental_payments = rentals.join(
        sum_payments(payments, "rental_id"), "rental_id", "left"
    )
    balance = (F.col("total_revenue") - F.col("rental_rate")).cast(MONEY_TOTAL)
    status = (
        F.when(F.col("total_payments") == 0, "unpaid")
        .when(balance < 0, "short")
        .otherwise("covered")
    )
    return rental_payments.fillna(0, ["total_payments", "total_revenue"]).select(
        "rental_id",
        "rental_rate",
        "total_payments",
        F.col("total_revenue").alias("amount_paid"),
        balance.alias("balance"),
        status.alias("status"),
    )


def daily_rentals_on_loan(star: Star) -> DataFrame:
    """Return rented, returned and outstanding counts per store and day, with the outstanding replacement value.

    Each rental becomes a checkout and a return event instead of being exploded into one row per day. The inventory
    on loan is the running sum of these events, so the window runs over daily store totals, not individual rentals.
    Rentals with a null rental date or a negative duration are excluded.
    """
    movements = materialize(_daily_inventory_movements(star), "daily-moves")
    first_day, last_day = (
        movements.agg(agg_fn("full_date")).scalar() for agg_fn in (F.min, F.max)
    )
    store_date_ranges = (
        movements.select("store_id")
        .distinct()
        .withColumns({"first": first_day, "last": last_day})
    )
    date_spine = store_date_ranges.select(
        "store_id", each_day(F.col("first"), F.col("last")).alias("full_date")
    )
    cumulative_window = Window.partitionBy("store_id").orderBy("full_date")
    return (
        date_spine.join(movements, ["store_id", "full_date"], "left")
        .fillna(0)
        .select(
            "store_id",
            "full_date",
            "rented",
            "returned",
            F.sum(F.col("rented") - F.col("returned"))
            .over(cumulative_window)
            .alias("on_loan"),
            F.sum("value_change")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("value_on_loan"),
        )
    )


def _outstanding_rentals(star: Star, *columns: str) -> DataFrame:
    return star.select("fact_rental", *columns, "is_returned").filter(
        F.col("is_returned") == 0
    )


def _daily_inventory_movements(star: Star) -> DataFrame:
    def build_event(date_column: str, delta: int) -> Column:
        return F.struct(
            F.col(date_column).alias("date_key"), F.lit(delta).alias("step")
        )

    has_valid_dates = F.col("date_key_rental").isNotNull() & (
        F.coalesce("actual_duration_days", F.lit(0)) >= 0
    )
    valid_rentals = star.rentals_with(star.films("replacement_cost")).filter(
        has_valid_dates
    )
    delta = F.col("step")
    cost = F.col("replacement_cost")
    movements = (
        valid_rentals.select(
            "*",
            F.inline(
                F.array(
                    build_event("date_key_rental", 1),
                    build_event("date_key_return", -1),
                )
            ),
        )
        .filter(F.col("date_key") > 0)
        .groupBy("store_key", "date_key")
        .agg(
            F.count_if(delta > 0).alias("rented"),
            F.count_if(delta < 0).alias("returned"),
            cents_total(F.when(delta > 0, cost).otherwise(-cost)).alias("value_change"),
        )
    )
    return movements.join(
        star.select("dim_store", "store_key", "store_id"), "store_key"
    ).select(
        "store_id",
        date_of_key(F.col("date_key")).alias("full_date"),
        "rented",
        "returned",
        "value_change",
    )
