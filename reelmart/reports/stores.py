"""Store and staff performance reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import month_of_key
from reelmart.functions.measures import percentage, ratio, total
from reelmart.operators.frames import drill_across, order_by_measure
from reelmart.reports.totals import rentals_by, revenue_by, sum_payments
from reelmart.star.model import Star

STORE_COLUMNS = ("store_id", "city", "country", "manager_full_name")


def store_rentals(star: Star) -> DataFrame:
    """Rank stores by the number of rentals of their inventory."""
    stores = _select_stores(star).join(rentals_by(star, "store_key"), "store_key")
    return order_by_measure(stores.drop("store_key"), "total_rentals", "store_id")


def store_revenue(star: Star) -> DataFrame:
    """Rank stores by the revenue attributed to them."""
    stores = _select_stores(star).join(revenue_by(star, "store_key"), "store_key")
    return order_by_measure(stores.drop("store_key"), "total_revenue", "store_id")


def store_scorecard(star: Star, idle_stores: bool = True) -> DataFrame:
    """Return rentals, revenue, customers and late returns per store. Both ratios divide by its total rentals."""
    rentals = (
        star.select("fact_rental", "store_key", "customer_key", "is_late_return")
        .groupBy("store_key")
        .agg(
            F.count("*").alias("total_rentals"),
            F.count_distinct("customer_key").alias("unique_customers"),
            total("is_late_return").alias("total_late_returns"),
        )
    )
    stores = (
        _select_stores(star)
        .join(rentals, "store_key", "left" if idle_stores else "inner")
        .join(revenue_by(star, "store_key"), "store_key", "left")
        .fillna(0)
    )
    scorecard = stores.select(
        *STORE_COLUMNS,
        "total_rentals",
        "total_revenue",
        "unique_customers",
        _revenue_per_rental(),
        "total_late_returns",
        percentage(F.col("total_late_returns"), F.col("total_rentals"), 2).alias(
            "late_return_pct"
        ),
    )
    return order_by_measure(scorecard, "total_revenue", "store_id")


def store_month_scorecard(star: Star) -> DataFrame:
    """Return rentals and revenue per store and month, excluding rows with a null date."""
    rentals = (
        star.select("fact_rental", "store_key", "date_key_rental", "is_late_return")
        .dropna(subset="date_key_rental")
        .groupBy("store_key", month_of_key(F.col("date_key_rental")).alias("month_key"))
        .agg(
            F.count("*").alias("total_rentals"),
            total("is_late_return").alias("late_returns"),
        )
    )
    dated_payments = star.select(
        "fact_payment", "store_key", "date_key", "payment_amount"
    ).dropna(subset="date_key")
    revenue = sum_payments(
        dated_payments, "store_key", month_of_key(F.col("date_key")).alias("month_key")
    )
    monthly_totals = drill_across([rentals, revenue], "store_key", "month_key")
    return (
        monthly_totals.join(
            star.select("dim_store", "store_key", "store_id"), "store_key"
        )
        .fillna(0)
        .select(
            "store_id",
            "month_key",
            "total_rentals",
            "late_returns",
            "total_payments",
            "total_revenue",
            _revenue_per_rental(),
        )
    )


def staff_performance(star: Star) -> DataFrame:
    """Return rentals, payments and revenue per staff member, with zeros for those with no activity."""
    home_stores = star.select("dim_store", "store_id", "city").withColumnRenamed(
        "city", "store_city"
    )
    measures = ["total_rentals", "total_payments", "total_revenue"]
    staff = (
        star.select(
            "dim_staff",
            "staff_key",
            "staff_id",
            "full_name",
            "active_status",
            "store_id",
        )
        .join(home_stores, "store_id", "left")
        .join(rentals_by(star, "staff_key"), "staff_key", "left")
        .join(revenue_by(star, "staff_key"), "staff_key", "left")
        .fillna(0, measures)
        .select(
            "staff_id",
            F.col("full_name").alias("staff_name"),
            "store_city",
            "active_status",
            *measures,
        )
    )
    return order_by_measure(staff, "total_rentals", "staff_id")


def _select_stores(star: Star) -> DataFrame:
    return star.select("dim_store", "store_key", *STORE_COLUMNS)


def _revenue_per_rental() -> Column:
    return ratio(F.col("total_revenue"), F.col("total_rentals"), 2).alias(
        "avg_revenue_per_rental"
    )
