"""Customer reports: top customers, geographic activity and cohort retention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key, month_of_key
from reelmart.functions.measures import money_total, percentage
from reelmart.operators.frames import top_n
from reelmart.reports.totals import rentals_by, revenue_by, top_members
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize


def top_customers_by_rentals(star: Star, count: int = 10) -> DataFrame:
    """Return the top customers by rental count, including inactive ones. Customers sharing a name are not merged."""
    return _top_customers(
        star, rentals_by(star, "customer_key"), "total_rentals", count
    )


def top_customers_by_revenue(star: Star, count: int = 10) -> DataFrame:
    """Return the top customers by revenue, net of refunds."""
    return _top_customers(
        star, revenue_by(star, "customer_key"), "total_revenue", count
    )


def geographic_activity(star: Star, count: int = 15) -> DataFrame:
    """Return the top cities by rental count, with revenue from their renters, grouped by country and city name."""
    renters = (
        star.select("dim_customer", "customer_key", "country", "city")
        .join(rentals_by(star, "customer_key"), "customer_key")
        .join(revenue_by(star, "customer_key"), "customer_key", "left")
    )
    city_totals = renters.groupBy("country", "city").agg(
        F.count("*").alias("unique_customers"),
        F.sum("total_rentals").alias("total_rentals"),
        money_total("total_revenue").alias("total_revenue"),
    )
    return top_n(city_totals, count, "total_rentals", "country", "city")


def cohort_retention(star: Star) -> DataFrame:
    """Return renting customers, rentals and retention per monthly signup cohort, for each month from signup onward.

    Months are yyyyMM, and those without activity are zero-filled. Cohort size includes customers who never rent.
    Rentals are pre-aggregated by customer and month before the customer join to avoid skew from high-volume accounts.
    """
    cohort_month = month_of_key(date_key(F.col("customer_since"))).alias("cohort_month")
    customer_cohorts = star.select(
        "dim_customer", "customer_key", "customer_since"
    ).select("customer_key", cohort_month)
    dated_rentals = star.select(
        "fact_rental", "customer_key", "date_key_rental"
    ).dropna()
    monthly_counts = dated_rentals.groupBy(
        "customer_key", month_of_key(F.col("date_key_rental")).alias("activity_month")
    ).count()
    group_keys = ["cohort_month", "activity_month"]
    aggregates = F.count("*").alias("renting_customers"), F.sum("count").alias(
        "total_rentals"
    )
    activity = materialize(
        monthly_counts.join(customer_cohorts, "customer_key")
        .groupBy(*group_keys)
        .agg(*aggregates),
        "cohort-activity",
    )

    first_month, last_month = (
        activity.agg(agg_fn(_months_since_year_zero(F.col("activity_month")))).scalar()
        for agg_fn in (F.min, F.max)
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    months = cohort_sizes.withColumn(
        "months", F.sequence(first_month, last_month)
    ).withColumn("month", F.explode("months"))
    month_spine = months.select(
        "cohort_month",
        F.expr("int(month DIV 12 * 100 + month % 12 + 1) AS activity_month"),
        (F.col("month") - _months_since_year_zero(F.col("cohort_month"))).alias(
            "months_since_signup"
        ),
        "cohort_size",
    )
    filled_activity = (
        month_spine.filter("months_since_signup >= 0")
        .join(activity, group_keys, "left")
        .fillna(0)
    )
    return filled_activity.withColumn(
        "retention_pct", percentage(F.col("renting_customers"), F.col("cohort_size"), 2)
    )


def _months_since_year_zero(month_key: Column) -> Column:
    """Convert a yyyyMM key to the number of months since year 0."""
    return (month_key / 100).cast("int") * 12 + month_key % 100 - 1


def _top_customers(
    star: Star, totals: DataFrame, measure: str, count: int
) -> DataFrame:
    attributes = ["full_name", "city", "country", "active_status"]
    customers = top_members(star, "dim_customer", attributes, totals, measure, count)
    return customers.withColumnRenamed("full_name", "customer_name")
