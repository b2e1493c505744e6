"""Standalone entry points that run each report on a directory of raw extracts without persisting a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.reports import customers, estimates, films, loans, periods, stock, stores
from reelmart.sources.extracts import read_extract
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT, STRICT, Rules
from reelmart.storage.warehouse import Warehouse

# The default as-of date for rental ages is fixed so that reruns are reproducible.
DEFAULT_AS_OF = date(2025, 1, 4)


def _create_star_builder(
    spark: SparkSession, source_dir: str, rules: Rules = DEFAULT
) -> StarBuilder:
    return StarBuilder.from_extracts(spark, source_dir, rules, numbered=False)


def top_films_by_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 films by rental count."""
    return films.top_films_by_rentals(_create_star_builder(spark, source_dir))


def top_films_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 films by revenue, using each payment's own film key."""
    return films.top_films_by_revenue(_create_star_builder(spark, source_dir))


def top_actors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 actors by rentals of their films."""
    return films.top_actors(_create_star_builder(spark, source_dir))


def category_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank categories by rental count, with exact distinct customer counts."""
    return films.category_popularity(_create_star_builder(spark, source_dir))


def duration_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average duration of returned rentals per category."""
    return films.duration_by_category(_create_star_builder(spark, source_dir))


def duration_by_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average and allowed rental duration in days per category name and film."""
    return films.duration_by_film(_create_star_builder(spark, source_dir))


def late_return_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 films by late return percentage."""
    return films.late_return_films(_create_star_builder(spark, source_dir))


def top_customers_by_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 customers by rental count."""
    return customers.top_customers_by_rentals(_create_star_builder(spark, source_dir))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 customers by revenue."""
    return customers.top_customers_by_revenue(_create_star_builder(spark, source_dir))


def geographic_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 15 customer cities by rental count."""
    return customers.geographic_activity(_create_star_builder(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the percentage of each monthly signup cohort that rents in each month from signup onward."""
    return customers.cohort_retention(_create_star_builder(spark, source_dir))


def film_stock_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return inventory utilization (the percentage of days on loan) per film and store."""
    return stock.film_stock_utilization(_create_star_builder(spark, source_dir))


def store_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stores by rental count."""
    return stores.store_rentals(_create_star_builder(spark, source_dir))


def store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank stores by revenue."""
    return stores.store_revenue(_create_star_builder(spark, source_dir))


def store_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals, revenue, customers and late returns for every store."""
    return stores.store_scorecard(_create_star_builder(spark, source_dir))


def store_month_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals and revenue per store and month."""
    return stores.store_month_scorecard(_create_star_builder(spark, source_dir))


def staff_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rentals, payments and revenue handled by each staff member."""
    return stores.staff_performance(_create_star_builder(spark, source_dir))


def monthly_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rental counts by month."""
    return periods.monthly_rentals(_create_star_builder(spark, source_dir))


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by month."""
    return periods.monthly_revenue(_create_star_builder(spark, source_dir))


def revenue_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up revenue by month, quarter, year and overall."""
    return periods.revenue_period_totals(_create_star_builder(spark, source_dir))


def unreturned_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and total replacement cost of unreturned rentals."""
    return loans.unreturned_exposure(_create_star_builder(spark, source_dir))


def rental_payment_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each rental's amount paid and its balance against the film's rental rate."""
    return loans.rental_payment_balance(_create_star_builder(spark, source_dir))


def daily_rentals_on_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the count and replacement value of outstanding rentals per store and day."""
    return loans.daily_rentals_on_loan(_create_star_builder(spark, source_dir))


def unreturned_rentals(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List unreturned rentals with their age and customer contact details, highest replacement cost first."""
    return loans.unreturned_rentals(_create_star_builder(spark, source_dir), as_of)


def top_films_by_revenue_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 films by revenue under strict rules, joining payments to films through their rentals."""
    return films.top_films_by_revenue(
        _create_star_builder(spark, source_dir, STRICT), through_rentals=True
    )


def duration_by_film_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average and allowed duration in calendar days per case-insensitive category name and film."""
    return films.duration_by_film(
        _create_star_builder(spark, source_dir, STRICT), fold_names=True
    )


def late_return_films_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 films by late return percentage, using calendar days and rounding to two decimal places."""
    return films.late_return_films(
        _create_star_builder(spark, source_dir, STRICT), places=2
    )


def store_scorecard_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the scorecard for stores with rentals under strict rules, attributing revenue to the collecting store."""
    return stores.store_scorecard(
        _create_star_builder(spark, source_dir, STRICT), idle_stores=False
    )


def unreturned_rentals_strict(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List unreturned rentals under strict rules, oldest first."""
    return loans.unreturned_rentals(
        _create_star_builder(spark, source_dir, STRICT), as_of, oldest_first=True
    )


def approx_category_customers(
    spark: SparkSession, source_dir: str, summaries: Warehouse | None = None
) -> DataFrame:
    """Estimate monthly and all-time distinct customers per category, writing the sketches to ``summaries``."""
    summaries = Warehouse(spark) if summaries is None else summaries
    summaries.replace(
        {
            "category_month_customers": estimates.monthly_customer_sketches(
                _create_star_builder(spark, source_dir)
            )
        }
    )
    return estimates.estimate_customers_by_category(
        summaries["category_month_customers"]
    )


def approx_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 rental duration in hours per category."""
    return estimates.duration_percentiles(Source.from_extracts(spark, source_dir))


def approx_heavy_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer, inventory and staff IDs that are heavy hitters in the raw rental extract."""
    return estimates.find_heavy_hitters(read_extract(spark, source_dir, "rentals"))
