"""Film, category and actor reports on rental counts, revenue and rental duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import percentage, ratio
from reelmart.functions.text import fold
from reelmart.operators.frames import order_by_measure
from reelmart.operators.lookup import lookup
from reelmart.reports.totals import (
    payment_rollup_aggregates,
    rentals_by,
    revenue_by,
    sum_payments,
    top_members,
)
from reelmart.star.model import Star


def top_films_by_rentals(star: Star, count: int = 10) -> DataFrame:
    """Return the top films by rental count. Films sharing a title are not merged."""
    rentals = rentals_by(star, "film_key")
    return top_members(
        star,
        "dim_film",
        ["title", "rating", "language"],
        rentals,
        "total_rentals",
        count,
    )


def top_films_by_revenue(
    star: Star, count: int = 10, through_rentals: bool = False
) -> DataFrame:
    """Return the top films by revenue.

    Payments are attributed by their own film key or, with ``through_rentals``, by that of the matching rental fact.
    The latter excludes payments for rentals that were dropped during the load.
    """
    if through_rentals:
        payments = star.select("fact_payment", "rental_id", "payment_amount").dropna(
            subset="rental_id"
        )
        rentals = star.select("fact_rental", "rental_id", "film_key")
        rental_payments = sum_payments(payments, "rental_id").join(rentals, "rental_id")
        revenue = rental_payments.groupBy("film_key").agg(*payment_rollup_aggregates())
    else:
        revenue = revenue_by(star, "film_key")
    return top_members(
        star,
        "dim_film",
        ["title", "rental_rate", "rating"],
        revenue,
        "total_revenue",
        count,
    )


def top_actors(star: Star, count: int = 10) -> DataFrame:
    """Return the top actors by rentals of their films, with the number of their films rented at least once."""
    film_actors = star["bridge_film_actor"]
    origin = star.stored.get("bridge_film_actor")
    totals = (
        lookup(
            film_actors,
            rentals_by(star, "film_key"),
            "film_key",
            "inner",
            spread_by="actor_key",
            origin=origin,
        )
        .groupBy("actor_key")
        .agg(
            F.count("*").alias("films_count"),
            F.sum("total_rentals").alias("total_rentals"),
        )
    )
    actors = top_members(
        star, "dim_actor", ["full_name"], totals, "total_rentals", count
    )
    return actors.withColumnRenamed("full_name", "actor_name")


def category_popularity(star: Star) -> DataFrame:
    """Count rentals and distinct customers per category. A rental counts in full in each of its film's categories."""
    totals = (
        star.rentals_with(star["bridge_film_category"])
        .groupBy("category_key")
        .agg(
            F.count("*").alias("total_rentals"),
            F.count_distinct("customer_key").alias("unique_customers"),
        )
    )
    categories = star["dim_category"].join(totals, "category_key").drop("category_key")
    return order_by_measure(categories, "total_rentals", "category_id")


def duration_by_category(star: Star) -> DataFrame:
    """Return the average actual duration and the maximum allowed duration of returned rentals per category."""
    per_category = _returns_by_category_and_film(star).groupBy(
        "category_id", "category_name"
    )
    totals = per_category.agg(
        _average_rental_days(),
        F.max("rental_duration_days").alias("allowed_days"),
        F.sum("total_rentals").alias("total_rentals"),
    )
    return order_by_measure(totals, "avg_actual_days", "category_id")


def duration_by_film(star: Star, fold_names: bool = False) -> DataFrame:
    """Return the average and allowed rental duration in days per category name and film.

    With ``fold_names``, a film's category names are grouped ignoring case and accents, and the minimum is reported.
    """
    category_group = (
        fold(F.col("category_name")) if fold_names else F.col("category_name")
    )
    allowed_days = F.col("rental_duration_days").alias("allowed_days")
    returns = _returns_by_category_and_film(star, "film_id", "title")
    totals = returns.groupBy(
        category_group.alias("name"), "film_id", "title", allowed_days
    ).agg(
        F.min("category_name").alias("category_name"),
        _average_rental_days(),
        F.sum("total_rentals").alias("total_rentals"),
    )
    report = totals.select(
        "category_name",
        "film_id",
        "title",
        "allowed_days",
        "avg_actual_days",
        "total_rentals",
    )
    return report.orderBy("category_name", F.desc("avg_actual_days"), "film_id")


def late_return_films(star: Star, count: int = 10, places: int = 1) -> DataFrame:
    """Return the top films by late return percentage, ranked after rounding to ``places`` decimal places."""
    with_late_returns = _returns_by_film(star).filter(F.col("late_returns") > 0)
    late_return_rates = with_late_returns.select(
        "film_key",
        "total_rentals",
        "late_returns",
        percentage(F.col("late_returns"), F.col("total_rentals"), places).alias(
            "late_return_pct"
        ),
        ratio(
            F.col("days_overdue"), F.col("judged_rentals"), places, precision=12
        ).alias("avg_days_overdue"),
    )
    films = top_members(
        star,
        "dim_film",
        ["title", "rental_duration_days"],
        late_return_rates,
        "late_return_pct",
        count,
    )
    return films.withColumnRenamed("rental_duration_days", "allowed_days")


def _returns_by_film(star: Star) -> DataFrame:
    """Aggregate returned rentals per film as sums and counts, so exact averages can be computed at any rollup level."""
    return (
        star.select(
            "fact_rental",
            "film_key",
            "is_returned",
            "is_late_return",
            "actual_duration_days",
            "days_overdue",
        )
        .filter(F.col("is_returned") == 1)
        .groupBy("film_key")
        .agg(
            F.count("*").alias("total_rentals"),
            F.sum("is_late_return").alias("late_returns"),
            F.sum("actual_duration_days").alias("days_kept"),
            F.count("actual_duration_days").alias("timed_rentals"),
            F.sum("days_overdue").alias("days_overdue"),
            F.count("days_overdue").alias("judged_rentals"),
        )
    )


def _returns_by_category_and_film(star: Star, *film_attributes: str) -> DataFrame:
    bridge = star["bridge_film_category"]
    origin = star.stored.get("bridge_film_category")
    film_categories = lookup(
        bridge,
        star["dim_category"],
        "category_key",
        "inner",
        spread_by="film_key",
        origin=origin,
    )
    films = star.films("rental_duration_days", *film_attributes)
    return (
        _returns_by_film(star).join(films, "film_key").join(film_categories, "film_key")
    )


def _average_rental_days() -> Column:
    return ratio(F.sum("days_kept"), F.sum("timed_rentals"), 2, precision=12).alias(
        "avg_actual_days"
    )
