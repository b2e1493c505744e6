"""Build individual warehouse tables from a directory of raw extracts, using the default or strict rules."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.star.build import StarBuilder
from reelmart.star.rules import STRICT


def dim_date_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct rental, return and payment dates, plus the sentinel row for unreturned rentals."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_date"]


def dim_date_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every date in the transaction date range, plus the sentinel row for unreturned rentals."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_date"]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record per customer, with a title-cased name and placeholders for missing address fields."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_customer"]


def dim_customer_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with a matching address, city and country, with text trimmed and case preserved."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_customer"]


def dim_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all films, with spoken and original languages denormalized and titles in title case."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_film"]


def dim_film_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return films with a matching language, with text trimmed and nulls preserved."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_film"]


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all categories, with names unchanged from the source."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_category"]


def dim_category_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all categories, with trimmed names."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_category"]


def dim_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all actors, with title-cased names."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_actor"]


def dim_actor_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all actors, with only the first letter of each name part capitalized."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_actor"]


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all stores, with the manager name and store address denormalized."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_store"]


def dim_store_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stores with a matching manager, address, city and country."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_store"]


def dim_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all staff members, with title-cased names and a placeholder for missing emails."""
    return StarBuilder.from_extracts(spark, source_dir)["dim_staff"]


def dim_staff_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all staff members, with trimmed text and a non-null status."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["dim_staff"]


def bridge_film_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct film and category surrogate key pairs."""
    return StarBuilder.from_extracts(spark, source_dir)["bridge_film_category"]


def bridge_film_category_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct film and category surrogate key pairs, using the strict dimensions."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["bridge_film_category"]


def bridge_film_actor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct film and actor surrogate key pairs."""
    return StarBuilder.from_extracts(spark, source_dir)["bridge_film_actor"]


def bridge_film_actor_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct film and actor surrogate key pairs, using the strict dimensions."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["bridge_film_actor"]


def fact_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals with a matching customer, film, store and staff member. Durations are whole 24-hour periods."""
    return StarBuilder.from_extracts(spark, source_dir)["fact_rental"]


def fact_rental_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rentals whose keys resolve in the strict dimensions. Durations are calendar days."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["fact_rental"]


def fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments by known customers, attributed to the inventory item's store or else the staff member's."""
    return StarBuilder.from_extracts(spark, source_dir)["fact_payment"]


def fact_payment_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payments whose keys resolve in the strict dimensions, attributed to the staff member's store."""
    return StarBuilder.from_extracts(spark, source_dir, STRICT)["fact_payment"]
