"""The ten data quality rules run on the source before a load. An empty result means no violations.

Rules on the same rows are evaluated together, so each group needs only one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.functions.dates import calendar_days
from reelmart.functions.measures import verdict
from reelmart.functions.text import fold
from reelmart.operators.lookup import Link, apply_lookups, lookup, existence_lookup
from reelmart.operators.rules import Rule, find_violations, count_violations
from reelmart.sources.source import Source
from reelmart.storage.warehouse import Warehouse

VALID_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def _any_null(*columns: str) -> Column:
    return F.greatest(*(F.col(column).isNull() for column in columns), F.lit(False))


def _has_invalid_rating() -> Column:
    rating = F.col("rating")
    return rating.isNull() | ~fold(rating).isin(
        [valid.lower() for valid in VALID_RATINGS]
    )


NULL_RENTAL_DATE = Rule(
    "DQ-01", "NULL rental_date found", lambda: F.col("rental_date").isNull()
)
RETURN_BEFORE_RENTAL = Rule(
    "DQ-02",
    "return_date is before rental_date",
    lambda: F.col("return_date") < F.col("rental_date"),
)
NONPOSITIVE_PAYMENT = Rule(
    "DQ-03", "Payment amount is zero or negative", lambda: F.col("amount") <= 0
)
UNKNOWN_INVENTORY = Rule(
    "DQ-04",
    "Rental references non-existent inventory_id",
    lambda: _any_null("has_copy"),
)
ORPHAN_PAYMENT = Rule(
    "DQ-05",
    "Payment references non-existent customer or staff",
    lambda: _any_null("has_customer", "has_staff"),
)
UNRESOLVED_INVENTORY = Rule(
    "DQ-06",
    "Rental cannot resolve to a film or store via inventory",
    lambda: _any_null("has_film", "has_store"),
)
DUPLICATE_EMAIL = Rule(
    "DQ-07",
    "Duplicate email found among active customers",
    lambda: F.col("occurrences") > 1,
)
NONPOSITIVE_RATE = Rule(
    "DQ-08", "Film rental_rate is zero or negative", lambda: F.col("rental_rate") <= 0
)
INVALID_RATING = Rule("DQ-09", "Film has invalid rating value", _has_invalid_rating)
NEGATIVE_DURATION = Rule(
    "DQ-10", "rental_duration_days is negative", lambda: F.col("days_difference") < 0
)

SOURCE_RULES = (
    NULL_RENTAL_DATE,
    RETURN_BEFORE_RENTAL,
    NONPOSITIVE_PAYMENT,
    UNKNOWN_INVENTORY,
    ORPHAN_PAYMENT,
    UNRESOLVED_INVENTORY,
    DUPLICATE_EMAIL,
    NONPOSITIVE_RATE,
    INVALID_RATING,
    NEGATIVE_DURATION,
)

_DATE_RULES = (NULL_RENTAL_DATE, RETURN_BEFORE_RENTAL, NEGATIVE_DURATION)
_DATE_DETAIL_COLUMNS = ("rental_date", "return_date", "days_difference")
_INVENTORY_RULES = (UNKNOWN_INVENTORY, UNRESOLVED_INVENTORY)
_INVENTORY_DETAIL_COLUMNS = ("inventory_id", "film_id", "store_id")


def find_invalid_rental_dates(source: Source) -> DataFrame:
    """Return rentals with a null rental date, or a return that precedes it by timestamp or calendar day."""
    return find_violations(
        _with_days_difference(source["rental"]),
        _DATE_RULES,
        ["rental_id", *_DATE_DETAIL_COLUMNS],
    )


def find_unresolved_rentals(source: Source) -> DataFrame:
    """Return rentals whose inventory item is missing or doesn't resolve to a film and a store."""
    return find_violations(
        _rentals_with_inventory(source),
        _INVENTORY_RULES,
        ["rental_id", *_INVENTORY_DETAIL_COLUMNS],
    )


def faulty_rentals(source: Source) -> DataFrame:
    """Run the ``find_invalid_rental_dates`` and ``find_unresolved_rentals`` checks in a single pass."""
    rentals = _with_days_difference(_rentals_with_inventory(source))
    return find_violations(
        rentals,
        _DATE_RULES + _INVENTORY_RULES,
        ["rental_id", *_DATE_DETAIL_COLUMNS, *_INVENTORY_DETAIL_COLUMNS],
    )


def _with_days_difference(rentals: DataFrame) -> DataFrame:
    return rentals.withColumn(
        "days_difference", calendar_days(F.col("rental_date"), F.col("return_date"))
    )


def _rentals_with_inventory(source: Source) -> DataFrame:
    inventory = source["inventory"].select(
        "inventory_id", "film_id", "store_id", F.lit(True).alias("has_copy")
    )
    lookups = [
        existence_lookup(source["film"], "film_id", "has_film"),
        existence_lookup(source["store"], "store_id", "has_store"),
    ]
    flagged_inventory = apply_lookups(
        inventory, lookups, spread_by="inventory_id", origin=inventory
    )
    origin = source.delivered("rental")
    return lookup(
        source["rental"],
        flagged_inventory,
        "inventory_id",
        "left",
        spread_by="rental_id",
        origin=origin,
    )


def find_nonpositive_payments(source: Source) -> DataFrame:
    """Return payments of zero or less. Duplicates are identical, so filter first and shuffle only the violations."""
    detail_columns = ["payment_id", "customer_id", "amount", "payment_date"]
    return find_violations(
        source.delivered("payment"), [NONPOSITIVE_PAYMENT], detail_columns
    ).distinct()


def customer_staff_lookups(source: Source) -> list[Link]:
    """Return the lookups that add the ``has_customer`` and ``has_staff`` flags for the orphan payment rule."""
    return [
        existence_lookup(source["staff"], "staff_id", "has_staff"),
        existence_lookup(source["customer"], "customer_id", "has_customer"),
    ]


def find_orphan_payments(source: Source) -> DataFrame:
    """Return payments whose customer or staff member doesn't exist, once each even if both are missing."""
    detail_columns = ["payment_id", "customer_id", "staff_id"]
    return find_violations(
        _payments_with_customer_and_staff(source), [ORPHAN_PAYMENT], detail_columns
    ).distinct()


def faulty_payments(source: Source) -> DataFrame:
    """Run the ``find_nonpositive_payments`` and ``find_orphan_payments`` checks in a single pass."""
    detail_columns = ["payment_id", "customer_id", "staff_id", "amount", "payment_date"]
    return find_violations(
        _payments_with_customer_and_staff(source),
        [NONPOSITIVE_PAYMENT, ORPHAN_PAYMENT],
        detail_columns,
    ).distinct()


def _payments_with_customer_and_staff(source: Source) -> DataFrame:
    payments = source.delivered("payment")
    return apply_lookups(
        payments,
        customer_staff_lookups(source),
        spread_by="payment_id",
        origin=payments,
    )


def shared_emails(source: Source) -> DataFrame:
    """Find duplicate emails among active customers, ignoring case and accents. Report each group's minimum value."""
    active_customers = source["customer"].filter(
        (F.col("active") == 1) & F.col("email").isNotNull()
    )
    email_counts = active_customers.groupBy(fold(F.col("email")).alias("folded")).agg(
        F.min("email").alias("email"), F.count("*").alias("occurrences")
    )
    return find_violations(email_counts, [DUPLICATE_EMAIL], ["email", "occurrences"])


def invalid_films(source: Source) -> DataFrame:
    """Return films with a nonpositive rental rate, or a null or invalid rating."""
    detail_columns = ["film_id", "title", "rental_rate", "rating"]
    return find_violations(
        source["film"], [NONPOSITIVE_RATE, INVALID_RATING], detail_columns
    )


SOURCE_CHECKS = (faulty_rentals, faulty_payments, shared_emails, invalid_films)


def audit_source(source: Source, audit: Warehouse) -> DataFrame:
    """Write the violations of all ten rules to ``audit``, and return ``violations`` and ``status`` per rule."""
    violations_by_check = dict(
        map_concurrently(lambda check: (check.__name__, check(source)), SOURCE_CHECKS)
    )
    audit.replace(violations_by_check)
    counts = count_violations(
        [audit[name] for name in violations_by_check], SOURCE_RULES
    )
    return counts.withColumn("status", verdict(F.col("violations") == 0)).orderBy(
        "rule_id"
    )
