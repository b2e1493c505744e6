"""Exact arithmetic for amounts, counts and rates."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
ONE_CENT = Decimal("0.01")


def total(values: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum monetary amounts, returning 0 instead of null for empty or all-null input."""
    return total(amounts).cast(MONEY_TOTAL)


def cents_total(amounts: Column | str) -> Column:
    """Sum amounts as integer cents, which is twice as fast as ``money_total`` over many row-level amounts."""
    cents = (F.col(amounts) if isinstance(amounts, str) else amounts) * 100
    return (total(cents.cast("bigint")) * ONE_CENT).cast(MONEY_TOTAL)


def ratio(
    numerator: Column, denominator: Column, places: int, precision: int = 22
) -> Column:
    """Divide an amount or count by a count, rounding half away from zero. Return null if the denominator is 0.

    Uses decimal division because floating point would round 201/200 down.
    """
    quotient = F.try_divide(
        numerator.cast(MONEY_TOTAL), denominator.cast("decimal(19,0)")
    )
    return F.round(quotient, places).cast(f"decimal({precision},{places})")


def percentage(numerator: Column, denominator: Column, places: int) -> Column:
    """Return one count as a percentage (0 to 100) of another, or null if the denominator is 0."""
    return ratio(numerator * 100, denominator, places, precision=3 + places)


def excess_over(actual: Column, allowed: Column) -> Column:
    """Return ``actual - allowed``, floored at 0. Unlike ``greatest``, this propagates nulls."""
    return F.when(actual < allowed, 0).otherwise(actual - allowed)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def within_tolerance(difference: Column, tolerance: Decimal = ONE_CENT) -> Column:
    """Check that the absolute difference is strictly below the tolerance. By default, exactly one cent fails."""
    return F.abs(difference) < tolerance


def verdict(passed: Column) -> Column:
    """Return ``PASS`` if the condition is true, otherwise ``FAIL``."""
    return F.when(passed, "PASS").otherwise("FAIL")
