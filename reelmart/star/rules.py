"""Default and strict load rules. Both produce the same schema but differ in cleaning, null handling and filtering."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from reelmart.functions.dates import calendar_days, elapsed_days
from reelmart.functions.text import (
    Cleaner,
    capitalize_first,
    strip_white_space,
    title_case,
    trim_spaces,
    unchanged,
)
from reelmart.star.schema import INACTIVE

UNKNOWN = "Unknown"
UNRATED = "Unrated"


@dataclass(frozen=True)
class Rules:
    """Settings that control how a load handles dirty or incomplete source data.

    Attributes:
        clean_name: Normalizes film titles and the first and last names of customers and staff.
        clean_actor_name: Normalizes the first and last names of actors.
        clean_text: Normalizes emails, address lines, and the names of places, languages and categories.
        placeholders: Fill values for null attributes, keyed by dimension and column.
        unclear_status: The status to assign when the active flag is neither 1 nor 0.
        parents_required: Drop dimension rows with no matching address, city, country, language or manager.
        gap_free_calendar: Populate the date dimension with the full date range, not only dates with transactions.
        days_kept: Computes the rental duration in days from the rental and return timestamps.
        late_flag_awaits_return: Leave the late flag null for unreturned rentals, and treat returned rentals
            with an unknown duration as zero days overdue.
        payments_follow_copy: Attribute a payment to the store that owns the rented inventory item. If false, use
            the home store of the staff member who processed it, and drop the payment if there is none.
    """

    name: str
    clean_name: Cleaner
    clean_actor_name: Cleaner
    clean_text: Cleaner
    placeholders: dict[str, dict[str, str]]
    unclear_status: str | None
    parents_required: bool
    gap_free_calendar: bool
    days_kept: Callable[[Column, Column], Column]
    late_flag_awaits_return: bool
    payments_follow_copy: bool


def _strip_and_title_case(text: Column) -> Column:
    return title_case(strip_white_space(text))


def _trim_and_capitalize(text: Column) -> Column:
    return capitalize_first(trim_spaces(text))


DEFAULT = Rules(
    name="default",
    clean_name=_strip_and_title_case,
    clean_actor_name=_strip_and_title_case,
    clean_text=unchanged,
    placeholders={
        "dim_customer": {
            "email": "unknown@unknown.com",
            "address": UNKNOWN,
            "district": UNKNOWN,
            "city": UNKNOWN,
            "country": UNKNOWN,
        },
        "dim_film": {
            "description": "",
            "language": UNKNOWN,
            "rating": UNRATED,
            "special_features": "",
        },
        "dim_store": {"city": UNKNOWN, "country": UNKNOWN},
        "dim_staff": {"email": "unknown@unknown.com"},
    },
    unclear_status=None,
    parents_required=False,
    gap_free_calendar=False,
    days_kept=elapsed_days,
    late_flag_awaits_return=False,
    payments_follow_copy=True,
)

STRICT = Rules(
    name="strict",
    clean_name=trim_spaces,
    clean_actor_name=_trim_and_capitalize,
    clean_text=trim_spaces,
    placeholders={"dim_customer": {"email": "N/A"}, "dim_staff": {"email": "N/A"}},
    unclear_status=INACTIVE,
    parents_required=True,
    gap_free_calendar=True,
    days_kept=calendar_days,
    late_flag_awaits_return=True,
    payments_follow_copy=False,
)

RULE_SETS = {rules.name: rules for rules in (DEFAULT, STRICT)}
