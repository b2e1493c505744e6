"""Members of the six dimensions sourced from operational tables, before surrogate keys are assigned.

Text is cleaned after the joins, and only for the requested columns, so a report that returns ten members
only title-cases ten names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.quoting import literal
from reelmart.functions.text import decode, full_name
from reelmart.operators.lookup import Link, apply_lookups, lookup
from reelmart.sources.source import Source
from reelmart.star.rules import Rules
from reelmart.star.schema import (
    ACTIVE,
    ADDRESS_COLUMNS,
    INACTIVE,
    TABLES,
    natural_id,
    subject,
    surrogate_key,
)


def build_dimension_members(
    source: Source, dimension: str, rules: Rules, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per dimension member with its natural id and attributes, optionally limited to ``columns``."""
    if columns is None:
        columns = [
            column
            for column in TABLES[dimension].columns
            if column != surrogate_key(dimension)
        ]
    table = subject(dimension)
    placeholders = rules.placeholders.get(dimension, {})
    lookups = _links(source, dimension, rules)
    df = apply_lookups(
        source[table],
        lookups,
        columns,
        spread_by=natural_id(dimension),
        origin=source.delivered(table),
    )
    derived = {
        column: expr
        for column in columns
        if (expr := _attribute_expression(dimension, column, rules)) is not None
    }

    def fill_null_expr(column: str) -> str:
        return (
            f"coalesce({column}, {literal(placeholders[column])}) AS {column}"
            if column in placeholders
            else column
        )

    return df.withColumns(derived).selectExpr(*map(fill_null_expr, columns))


def _attribute_expression(dimension: str, column: str, rules: Rules) -> Column | None:
    """Return the expression deriving a column from the source table and its parents, or None if it is copied as is."""
    match column:
        case "full_name" | "manager_full_name":
            return full_name(
                rules.clean_actor_name if dimension == "dim_actor" else rules.clean_name
            )
        case "title":
            return rules.clean_name(F.col(column))
        case (
            "email"
            | "address"
            | "address2"
            | "district"
            | "city"
            | "country"
            | "language"
            | "original_language"
        ):
            return rules.clean_text(F.col(column))
        case "category_name":
            return rules.clean_text(F.col("name"))
        case "active_status":
            return decode(
                F.col("active"), {1: ACTIVE, 0: INACTIVE}, rules.unclear_status
            )
        case "customer_since":
            return F.col("create_date").cast("date")
        case "rental_duration_days":
            return F.col("rental_duration")
        case "length_minutes":
            return F.col("length")
    return None


def _links(source: Source, dimension: str, rules: Rules) -> list[Link]:
    """Return lookups for the parent tables that are denormalized into a dimension."""
    required = rules.parents_required

    def language_lookup(role: str, is_required: bool) -> Link:
        def select_languages() -> DataFrame:
            return (
                source["language"]
                .select("language_id", "name")
                .toDF(f"{role}_id", role)
            )

        return Link(f"{role}_id", select_languages, [role], is_required)

    def select_managers() -> DataFrame:
        return source["staff"].select(
            F.col("staff_id").alias("manager_staff_id"), "first_name", "last_name"
        )

    address_lookup = Link(
        "address_id",
        lambda: _denormalize_addresses(source, required),
        ADDRESS_COLUMNS,
        required,
    )
    return {
        "dim_customer": [address_lookup],
        "dim_film": [
            language_lookup("language", required),
            language_lookup("original_language", False),
        ],
        "dim_store": [
            Link("manager_staff_id", select_managers, ["manager_full_name"], required),
            address_lookup,
        ],
    }.get(dimension, [])


def _denormalize_addresses(source: Source, parents_required: bool) -> DataFrame:
    """Add city and country to each address. The two lookup tables are joined first, so addresses are joined once."""
    how = "inner" if parents_required else "left"
    cities = source["city"]
    addresses = source["address"]
    cities_with_country = lookup(
        cities, source["country"], "country_id", how, spread_by="city_id", origin=cities
    )
    return lookup(
        addresses,
        cities_with_country,
        "city_id",
        how,
        spread_by="address_id",
        origin=addresses,
    )
