"""The two fact tables and two bridge tables: source rows with their natural ids replaced by surrogate keys.

A fact is built in two steps: lookups are prepared from the dimensions, then applied to the source rows. This lets
a streaming job prepare the lookups once and reuse them for every micro-batch.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key
from reelmart.functions.measures import excess_over, flag
from reelmart.operators.lookup import Link, apply_lookups, lookup
from reelmart.operators.sizes import is_broadcastable
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT, Rules
from reelmart.star.schema import (
    FACT_PAYMENT,
    FACT_RENTAL,
    NOT_RETURNED_KEY,
    natural_id,
    subject,
    surrogate_key,
)

PAYMENT_COLUMNS = tuple(FACT_PAYMENT.columns)


def build_bridge(source: Source, star: Star, name: str) -> DataFrame:
    """Return the distinct film-category or film-actor key pairs where both members exist in their dimensions."""
    table = subject(name)
    other_dim = f"dim_{subject(table)}"
    raw_df = source.delivered(table)
    film_keys = _keys(star, "dim_film")
    other_keys = _keys(star, other_dim)
    pairs = lookup(
        source[table],
        film_keys,
        "film_id",
        "inner",
        spread_by=natural_id(other_dim),
        origin=raw_df,
    )
    pairs = lookup(
        pairs,
        other_keys,
        natural_id(other_dim),
        "inner",
        spread_by="film_key",
        origin=raw_df,
    )
    return pairs.select("film_key", surrogate_key(other_dim))


def rental_lookups(
    source: Source, star: Star, by_film: DataFrame | None = None
) -> list[Link]:
    """Return the lookups a rental must match to be loaded: inventory (with film and store), customer and staff.

    ``by_film`` is an extra table to join on ``film_key``. If small, it is broadcast separately, because joining it to
    inventory could multiply its size. If large, it is pre-joined to inventory, which saves a shuffle of the rentals.
    """
    if by_film is not None and is_broadcastable(by_film):
        return [
            *rental_lookups(source, star),
            Link("film_key", lambda: by_film, required=True),
        ]

    def build_inventory_table() -> DataFrame:
        film_lookup = _surrogate_key_lookup(
            star, "dim_film", "rental_duration_days", required=True
        )
        df = _resolve_inventory(
            source,
            [film_lookup, _surrogate_key_lookup(star, "dim_store", required=True)],
        )
        return (
            df
            if by_film is None
            else lookup(df, by_film, "film_key", "inner", spread_by="inventory_id")
        )

    return [
        _surrogate_key_lookup(star, "dim_staff", required=True),
        Link("inventory_id", build_inventory_table, required=True),
        _surrogate_key_lookup(star, "dim_customer", required=True),
    ]


def resolve_rentals(source: Source, links: Sequence[Link], rules: Rules) -> DataFrame:
    """Return the latest version of each rental that matches the required lookups, with source and fact columns."""
    rental_date = F.col("rental_date")
    return_date = F.col("return_date")
    # Derive date keys and durations before the joins, as they are much smaller to shuffle than timestamps.
    dated_rentals = source["rental"].withColumns(
        {
            "date_key_rental": date_key(rental_date),
            "date_key_return": F.coalesce(
                date_key(return_date), F.lit(NOT_RETURNED_KEY)
            ),
            "actual_duration_days": rules.days_kept(rental_date, return_date),
            "is_returned": flag(return_date.isNotNull()),
        }
    )
    rentals = apply_lookups(
        dated_rentals, links, spread_by="rental_id", origin=source.delivered("rental")
    )
    rentals = rentals.withColumns(
        {
            "expected_duration_days": F.col("rental_duration_days"),
            "rental_count": F.lit(1),
        }
    )
    return rentals.withColumns(_late_return_columns(rules))


def rental_facts(source: Source, links: Sequence[Link], rules: Rules) -> DataFrame:
    """Build the rental fact rows."""
    return resolve_rentals(source, links, rules).selectExpr(*FACT_RENTAL.columns)


def payment_lookups(
    source: Source, star: Star, rules: Rules, columns: Sequence[str] = PAYMENT_COLUMNS
) -> list[Link]:
    """Return the lookups needed to build the given ``columns`` of the payment fact."""
    home_store_required = not rules.payments_follow_copy

    def build_staff_table() -> DataFrame:
        staff = _keys(star, "dim_staff", "store_id")
        store_lookup = _surrogate_key_lookup(
            star, "dim_store", required=home_store_required
        )
        origin = star.stored.get("dim_staff", source["staff"])
        staff_with_store = apply_lookups(
            staff, [store_lookup], columns, spread_by="staff_id", origin=origin
        )
        return staff_with_store.drop("store_id").withColumnRenamed(
            "store_key", "home_store_key"
        )

    def build_rental_table() -> DataFrame:
        inventory = _resolve_inventory(
            source,
            [
                _surrogate_key_lookup(star, "dim_film"),
                _surrogate_key_lookup(star, "dim_store"),
            ],
            columns,
        )
        rentals = source["rental"].select("rental_id", "inventory_id")
        raw_df = source.delivered("rental")
        joined = lookup(
            rentals,
            inventory,
            "inventory_id",
            "inner",
            spread_by="rental_id",
            origin=raw_df,
        )
        return joined.drop("inventory_id", "film_id")

    if rules.payments_follow_copy:
        rental_lookup = Link("rental_id", build_rental_table, ["film_key", "store_key"])
    else:
        rental_lookup = Link(
            "rental_id",
            lambda: star.select("fact_rental", "rental_id", "film_key"),
            ["film_key"],
        )
    return [
        Link(
            "staff_id",
            build_staff_table,
            ["staff_key", "store_key"],
            home_store_required,
        ),
        _surrogate_key_lookup(star, "dim_customer", required=True),
        rental_lookup,
    ]


def payment_facts(
    source: Source,
    links: Sequence[Link],
    rules: Rules,
    columns: Sequence[str] = PAYMENT_COLUMNS,
) -> DataFrame:
    """Build the payment fact rows, optionally limited to ``columns``."""
    dated_payments = source["payment"].withColumn(
        "date_key", date_key(F.col("payment_date"))
    )
    payments = apply_lookups(
        dated_payments,
        links,
        columns,
        spread_by="payment_id",
        origin=source.delivered("payment"),
    )
    store_key = F.col("home_store_key")
    if rules.payments_follow_copy:
        # Fall back to the home store only if the inventory store_id is null; an unmatched one leaves the key null.
        store_key = F.when(F.col("store_id").isNull(), store_key).otherwise(
            F.col("store_key")
        )
    derived = {
        "store_key": store_key,
        "payment_amount": F.col("amount"),
        "payment_count": F.lit(1),
    }
    return payments.select(
        *(
            derived[column].alias(column) if column in derived else column
            for column in columns
        )
    )


def build_lookup_tables(source: Source, star: Star) -> dict[str, DataFrame]:
    """Map each join key to its lookup table: one row per id with the columns the facts need under the default rules."""
    staff, customers, _ = payment_lookups(source, star, DEFAULT)
    inventory = _resolve_inventory(
        source,
        [
            _surrogate_key_lookup(star, "dim_film", "rental_duration_days"),
            _surrogate_key_lookup(star, "dim_store"),
        ],
    )
    return {
        staff.key: staff.table(),
        customers.key: customers.table(),
        "inventory_id": inventory,
    }


def _keys(star: Star, dimension: str, *attributes: str) -> DataFrame:
    return star.select(
        dimension, surrogate_key(dimension), natural_id(dimension), *attributes
    )


def _surrogate_key_lookup(
    star: Star, dimension: str, *attributes: str, required: bool = False
) -> Link:
    select_keys = partial(_keys, star, dimension, *attributes)
    return Link(
        natural_id(dimension), select_keys, [surrogate_key(dimension)], required
    )


def _resolve_inventory(
    source: Source, links: list[Link], columns: Sequence[str] | None = None
) -> DataFrame:
    """Resolve the film and store keys of the inventory, so that a fact needs only one join for all three."""
    inventory = source["inventory"]
    return apply_lookups(
        inventory, links, columns, spread_by="inventory_id", origin=inventory
    )


def _late_return_columns(rules: Rules) -> dict[str, Column]:
    days_overdue = excess_over(
        F.col("actual_duration_days"), F.col("expected_duration_days")
    )
    if not rules.late_flag_awaits_return:
        return {"days_overdue": days_overdue, "is_late_return": flag(days_overdue > 0)}
    is_returned = F.col("is_returned") == 1
    return {
        "days_overdue": F.when(is_returned, F.coalesce(days_overdue, F.lit(0))),
        "is_late_return": F.when(is_returned, flag(days_overdue > 0)),
    }
