"""Aggregation and ranking helpers shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import cents_total, money_total, total
from reelmart.operators.frames import top_n
from reelmart.star.model import Star
from reelmart.star.schema import natural_id, surrogate_key


def rentals_by(star: Star, key: str) -> DataFrame:
    """Compute ``total_rentals`` from the rental fact, grouped by ``key``."""
    rentals = star.select("fact_rental", key, "rental_count")
    return rentals.groupBy(key).agg(F.sum("rental_count").alias("total_rentals"))


def revenue_by(star: Star, key: str) -> DataFrame:
    """Compute ``total_revenue`` and ``total_payments`` from the payment fact, grouped by ``key``."""
    return sum_payments(star.select("fact_payment", key, "payment_amount"), key)


def sum_payments(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``total_revenue`` and ``total_payments`` from the given payment fact rows, grouped by ``keys``."""
    return payments.groupBy(*keys).agg(
        cents_total("payment_amount").alias("total_revenue"),
        F.count("*").alias("total_payments"),
    )


def payment_rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the output of ``sum_payments`` to a coarser grain."""
    return [
        money_total("total_revenue").alias("total_revenue"),
        total("total_payments").alias("total_payments"),
    ]


def top_members(
    star: Star,
    dimension: str,
    attributes: list[str],
    totals: DataFrame,
    measure: str,
    limit: int,
) -> DataFrame:
    """Return the top dimension members by ``measure`` with their attributes and totals, breaking ties by lowest id.

    Ranking needs only the keys. The wide attribute columns are joined to the top rows only, so they are never shuffled.
    """
    key = surrogate_key(dimension)
    id_column = natural_id(dimension)
    top_totals = top_n(
        totals.join(star.select(dimension, key, id_column), key),
        limit,
        measure,
        id_column,
    )
    enriched = star.select(dimension, key, *attributes).join(
        F.broadcast(top_totals), key
    )
    measures = [column for column in totals.columns if column != key]
    return top_n(
        enriched.select(id_column, *attributes, *measures), limit, measure, id_column
    )
