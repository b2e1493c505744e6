"""Compare a stored star schema with a fresh build row by row to detect drift that matching totals can hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.operators.frames import union_by_name
from reelmart.operators.key_sets import KeySet
from reelmart.operators.lookup import lookup
from reelmart.sources.source import Source
from reelmart.star import facts
from reelmart.star.build import StarBuilder
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT, Rules
from reelmart.star.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACTS,
    TABLES,
    natural_id,
    primary_key,
    subject,
    surrogate_key,
)
from reelmart.storage.scratch import materialize

MISSING = "missing"
OBSOLETE = "obsolete"
CHANGED = "changed"

_DIMENSION_BY_KEY = {
    surrogate_key(name): name for name in DIMENSIONS if name != DIM_DATE.name
}


def find_drifted_rows(
    source: Source, stored: Star, rules: Rules = DEFAULT
) -> DataFrame:
    """Return the rows that differ between the stored star schema and a rebuild from the current source, if any.

    Rows are identified by ``table_name``, the natural key ``row_id`` and, for bridges, the category or actor
    ``member_id``. ``difference`` is missing, obsolete or changed, and ``changed_columns`` names the changed columns.
    Surrogate keys are resolved to natural keys before comparing, so reassigned keys don't count as drift.
    """
    expected = StarBuilder(
        source.reduced_once(materialize, *map(subject, FACTS)), rules, numbered=False
    )
    customer_ids = KeySet(
        materialize(expected.select("dim_customer", "customer_id"), "customer-ids"),
        materialize,
    )

    def compare_table(name: str) -> DataFrame:
        expected_df = (
            _build_expected_facts(expected, name, customer_ids)
            if name in FACTS
            else expected[name]
        )
        return _diff_rows(name, _with_natural_ids(stored, name), expected_df)

    return union_by_name(map_concurrently(compare_table, TABLES))


def _build_expected_facts(
    star: StarBuilder, name: str, customer_ids: KeySet
) -> DataFrame:
    """Build a fact with natural keys. It needs no customer attributes, so a filter can replace that large join."""
    table = subject(name)
    source = star.source
    rules = star.rules
    if not customer_ids.fits_broadcast:
        return star[name]
    df = customer_ids.among(source[table]).withColumn(
        "customer_key", F.col("customer_id")
    )
    if name == "fact_rental":
        build_fact, lookups = facts.rental_facts, facts.rental_lookups(source, star)
    else:
        build_fact, lookups = facts.payment_facts, facts.payment_lookups(
            source, star, rules
        )
    remaining_lookups = [spec for spec in lookups if spec.key != "customer_id"]
    return build_fact(
        source.with_delivery(table, source.delivered(table), df),
        remaining_lookups,
        rules,
    )


def _with_natural_ids(star: Star, name: str) -> DataFrame:
    df = origin = star[name]
    for key in filter(_DIMENSION_BY_KEY.__contains__, origin.columns):
        dimension = _DIMENSION_BY_KEY[key]
        if dimension != name:
            key_mapping = star.select(dimension, key, natural_id(dimension))
            spread_key = next(column for column in primary_key(name) if column != key)
            df = lookup(
                df, key_mapping, key, "left", spread_by=spread_key, origin=origin
            )
        df = df.withColumn(key, F.col(natural_id(dimension)))
    return df


def _diff_rows(name: str, stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    column_types, (row_id, member_id, *_) = TABLES[name].columns, (
        *primary_key(name),
        "0",
    )
    columns = sorted(
        (column for column in column_types if column not in (row_id, member_id)),
        key=column_types.get,
    )

    # Minimize shuffle size by keeping columns flat and grouped by type, and including the ids only once.
    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        join_keys = f"bigint({row_id}) AS row_id", f"bigint({member_id}) AS member_id"
        return df.selectExpr(
            *join_keys,
            f"true AS {prefix}",
            *(f"{column} AS {prefix}_{column}" for column in columns),
        )

    difference = (
        F.when(F.isnull("stored"), MISSING)
        .when(F.isnull("fresh"), OBSOLETE)
        .otherwise(CHANGED)
    )
    equality_checks = {
        column: f"stored_{column} <=> fresh_{column}" for column in sorted(columns)
    }
    changed_columns = (
        F.when(~F.expr(is_equal), column)
        for column, is_equal in equality_checks.items()
    )
    joined_df = add_prefix(stored_df, "stored").join(
        add_prefix(expected_df, "fresh"), ["row_id", "member_id"], "full"
    )
    return joined_df.filter(
        ~F.expr(" AND ".join(["stored <=> fresh", *equality_checks.values()]))
    ).select(
        F.lit(name).alias("table_name"),
        "row_id",
        "member_id",
        difference.alias("difference"),
        F.when(difference == CHANGED, F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
