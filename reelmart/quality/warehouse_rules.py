"""The five data quality rules run on the persisted warehouse after a load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY_TOTAL, verdict
from reelmart.functions.text import fold
from reelmart.operators.frames import literal_rows, union_by_name
from reelmart.operators.lookup import apply_lookups, existence_lookup
from reelmart.operators.profiling import count_rows_by_table
from reelmart.operators.rules import Rule, find_violations, count_violations
from reelmart.quality.reconciliation import fact_totals
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.schema import ACTIVE, FACT_DIMENSIONS, INACTIVE, surrogate_key
from reelmart.storage.warehouse import Warehouse

ROW_COUNT_RULE = "DQ-11"
PAYMENT_TOTAL_RULE = "DQ-12"


def _orphan_key_rule(rule_id: str, dimension: str) -> Rule:
    return Rule(
        rule_id,
        f"Orphan {surrogate_key(dimension)} in fact_rental",
        lambda: F.col(f"in_{dimension}").isNull(),
    )


def _status_rule(rule_id: str, dimension: str) -> Rule:
    def is_invalid() -> Column:
        return ~fold(F.col("active_status")).isin(ACTIVE.lower(), INACTIVE.lower())

    return Rule(rule_id, f"Invalid active_status in {dimension}", is_invalid)


ORPHAN_KEY_RULES = {
    name: _orphan_key_rule(f"DQ-13{suffix}", name)
    for suffix, name in zip("abcd", FACT_DIMENSIONS)
}
STATUS_RULES = {
    name: _status_rule(f"DQ-14{suffix}", name)
    for suffix, name in zip("ab", ("dim_customer", "dim_staff"))
}
NEGATIVE_OVERDUE = Rule(
    "DQ-15",
    "days_overdue is negative in fact_rental",
    lambda: F.col("days_overdue") < 0,
)

ROW_RULES = {
    "fact_rental": (*ORPHAN_KEY_RULES.values(), NEGATIVE_OVERDUE),
    **{name: (rule,) for name, rule in STATUS_RULES.items()},
}


def find_invalid_rental_facts(star: Star) -> DataFrame:
    """Find rental facts with an orphan dimension key or negative days overdue, in one pass over the fact table."""
    keys = [surrogate_key(name) for name in FACT_DIMENSIONS]
    detail_columns = [
        "rental_id",
        *keys,
        "actual_duration_days",
        "expected_duration_days",
        "days_overdue",
    ]
    lookups = [
        existence_lookup(star.select(name, key), key, f"in_{name}")
        for name, key in zip(FACT_DIMENSIONS, keys)
    ]
    rentals = star.select("fact_rental", *detail_columns)
    flagged_rentals = apply_lookups(
        rentals, lookups, spread_by="rental_id", origin=star.stored.get("fact_rental")
    )
    return find_violations(flagged_rentals, ROW_RULES["fact_rental"], detail_columns)


def find_invalid_statuses(star: Star, dimension: str) -> DataFrame:
    """Return dimension rows whose non-null status is neither active nor inactive, ignoring case and accents."""
    detail_columns = [surrogate_key(dimension), "full_name", "active_status"]
    return find_violations(
        star.select(dimension, *detail_columns), ROW_RULES[dimension], detail_columns
    )


def find_row_violations(star: Star) -> dict[str, DataFrame]:
    """Return the violations of the row-level rules, keyed by table name."""
    return {"fact_rental": find_invalid_rental_facts(star)} | {
        name: find_invalid_statuses(star, name) for name in STATUS_RULES
    }


def violations(star: Star) -> DataFrame:
    """Union the violations of all tables into one schema: ``rule_id``, ``row_id``, and ``bad_value`` as a string."""
    rule_id = F.col("rule_id")
    orphan_keys = (
        F.when(rule_id == rule.rule_id, F.col(surrogate_key(name)))
        for name, rule in ORPHAN_KEY_RULES.items()
    )
    projections = {
        "fact_rental": ("rental_id", F.coalesce(*orphan_keys, "days_overdue"))
    } | {name: (surrogate_key(name), F.col("active_status")) for name in STATUS_RULES}
    violations_by_table = find_row_violations(star)
    return union_by_name(
        violations_by_table[name].select(
            rule_id,
            F.col(row_id).alias("row_id"),
            bad_value.cast("string").alias("bad_value"),
        )
        for name, (row_id, bad_value) in projections.items()
    )


def audit_warehouse(source: Source, star: Star, audit: Warehouse) -> DataFrame:
    """Write the violations to ``audit``, and return ``rows_checked``, ``finding`` and ``status`` per rule.

    ``finding`` is the difference from the source for the two reconciliation rules, and the violation count otherwise.
    """
    audit.replace(
        {f"{name}_violations": df for name, df in find_row_violations(star).items()}
    )
    rules = [rule for table_rules in ROW_RULES.values() for rule in table_rules]
    rule_table_pairs = [
        (rule.rule_id, name)
        for name, table_rules in ROW_RULES.items()
        for rule in table_rules
    ]
    row_level_results = (
        count_violations([audit[f"{name}_violations"] for name in ROW_RULES], rules)
        .join(
            literal_rows(
                audit.spark, rule_table_pairs, rule_id="string", table_name="string"
            ),
            "rule_id",
        )
        .join(
            count_rows_by_table({name: star[name] for name in ROW_RULES}), "table_name"
        )
        .select("rule_id", "row_count", F.col("violations").cast(MONEY_TOTAL))
    )
    is_rental_fact = F.col("table_name") == "fact_rental"
    row_count_diff = F.col("source_count") - F.col("stored_count")
    amount_diff = F.col("source_amount") - F.col("stored_amount")
    reconciliation_results = fact_totals(source, star).select(
        F.when(is_rental_fact, ROW_COUNT_RULE).otherwise(PAYMENT_TOTAL_RULE),
        "stored_count",
        F.when(is_rental_fact, row_count_diff).otherwise(amount_diff).cast(MONEY_TOTAL),
    )
    results = reconciliation_results.union(row_level_results).toDF(
        "rule_id", "rows_checked", "finding"
    )
    return results.withColumn("status", verdict(F.col("finding") == 0)).orderBy(
        "rule_id"
    )
