"""Tests for data profiling, quality rules, contracts and reconciliation."""

import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelmart.plans.steps import build_tables
from reelmart.quality import queries, warehouse_rules
from reelmart.quality.constraints import constraint_violations
from reelmart.quality.contracts import ContractError, enforce_contracts
from reelmart.quality.reconciliation import reconcile
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import TABLES
from reelmart.storage.scratch import materialize
from tests import shop
from tests.helpers import collect_by_key, run_reference_query, collect_tuples

QUERIES_WITH_TYPE_NAMES = {
    queries.source_column_profile: "source_column_counts",
    queries.validation_column_report: "column_verdicts",
}


def test_source_rules_pass_on_clean_data_and_fail_on_dirty_data(
    spark, warehouse, clean_shop, odd_shop
):
    clean_audit_df = queries.source_quality_audit(spark, clean_shop, warehouse)
    assert set(collect_tuples(clean_audit_df, "violations", "status")) == {(0, "PASS")}
    assert set(
        collect_tuples(
            queries.source_quality_audit(spark, odd_shop, warehouse), "status"
        )
    ) == {("FAIL",)}
    assert collect_tuples(
        warehouse["shared_emails"], "rule_id", "email", "occurrences"
    ) == [("DQ-07", "ana@example.org", 2)]
    film_violations = set(
        collect_tuples(warehouse["invalid_films"], "rule_id", "film_id")
    )
    assert film_violations == {("DQ-08", 3), ("DQ-08", 4), ("DQ-09", 3), ("DQ-09", 5)}
    assert collect_tuples(
        warehouse["faulty_rentals"].filter("rule_id = 'DQ-10'"),
        "rental_id",
        "days_difference",
    ) == [(6, -2)]


def test_source_profile_writes_preview_tables(spark, warehouse, odd_shop):
    queries.source_profile(spark, odd_shop, warehouse)
    assert collect_tuples(warehouse["rentals_preview"], "rental_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (3,),
    ]
    assert collect_tuples(warehouse["payments_preview"], "payment_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_customers_match_transitively_on_non_blank_email_or_address(spark, tmp_path):
    # The email addresses are synthetic.
    customers = [
        shop.customer(9, email="José@example.org", address=1),
        shop.customer(7, email="JOSE@example.org", address=shop.MISSING_ID),
        shop.customer(8, email=None, address=shop.MISSING_ID, active=0),
        shop.customer(1, email="jose@example.org ", address=None),
        shop.customer(2, email="", address=None),
        shop.customer(3, email="jose@example.org", address=1),
        shop.customer(3, email="", address=None, seen="2024-02-01"),
    ]
    groups_df = queries.duplicate_customer_groups(
        spark, shop.write(tmp_path, rental_customers=customers)
    )
    assert sorted(collect_tuples(groups_df)) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (7, 7, 3),
        (8, 7, 3),
        (9, 7, 3),
    ]


def test_duplicate_customer_groups_match_brute_force(spark, extracts):
    customers = (
        run_reference_query("current_customers", extracts)
        .select("customer_id, address_id, email")
        .fetchall()
    )
    groups = {customer_id: {customer_id} for customer_id, _, _ in customers}
    first_customer_by_key = {}
    for customer_id, address_id, email in customers:
        normalized_email = unicodedata.normalize("NFD", (email or "").lower())
        for match_key in {
            address_id,
            "".join(c for c in normalized_email if not unicodedata.combining(c)),
        } - {None, ""}:
            merged = (
                groups[customer_id]
                | groups[first_customer_by_key.setdefault(match_key, customer_id)]
            )
            groups.update(dict.fromkeys(merged, merged))
    actual = collect_by_key(
        queries.duplicate_customer_groups(spark, extracts),
        "customer_id",
        "group_id",
        "group_size",
    )
    assert actual == {
        customer_id: (min(group), len(group)) for customer_id, group in groups.items()
    }


@pytest.fixture(scope="module")
def sound_tables(spark, clean_shop):
    return build_tables(
        Source.from_extracts(spark, clean_shop), DEFAULT, TABLES, materialize
    )


@pytest.fixture(scope="module")
def damaged_star(sound_tables) -> Star:
    """Inject a missing film, a duplicate actor, invalid statuses, negative overdue days and a one-cent shortfall."""

    def update_column(table_name, column, value, condition):
        return sound_tables[table_name].withColumn(
            column, F.when(F.expr(condition), value).otherwise(F.col(column))
        )

    corrupted_tables = {
        "dim_film": sound_tables["dim_film"].filter("film_key != 1"),
        "dim_actor": sound_tables["dim_actor"].union(sound_tables["dim_actor"]),
        "dim_customer": update_column(
            "dim_customer", "active_status", "ÁCTIVE", "true"
        ),
        "dim_staff": update_column(
            "dim_staff", "active_status", "Paused", "staff_key = 2"
        ),
        "fact_rental": update_column(
            "fact_rental", "days_overdue", -2, "rental_id = 3"
        ),
        "fact_payment": update_column(
            "fact_payment", "payment_amount", Decimal("1.99"), "payment_id = 1"
        ),
    }
    return Star(sound_tables | corrupted_tables)


def test_warehouse_rules_detect_invalid_values(sound_tables, damaged_star):
    assert warehouse_rules.violations(Star(sound_tables)).collect() == []
    assert sorted(collect_tuples(warehouse_rules.violations(damaged_star))) == [
        ("DQ-13b", 1, "1"),
        ("DQ-13b", 2, "1"),
        ("DQ-13b", 3, "1"),
        ("DQ-14b", 2, "Paused"),
        ("DQ-15", 3, "-2"),
    ]


def test_warehouse_audit_counts_violations_and_writes_invalid_rows(
    spark, warehouse, clean_shop, damaged_star
):
    summary_df = warehouse_rules.audit_warehouse(
        Source.from_extracts(spark, clean_shop), damaged_star, warehouse
    )
    failed_rules = collect_by_key(
        summary_df.filter("status = 'FAIL'"), "rule_id", "rows_checked", "finding"
    )
    assert failed_rules == {
        "DQ-12": (2, Decimal("0.01")),
        "DQ-13b": (3, 3),
        "DQ-14b": (2, 1),
        "DQ-15": (3, 1),
    }
    assert collect_tuples(warehouse["dim_staff_violations"], "full_name") == [
        ("Kim Roy",)
    ]


def test_detects_key_and_size_constraint_violations(damaged_star):
    assert set(
        collect_tuples(constraint_violations(damaged_star).filter("violations > 0"))
    ) == {
        ("dim_actor", "actor_key", "unique_key", 1),
        ("dim_actor", "actor_id", "unique_key", 1),
        ("bridge_film_actor", "film_key", "foreign_key", 1),
        ("bridge_film_category", "film_key", "foreign_key", 2),
        ("fact_rental", "film_key", "foreign_key", 3),
        ("dim_date", "day_name", "size", 1),
    }


def test_enforce_contracts_reports_failed_check_in_error(sound_tables, damaged_star):
    enforce_contracts(Star(sound_tables))
    with pytest.raises(ContractError, match=r"dim_staff.active_status value \(1\)"):
        enforce_contracts(damaged_star)


def test_one_cent_difference_fails_reconciliation(spark, clean_shop, damaged_star):
    checks = collect_by_key(
        reconcile(Source.from_extracts(spark, clean_shop), damaged_star),
        "check_name",
        "status",
    )
    assert checks == {
        "Total Rentals": "✓ PASS",
        "Total Payments": "✓ PASS",
        "Payment Amount Match": "✗ FAIL",
    }
