"""Tests for full, strict, gated, quarantine and resumable loads, and their downstream jobs."""

from pathlib import Path

import pytest

from reelmart.definitions import load_query
from reelmart.operators.profiling import profile_tables
from reelmart.plans import audits, publishing
from reelmart.plans.full_load import warehouse_full_load, warehouse_gated_load
from reelmart.plans.quarantine_load import warehouse_quarantine_load
from reelmart.plans.resumable_load import resumable_load
from reelmart.plans.steps import store_tables
from reelmart.plans.strict_load import (
    load_dimensions_strict,
    load_facts_strict,
    warehouse_full_load_strict,
    warehouse_gated_load_strict,
)
from reelmart.quality.constraints import foreign_key_violations, find_invalid_rows
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.model import Star
from reelmart.star.rules import STRICT
from reelmart.star.schema import FACTS, TABLES
from reelmart.storage.warehouse import Warehouse
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    assert_rows_equal,
    collect_by_key,
    run_reference_query,
    run_sql,
    fail_before_publish,
    collect_tuples,
)


def assert_matches_default_star(warehouse, source_dir):
    for name in TABLES:
        assert_matches_reference(
            warehouse[name],
            "dim_date_observed" if name == "dim_date" else name,
            source_dir,
        )


def assert_matches_strict_star(warehouse, source_dir):
    for name in TABLES:
        assert_matches_reference(
            warehouse[name],
            "dim_date_calendar" if name == "dim_date" else f"{name}_strict",
            source_dir,
        )


def get_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.location.removeprefix("file:")).rglob("*")
    }


@pytest.fixture(scope="module")
def default_load(spark, tmp_path_factory, extracts):
    location = str(tmp_path_factory.mktemp("default"))
    return warehouse_full_load(spark, extracts, location), location


@pytest.fixture
def loaded(spark, default_load) -> Warehouse:
    return Warehouse(spark, default_load[1])


def test_default_load_summary_covers_all_tables(default_load, extracts):
    assert_matches_reference(
        default_load[0], "warehouse_full_load", extracts, in_order=True
    )


def test_default_load_writes_star_schema_and_audit_tables(spark, loaded, extracts):
    assert_matches_default_star(loaded, extracts)
    assert (
        spark.table(f"{loaded.database.name}.fact_rental").count()
        == loaded["fact_rental"].count()
    )
    for name, table in TABLES.items():
        assert spark.table(f"{loaded.database.name}.{name}").dtypes == list(
            table.columns.items()
        )
    assert set(loaded.area("audit")) == {
        "source_profile",
        "contract_findings",
        "fact_totals",
    }


def test_load_profiles_raw_source_rows(spark, loaded, extracts):
    source = Source.from_extracts(spark, extracts)
    profile_df = profile_tables({name: source.delivered(name) for name in source})
    assert set(collect_tuples(loaded.area("audit")["source_profile"])) == set(
        collect_tuples(profile_df)
    )


def test_rejects_mixed_rule_sets(spark, warehouse, clean_shop):
    store_tables(Source.from_extracts(spark, clean_shop), warehouse, ["dim_customer"])
    with pytest.raises(ValueError, match="dim_customer .* by the default rules"):
        load_facts_strict(spark, clean_shop, warehouse.location)
    with pytest.raises(ValueError, match="lacks fact_rental, fact_payment"):
        audits.reconciliation_summary(spark, clean_shop, warehouse.location)


def test_strict_audit_rejects_default_star(spark, loaded, extracts):
    with pytest.raises(ValueError, match="by the default rules"):
        audits.check_warehouse_constraints(spark, extracts, loaded.location)


@pytest.mark.parametrize(
    ("fact", "units"),
    [("fact_rental", "rental_count"), ("fact_payment", "payment_count")],
)
def test_unit_counts_default_to_one(loaded, fact, units):
    assert collect_tuples(
        TABLES[fact].conform(loaded[fact].drop(units)).select(units).distinct()
    ) == [(1,)]


def test_reconciliation_reads_stored_facts(spark, loaded, extracts):
    assert_matches_reference(
        audits.reconciliation_summary(spark, extracts, loaded.location),
        "reconciliation_summary",
        extracts,
    )


def test_publishing_reports_does_not_require_source_data(
    spark, loaded, extracts, tmp_path
):
    summary_df = publishing.publish_business_reports(
        spark, str(tmp_path / "absent"), loaded.location
    )
    assert_matches_reference(summary_df, "publish_business_reports", extracts)
    for name, report_df in loaded.area("reports").items():
        assert_matches_reference(report_df, name, extracts)


def test_adhoc_sql_queries_warehouse(spark, loaded, extracts):
    query = "SELECT day_name FROM dim_date WHERE date_key < 0"
    assert collect_tuples(
        publishing.adhoc_warehouse_sql(spark, extracts, loaded.location, query)
    ) == [("Not Yet Returned",)]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (audits.reconciliation_summary, "reconciliation_summary"),
        (audits.warehouse_quality_audit, "warehouse_quality_audit"),
        (audits.check_warehouse_constraints, "check_warehouse_constraints"),
        (publishing.adhoc_warehouse_sql, "rental_and_return_weekdays"),
    ],
)
def test_job_loads_required_tables_when_no_warehouse_is_given(
    spark, odd_shop, job, expected
):
    assert_matches_reference(job(spark, odd_shop), expected, odd_shop)


def test_strict_load_recreates_and_audits_warehouse(spark, warehouse, odd_shop):
    warehouse.replace({"dim_film": spark.range(3), "leftover": spark.range(3)})
    summary_df = warehouse_full_load_strict(spark, odd_shop, warehouse.location)
    assert_matches_reference(
        summary_df, "warehouse_full_load_strict", odd_shop, in_order=True
    )
    assert_matches_strict_star(warehouse, odd_shop)
    assert warehouse.database.comments() == {
        name: table.comment for name, table in TABLES.items()
    }

    audit = warehouse.area("audit")
    assert_matches_reference(audit["source_rules"], "source_quality_audit", odd_shop)
    assert_matches_reference(
        audit["warehouse_rules"], "warehouse_quality_audit", odd_shop
    )
    constraint_results = set(
        collect_tuples(
            audits.check_warehouse_constraints(spark, odd_shop, warehouse.location)
        )
    )
    assert constraint_results == set(collect_tuples(audit["constraints"]))
    assert {check for _, _, check, violations in constraint_results if violations} == {
        "not_null",
        "size",
    }


def test_strict_reports_match_strict_reference_queries(spark, warehouse, extracts):
    summary_df = publishing.publish_business_reports_strict(
        spark, extracts, warehouse.location
    )
    assert_rows_equal(
        summary_df, run_sql(load_query("strict_report_totals", strict=True), extracts)
    )
    for name, report_df in warehouse.area("reports").items():
        assert_rows_equal(report_df, run_sql(load_query(name, strict=True), extracts))


def test_strict_dimensions_and_facts_can_be_loaded_separately(
    spark, warehouse, odd_shop
):
    catalog_df = load_dimensions_strict(spark, odd_shop, warehouse.location)
    catalog_entries = collect_by_key(
        catalog_df, "table_name", "table_comment", "row_count"
    )
    expected_counts = dict(
        run_reference_query("warehouse_full_load_strict", odd_shop)
        .select("table_name, row_count")
        .fetchall()
    )
    assert catalog_entries == {
        name: (table.comment, 0 if name in FACTS else expected_counts[name])
        for name, table in TABLES.items()
    }
    for _ in range(2):
        assert_matches_reference(
            load_facts_strict(spark, odd_shop, warehouse.location),
            "load_facts_strict",
            odd_shop,
        )
    assert_matches_strict_star(warehouse, odd_shop)


def test_gated_load_publishes_tables_atomically(spark, warehouse, clean_shop, odd_shop):
    assert_matches_reference(
        warehouse_gated_load(spark, odd_shop, warehouse.location),
        "warehouse_gated_load",
        odd_shop,
    )
    findings_df = warehouse.area("audit")["contract_findings"]
    assert_matches_reference(
        findings_df.drop("row_count", "bad_rows"), "contract_violations", odd_shop
    )
    assert not any(
        TABLES.keys() & path.parts for path in get_file_mtimes(warehouse)
    ), "a refused load leaves no files"

    with fail_before_publish("fact_payment"), pytest.raises(InterruptedError):
        warehouse_gated_load(spark, clean_shop, warehouse.location)
    assert all(df.isEmpty() for df in warehouse.values())

    summary_df = warehouse_gated_load(spark, clean_shop, warehouse.location)
    assert_matches_reference(summary_df, "warehouse_gated_load", clean_shop)
    assert summary_df.first().published
    assert_matches_default_star(warehouse, clean_shop)


def test_strict_gated_load_rejects_overlong_email_and_leaves_tables_unchanged(
    spark, warehouse, clean_shop, tmp_path
):
    assert (
        warehouse_gated_load_strict(spark, clean_shop, warehouse.location)
        .first()
        .published
    )
    initial_files = {name: df.inputFiles() for name, df in warehouse.items()}

    customer_rows = [
        *shop.CLEAN_DATASET["rental_customers"],
        shop.customer(2, email="x" * 51),
    ]
    summary_df = warehouse_gated_load_strict(
        spark, shop.write(tmp_path, rental_customers=customer_rows), warehouse.location
    )
    assert collect_tuples(summary_df.filter("bad_rows > 0 OR published")) == [
        ("dim_customer", 2, 1, 1, False)
    ]
    assert collect_by_key(
        warehouse.area("audit")["refused_dim_customer"], "customer_id", "broken"
    ) == {2: ["email:size"]}
    assert {name: df.inputFiles() for name, df in warehouse.items()} == initial_files
    assert_matches_strict_star(
        {name: spark.table(f"{warehouse.database.name}.{name}") for name in TABLES},
        clean_shop,
    )


def test_find_invalid_rows_reports_unique_and_foreign_key_violations(spark, clean_shop):
    star = StarBuilder.from_extracts(spark, clean_shop, STRICT)
    film_actor_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 1), (2, 9)], "film_key long, actor_key long"
    )
    invalid_star = Star(
        {
            "bridge_film_actor": film_actor_df,
            "dim_film": star["dim_film"],
            "dim_actor": star["dim_actor"],
        }
    )
    duplicate_row = (1, 1, ["film_key,actor_key:unique_key"])
    invalid_rows = sorted(
        collect_tuples(find_invalid_rows(invalid_star, "bridge_film_actor"))
    )
    assert invalid_rows == [
        duplicate_row,
        duplicate_row,
        (2, 9, ["actor_key:foreign_key"]),
    ]


def test_invalid_rows_are_quarantined_with_reasons(
    spark, warehouse, clean_shop, odd_shop
):
    summary_df = warehouse_quarantine_load(spark, odd_shop, warehouse.location)
    assert_matches_reference(summary_df, "warehouse_quarantine_load", odd_shop)
    quarantine = warehouse.area("quarantine")
    assert collect_by_key(quarantine["dim_category"], "category_id", "reasons") == {
        42: ["category_name:unique"]
    }
    quarantined_rentals = collect_by_key(
        quarantine["fact_rental"], "rental_id", "set_aside_as", "reasons"
    )
    assert quarantined_rentals[7] == ("invalid", ["date_key_rental:not_null"])
    assert quarantined_rentals[16] == ("dependent", ["film_key:set_aside"])
    assert (
        foreign_key_violations(Star(warehouse)).filter("violations > 0").collect() == []
    )

    warehouse_quarantine_load(spark, clean_shop, warehouse.location)
    assert all(df.isEmpty() for df in quarantine.values())
    assert_matches_default_star(warehouse, clean_shop)


def test_interrupted_load_resumes_and_skips_completed_tables(
    spark, warehouse, clean_shop, odd_shop
):
    with fail_before_publish("fact_rental"), pytest.raises(InterruptedError):
        resumable_load(odd_shop, warehouse)
    assert set(warehouse) == set(TABLES) - set(FACTS)
    completed_files = {name: df.inputFiles() for name, df in warehouse.items()}

    run_by_table = collect_by_key(
        resumable_load(odd_shop, Warehouse(spark, warehouse.location)),
        "table_name",
        "completed_in_run",
    )
    assert run_by_table == {name: 2 if name in FACTS else 1 for name in TABLES}
    assert {
        name: warehouse[name].inputFiles() for name in completed_files
    } == completed_files
    assert_matches_default_star(warehouse, odd_shop)

    mtimes_before_rerun = get_file_mtimes(warehouse)
    assert (
        collect_by_key(
            resumable_load(odd_shop, warehouse), "table_name", "completed_in_run"
        )
        == run_by_table
    )
    assert get_file_mtimes(warehouse) == mtimes_before_rerun

    resumable_load(clean_shop, warehouse)
    assert_matches_default_star(warehouse, clean_shop)
