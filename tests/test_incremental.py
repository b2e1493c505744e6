"""Tests that incremental refreshes, upserts and appends match a full rebuild and are idempotent."""

from datetime import date

import pytest

from reelmart.plans import incremental
from reelmart.plans.audits import warehouse_drift_audit
from reelmart.plans.incremental_load import incremental_load, warehouse_incremental_load
from reelmart.plans.steps import store_tables
from reelmart.quality.drift import find_drifted_rows
from reelmart.reports import customers, films, stores
from reelmart.sources.corrections import Corrections
from reelmart.sources.source import Source
from reelmart.star import facts
from reelmart.star.build import StarBuilder
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT, STRICT
from reelmart.star.schema import TABLES
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    collect_by_key,
    fail_before_publish,
    collect_tuples,
)

CUTOFF = date(2024, 7, 1)


@pytest.mark.parametrize(
    "job",
    [
        incremental.dim_customer_scd1_refresh,
        incremental.fact_rental_upsert,
        incremental.fact_payment_append,
    ],
)
def test_incremental_job_matches_reference(spark, extracts, job):
    assert_matches_reference(job(spark, extracts), job.__name__, extracts)


def test_reports_after_incremental_load_match_full_rebuild(spark, warehouse, odd_shop):
    summary_df = warehouse_incremental_load(spark, odd_shop, warehouse.location)
    assert_matches_reference(summary_df, "warehouse_incremental_load", odd_shop)
    customer_reports = (
        customers.top_customers_by_rentals,
        customers.top_customers_by_revenue,
    )
    for report in (
        *customer_reports,
        films.duration_by_film,
        films.top_films_by_revenue,
        stores.store_scorecard,
    ):
        assert_matches_reference(
            report(Star(warehouse)), report.__name__, odd_shop, in_order=True
        )


def test_incremental_load_applies_corrections_and_deletes_atomically(
    spark, warehouse, tmp_path
):
    rentals = [
        shop.make_rental(1, seen="2024-05-28"),
        shop.make_rental(2),
        shop.make_rental(3, customer=2, seen="2024-05-28"),
    ]
    payments = [
        *shop.CLEAN_DATASET["payments"],
        shop.make_payment(3, rental=None, customer=2),
    ]
    customer_rows = [shop.customer(1), shop.customer(2)]
    initial_dir = shop.write(
        tmp_path / "first",
        rentals=rentals,
        payments=payments,
        rental_customers=customer_rows,
    )
    store_tables(Source.from_extracts(spark, initial_dir), warehouse, TABLES)

    corrected_rentals = [*rentals, shop.make_rental(2, copy=2, seen="2024-08-01")]
    updated_source = Source.from_extracts(
        spark,
        shop.write(tmp_path / "second", rentals=corrected_rentals, payments=payments),
    )
    with fail_before_publish("fact_payment"), pytest.raises(InterruptedError):
        incremental_load(updated_source, warehouse)
    assert warehouse["dim_customer"].count() == 2

    incremental_load(updated_source, warehouse)
    assert collect_by_key(warehouse["fact_rental"], "rental_id", "store_key") == {
        1: 1,
        2: 2,
    }
    assert collect_by_key(
        warehouse["fact_payment"], "payment_id", "store_key", "film_key"
    ) == {1: (1, 1), 2: (2, 2)}


def test_audit_reports_all_drift_and_incremental_load_resolves_it(
    spark, warehouse, extracts
):
    assert_matches_reference(
        warehouse_drift_audit(spark, extracts), "warehouse_drift_audit", extracts
    )
    summary_df = warehouse_incremental_load(spark, extracts, warehouse.location)
    assert_matches_reference(summary_df, "warehouse_incremental_load", extracts)
    assert warehouse_drift_audit(spark, extracts, warehouse.location).collect() == []


def test_incremental_load_propagates_all_change_types_to_facts(
    spark, warehouse, tmp_path
):
    """Each change affects separate fact rows, and all late-arriving versions predate the load's high-water mark."""
    rentals = [
        shop.make_rental(inventory_id, copy=inventory_id, seen="2024-05-28")
        for inventory_id in range(1, 6)
    ]
    rentals += [
        shop.make_rental(6, copy=6, back=None, seen="2024-05-24"),
        shop.make_rental(7, copy=6, back="2024-05-29 10:00"),
    ]
    rentals += [
        shop.make_rental(8, copy=6, seen="2024-12-01"),
        shop.make_rental(9, copy=6, customer=2),
    ]
    rentals += [shop.make_rental(10, copy=6, staff=7), shop.make_rental(10**6, copy=6)]
    payments = [
        shop.make_payment(rental_id, rental=rental_id) for rental_id in (1, 3, 4, 50)
    ]
    payments += [
        shop.make_payment(100 + staff_id, rental=None, staff=staff_id)
        for staff_id in (1, 2, 7)
    ]
    source_dir = shop.write(
        tmp_path,
        rentals=rentals,
        payments=payments,
        rental_customers=[shop.customer(1), shop.customer(2)],
        inventory=[(1, 1, 1), (2, 2, 1), (3, 0, 1), (4, 1, 0), (6, 1, 1)],
        inventory_updates=[(1, 1, 2), (5, 1, 1)],
        film_updates=[shop.make_film(2, days=1), shop.make_film(0)],
        member_changes=[
            shop.make_member_change(2, "staff", staff_id=2, store_id=1),
            shop.make_member_change(1, "staff", staff_id=2, store_id=2),
            shop.make_member_change(3, "staff", staff_id=7, store_id=2),
            shop.make_member_change(
                4, "store", store_id=0, manager_staff_id=1, address_id=1
            ),
            shop.make_member_change(5, "deleted_customer", customer_id=2),
            shop.make_member_change(6, "store", customer_id=1),
        ],
        delayed_rentals=[
            shop.make_rental(6, copy=6, seen="2024-05-27"),
            shop.make_rental(7, copy=6, seen="2024-06-01"),
            shop.make_rental(8, back=None, seen="2024-05-24"),
            shop.make_rental(8, back=None, seen="2024-12-01"),
            shop.make_rental(50, copy=6, seen="2024-05-29"),
        ],
    )
    source = Source.from_extracts(spark, source_dir)
    store_tables(source, warehouse, TABLES)
    corrections = Corrections(spark, source_dir, source)
    initial_files = set(warehouse["fact_rental"].inputFiles())
    corrected_source = corrections.corrected_source()
    drift_df = find_drifted_rows(corrected_source, Star(warehouse)).filter(
        "table_name LIKE 'fact%' OR table_name = 'dim_date'"
    )
    assert {
        (table, row_id): columns or drift_type
        for table, row_id, _, drift_type, columns in drift_df.collect()
    } == {
        ("dim_date", 20240529): "obsolete",
        ("fact_rental", 1): "store_key",
        ("fact_rental", 2): "days_overdue,expected_duration_days,is_late_return",
        **{("fact_rental", rental_id): "missing" for rental_id in (3, 4, 5, 10, 50)},
        (
            "fact_rental",
            6,
        ): "actual_duration_days,date_key_return,days_overdue,is_returned",
        (
            "fact_rental",
            7,
        ): "actual_duration_days,date_key_return,days_overdue,is_late_return",
        ("fact_rental", 9): "obsolete",
        **{("fact_payment", payment_id): "store_key" for payment_id in (1, 4, 102)},
        **{("fact_payment", payment_id): "film_key" for payment_id in (3, 50)},
        ("fact_payment", 107): "staff_key,store_key",
    }

    incremental_load(
        corrected_source,
        warehouse,
        corrections.with_missed_rentals(source.known_before(date(2000, 1, 1))),
    )
    assert find_drifted_rows(corrected_source, Star(warehouse)).collect() == []
    assert collect_by_key(warehouse["dim_film"], "film_id", "film_key") == {
        1: 1,
        2: 2,
        0: 3,
    }
    assert len(initial_files.intersection(warehouse["fact_rental"].inputFiles())) == 1


def test_strict_star_is_not_updated_with_default_rules(spark, warehouse, clean_shop):
    source = Source.from_extracts(spark, clean_shop)
    store_tables(source, warehouse, ["dim_customer"], STRICT)
    assert collect_tuples(
        incremental.refresh_dimension(source, warehouse, "dim_customer"), "full_name"
    ) == [("ana lee",)]
    with pytest.raises(ValueError, match="loaded by the strict rules"):
        incremental_load(source, warehouse)


def test_refresh_preserves_surrogate_keys_and_never_reuses_deleted_keys(
    spark, warehouse, tmp_path
):
    def make_source(name, *customer_rows):
        return Source.from_extracts(
            spark, shop.write(tmp_path / name, rental_customers=customer_rows)
        )

    def refresh_customers(source):
        customers_df = incremental.refresh_dimension(source, warehouse, "dim_customer")
        return collect_by_key(
            customers_df, "customer_id", "customer_key", "change_type"
        )

    store_tables(
        make_source("first", *map(shop.customer, (5, 6, 7))),
        warehouse,
        ["dim_customer"],
    )
    updated_source = make_source(
        "second", shop.customer(5), shop.customer(6, first=None)
    )
    with fail_before_publish("dim_customer"), pytest.raises(InterruptedError):
        refresh_customers(updated_source)
    assert collect_by_key(
        warehouse["dim_customer"], "customer_id", "full_name"
    ) == dict.fromkeys((5, 6, 7), "Ana Lee")

    assert refresh_customers(updated_source) == {5: (1, "unchanged"), 6: (2, "updated")}
    assert refresh_customers(updated_source) == {
        5: (1, "unchanged"),
        6: (2, "unchanged"),
    }
    assert refresh_customers(
        make_source("third", shop.customer(1), shop.customer(5))
    ) == {1: (4, "inserted"), 5: (1, "unchanged")}


def test_upsert_inserts_updates_and_deletes_idempotently(spark, warehouse, odd_shop):
    source = Source.from_extracts(spark, odd_shop)
    store_tables(source.arrived("rental", before=CUTOFF), warehouse, ["fact_rental"])
    batch = source.arrived("rental", since=CUTOFF)
    lookups = facts.rental_lookups(source, StarBuilder(source))
    with fail_before_publish("fact_rental"), pytest.raises(InterruptedError):
        incremental.upsert_rentals(batch, warehouse, lookups)
    assert (9,) in collect_tuples(warehouse["fact_rental"], "rental_id")

    merged = collect_by_key(
        incremental.upsert_rentals(batch, warehouse, lookups),
        "rental_id",
        "change_type",
        "is_returned",
    )
    assert list(map(merged.get, (1, 9, 10, 11))) == [
        ("kept", 1),
        None,
        ("inserted", 1),
        ("updated", 0),
    ]
    incremental.upsert_rentals(batch, warehouse, lookups)
    assert_matches_reference(warehouse["fact_rental"], "fact_rental", odd_shop)


def test_append_is_idempotent_and_preserves_existing_files(spark, warehouse, odd_shop):
    source = Source.from_extracts(spark, odd_shop)
    store_tables(source.arrived("payment", before=CUTOFF), warehouse, ["fact_payment"])
    initial_files = warehouse["fact_payment"].inputFiles()
    lookups = facts.payment_lookups(source, StarBuilder(source), DEFAULT)
    with fail_before_publish("fact_payment"), pytest.raises(InterruptedError):
        incremental.append_payments(source, warehouse, lookups)

    appended_df = incremental.append_payments(source, warehouse, lookups)
    assert sorted(collect_tuples(appended_df, "payment_id")) == [
        (6,),
        (7,),
        (shop.LARGE_ID,),
    ]
    assert incremental.append_payments(source, warehouse, lookups).isEmpty()
    assert set(initial_files) < set(warehouse["fact_payment"].inputFiles())
    assert_matches_reference(warehouse["fact_payment"], "fact_payment", odd_shop)
