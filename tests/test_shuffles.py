"""Test that tables too large to broadcast produce the same results without unnecessary shuffles."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.operators.key_sets import KeySet
from reelmart.plans.audits import warehouse_drift_audit
from reelmart.quality.constraints import find_invalid_rows
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Warehouse
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    get_query_plan,
    settings,
    collect_tuples,
)

ROW_COUNT = 8_000
SHUFFLE_MARKER = "hashpartitioning"


@pytest.fixture(autouse=True)
def thousands_of_rows_are_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


def materialize_ids(spark, ids, column="id"):
    return materialize(
        spark.createDataFrame([(value,) for value in ids], f"{column} bigint").coalesce(
            1
        )
    )


@pytest.mark.parametrize(
    ("step", "fits"), [(2, True), (1_000_003, False)], ids=["close", "scattered"]
)
def test_key_set_filtering_is_exact(spark, step, fits):
    ids = {step * i for i in range(-ROW_COUNT // 2, ROW_COUNT // 2)} | {
        2**63 - 1,
        -(2**63),
    }
    unmatched_ids = [None, -1, 63, 2**63 - 2, 1 - 2**63]
    key_set = KeySet(materialize_ids(spark, [*ids, 0, None]), materialize)
    df = materialize_ids(spark, [*ids, *unmatched_ids])
    assert Counter(
        row.id for row in key_set.among(df, spread_by="id").collect()
    ) == Counter(ids)
    assert Counter(row.id for row in key_set.outside(df).collect()) == Counter(
        unmatched_ids
    )
    assert (
        key_set.fits_broadcast
        == fits
        == (SHUFFLE_MARKER not in get_query_plan(key_set.outside(df)))
    )


def test_only_rentals_with_multiple_versions_are_rewritten(spark):
    rentals = [(i, i, 1) for i in range(ROW_COUNT)]
    rentals += [
        (5, None, 2),
        (6, 6, 1),
        (7, 0, None),
        (-1, 0, None),
        (None, 1, 1),
        (None, 2, 2),
    ]
    rentals = spark.createDataFrame(
        rentals, "rental_id bigint, inventory_id bigint, last_update int"
    )
    source = Source({"rental": materialize(rentals)}.get, ["rental"])
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    latest_df = source.reduced_once(materialize_spy, "rental")["rental"]
    assert Counter(collect_tuples(latest_df)) == Counter(
        collect_tuples(source["rental"])
    )
    assert SHUFFLE_MARKER not in get_query_plan(latest_df)
    assert sum(df.count() for df in materialized_dfs) < 10


def test_key_violations_are_detected_without_shuffling_full_rows(spark):
    bridge_df = materialize_ids(
        spark, [*range(ROW_COUNT), 7, -1, None], "film_key"
    ).withColumn("actor_key", F.abs("film_key"))
    films_df, actors_df = (
        materialize_ids(spark, range(ROW_COUNT), key) for key in bridge_df.columns
    )
    star = Star(
        {"bridge_film_actor": bridge_df, "dim_film": films_df, "dim_actor": actors_df}
    )
    invalid_df = find_invalid_rows(star, "bridge_film_actor")
    assert SHUFFLE_MARKER not in get_query_plan(invalid_df)
    assert Counter(
        (film_key, *violations)
        for film_key, _, violations in collect_tuples(invalid_df)
    ) == {
        (7, "film_key,actor_key:unique_key"): 2,
        (None, "film_key,actor_key:unique_key"): 1,
        (-1, "film_key:foreign_key"): 1,
    }


def test_large_merge_shuffles_only_incoming_rows(spark, warehouse, monkeypatch):
    loans = Table(
        "loans",
        {"id": "bigint", "units": "int"},
        ranged_by="id",
        ids_per_range=ROW_COUNT,
    )
    with warehouse.change() as transaction:
        transaction.replace(
            loans, spark.range(2 * ROW_COUNT).withColumn("units", F.lit(1))
        )
    ids_df = materialize_ids(spark, range(0, 2 * ROW_COUNT, 2))
    plans = []
    original_write = Warehouse.write

    def write_spy(target, table, df):
        plans.append(get_query_plan(df))
        return original_write(target, table, df)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    with warehouse.change() as transaction:
        transaction.merge(
            "loans",
            ids_df.filter("id > 0").withColumn("units", F.lit(0)),
            superseded=ids_df,
        )
    assert sorted(collect_tuples(warehouse["loans"])) == [
        (i, i % 2) for i in range(1, 2 * ROW_COUNT)
    ]
    [plan] = plans
    assert plan.count(SHUFFLE_MARKER) == 1
    assert plan.index("Union") < plan.index("Exchange")


def test_drift_audit_drops_duplicates_and_unknown_customers_without_shuffling_facts(
    spark, tmp_path
):
    payments = [shop.make_payment(i, rental=i, customer=i) for i in range(ROW_COUNT)]
    source_dir = shop.write(
        tmp_path,
        rentals=[shop.make_rental(i, customer=i) for i in range(ROW_COUNT)],
        payments=payments + payments[:3],
        rental_customers=[shop.customer(i) for i in range(1, ROW_COUNT)],
        member_changes=[shop.make_member_change(1, "deleted_customer", customer_id=2)],
        delayed_rentals=[shop.make_rental(3, copy=2, seen="2024-12-01")],
    )
    drift_df = warehouse_drift_audit(spark, source_dir)
    shuffles = [
        node
        for node in get_query_plan(drift_df).split("\n\n")
        if SHUFFLE_MARKER in node and "rental_id" in node
    ]
    assert shuffles
    assert not [
        node
        for node in shuffles
        if f"{SHUFFLE_MARKER}(customer_id" in node
        or f"{SHUFFLE_MARKER}(payment_id" in node
    ]
    assert_matches_reference(drift_df, "warehouse_drift_audit", source_dir)
