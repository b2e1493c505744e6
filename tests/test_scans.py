"""Test that loads and audits avoid redundant table scans and handle dirty rows consistently at any data size."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch
from urllib.parse import quote, unquote, urlparse

import pyarrow.parquet as pq
import pytest

from reelmart.operators.integrity import broken_keys
from reelmart.plans.audits import warehouse_drift_audit
from reelmart.plans.ledgers import RENTAL_LEDGER
from reelmart.plans.quarantine_load import (
    PARENT_QUARANTINED_SUFFIX,
    warehouse_quarantine_load,
)
from reelmart.plans.strict_load import warehouse_gated_load_strict
from reelmart.quality import constraints
from reelmart.quality.contracts import CONTRACTS, ContractError
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.schema import FACTS, TABLES
from reelmart.storage.scratch import materialize
from reelmart.storage.warehouse import Warehouse
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    collect_by_key,
    get_query_plan,
    settings,
    collect_tuples,
)

# The query plan details list one location per scan.
SCAN_MARKER = "Location: "
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@contextmanager
def plans_written(spark):
    """Capture the query plans of all warehouse writes within the context, keyed by table name."""
    plans, original_write = {}, Warehouse.write

    def write_spy(warehouse, table, df):
        plans[table.name] = get_query_plan(df)
        return original_write(warehouse, table, df)

    with patch.object(Warehouse, "write", write_spy), settings(spark, FULL_PATHS_CONF):
        yield plans


def read_parquet_footers(df):
    return [pq.read_metadata(unquote(urlparse(path).path)) for path in df.inputFiles()]


def materialize_keys(spark, rows, *columns):
    return materialize(
        spark.createDataFrame(
            rows, ", ".join(f"{column} bigint" for column in columns)
        ).coalesce(1)
    )


def create_dirty_castings_star(spark, film_keys):
    """Create a film-actor bridge with deliberate orphan keys, plus dimensions for two actors and the given films."""
    pairs = [(0, 1), (1, 1), (2, 1), (3, 2), (4, 3)]
    return {
        "bridge_film_actor": materialize_keys(spark, pairs, "film_key", "actor_key"),
        "dim_film": materialize_keys(
            spark, [(film_key,) for film_key in film_keys], "film_key"
        ),
        "dim_actor": materialize_keys(spark, [(1,), (2,)], "actor_key"),
    }


def test_unique_keys_are_checked_in_one_scan_per_table(spark):
    members_df = materialize_keys(
        spark, [(1, -70), (2, 5), (3, 5), (4, None)], "key", "id"
    )
    unique_keys = [
        ("members", ["key"]),
        ("nobody", ["key"]),
        ("members", ["id"]),
        ("members", ["id", "key"]),
    ]
    violations_df = broken_keys(
        {"members": members_df, "nobody": materialize_keys(spark, [], "key")},
        unique_keys,
        with_ranges=True,
    )
    assert get_query_plan(violations_df).count(SCAN_MARKER) == 2
    assert set(
        collect_tuples(
            violations_df,
            "table_name",
            "column_name",
            "violations",
            "rows_checked",
            "lowest",
            "highest",
        )
    ) == {
        ("members", "key", 0, 4, 1, 4),
        ("members", "id", 2, 4, -70, 5),
        ("members", "id,key", 1, 4, -70, 5),
        ("nobody", "key", 0, 0, 0, 0),
    }


def test_foreign_key_check_skips_join_for_contiguous_parent_keys(
    spark, nothing_is_small
):
    invalid_df = constraints.find_invalid_rows(
        Star(create_dirty_castings_star(spark, [1, 2, 3])), "bridge_film_actor"
    )
    assert get_query_plan(invalid_df).count(SCAN_MARKER) == 1
    assert sorted(collect_tuples(invalid_df)) == [
        (0, 1, ["film_key:foreign_key"]),
        (4, 3, ["film_key:foreign_key", "actor_key:foreign_key"]),
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize(
    "films",
    [[1, 2, 3], [1, 3], [1, 1, 3], [1, None, 3], [None], []],
    ids=lambda films: str(films).replace(" ", ""),
)
def test_orphan_keys_are_detected_despite_parent_gaps_duplicates_and_nulls(
    spark, films, threshold
):
    tables = create_dirty_castings_star(spark, films)
    tables["bridge_film_actor"] = tables["bridge_film_actor"].union(
        materialize_keys(spark, [(None, 1)], "film", "actor")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        invalid_rows = collect_tuples(
            constraints.find_invalid_rows(Star(tables), "bridge_film_actor"),
            "film_key",
            "broken",
        )
    orphan_keys = [
        film_key
        for film_key, violations in invalid_rows
        if "film_key:foreign_key" in violations
    ]
    assert sorted(orphan_keys) == [
        film_key for film_key in range(5) if film_key not in films
    ]
    assert (None, ["film_key,actor_key:unique_key"]) in invalid_rows


def test_strict_load_checks_all_unique_keys_in_one_call(spark, warehouse, tmp_path):
    source_dir = shop.write(
        tmp_path, films=[*shop.CLEAN_DATASET["films"], shop.make_film(1)]
    )
    with patch.object(constraints, "broken_keys", wraps=broken_keys) as broken_keys_spy:
        summary_df = warehouse_gated_load_strict(spark, source_dir, warehouse.location)
    assert broken_keys_spy.call_count == 1
    assert not summary_df.first().published
    audit = warehouse.area("audit")
    assert (
        collect_tuples(audit["refused_dim_film"], "film_id", "broken")
        == [(1, ["film_id:unique_key"])] * 2
    )
    rejected_rentals = collect_tuples(
        audit["refused_fact_rental"], "rental_id", "broken"
    )
    assert Counter(
        (rental_id, *violations) for rental_id, violations in rejected_rentals
    ) == {(rental_id, "rental_id:unique_key"): 2 for rental_id in (1, 2, 3)}


@pytest.mark.parametrize(
    "repeats", [0, 3, 6_000], ids=["none", "few", "too many to list"]
)
def test_duplicate_and_null_timestamp_rentals_are_selected_in_one_scan(spark, repeats):
    rows = [(i, i, 1) for i in range(8_000)] + [(i, None, 2) for i in range(repeats)]
    # Deliberately invalid rows: a null timestamp or ID, with and without other rows sharing the key.
    rows += [
        (-1, 0, None),
        (None, 1, 1),
        *([(1, 0, None), (2, None, 2), (None, 2, 2)] if repeats else []),
    ]
    source = Source(
        {
            "rental": materialize_keys(
                spark, rows, "rental_id", "inventory_id", "last_update"
            )
        }.get,
        ["rental"],
    )
    plans = {}

    def materialize_spy(df, label):
        plans[label] = get_query_plan(df)
        return materialize(df, label)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        latest_df = source.reduced_once(materialize_spy, "rental")["rental"]
    assert (
        plans["rental"].count("ReadSchema: struct<rental_id:bigint,inventory_id") == 1
    )
    assert "BroadcastHashJoin" in plans["rental"]
    assert Counter(collect_tuples(latest_df)) == Counter(
        collect_tuples(source["rental"])
    )


def test_composite_keys_containing_nulls_are_deduplicated(spark):
    rows = [(i, 1) for i in range(8_000)] + [
        (5, 1),
        (5, 2),
        (5, None),
        (5, None),
        (None, 1),
    ]
    source = Source(
        {"film_actor": materialize_keys(spark, rows, "film_id", "actor_id")}.get,
        ["film_actor"],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert Counter(
            collect_tuples(source.reduced_once(materialize, "film_actor")["film_actor"])
        ) == Counter(set(rows))


@pytest.mark.parametrize(
    "tables", [shop.DIRTY_DATASET, shop.EMPTY_DATASET], ids=["odd", "empty"]
)
def test_initial_load_reads_rentals_from_ledger(spark, tmp_path, tables):
    source_dir = shop.write(tmp_path, **tables)
    with plans_written(spark) as plans:
        drift_df = warehouse_drift_audit(spark, source_dir)
    assert [name for name, plan in plans.items() if "/rental-" in plan] == [
        RENTAL_LEDGER.name
    ]
    assert_matches_reference(drift_df, "warehouse_drift_audit", source_dir)


@pytest.mark.parametrize(
    "tables",
    [
        shop.DIRTY_DATASET,
        shop.EMPTY_DATASET,
        {"rental_customers": [shop.customer(1, active=None)]},
    ],
    ids=["odd", "empty", "all facts set aside"],
)
def test_only_quarantined_fact_rows_are_copied(spark, warehouse, tmp_path, tables):
    source_dir = shop.write(tmp_path, **tables)
    copied_counts = Counter()
    original_write = Warehouse.write

    def write_spy(target, table, df):
        copied_counts[table.name] += sum(
            footer.num_rows for footer in read_parquet_footers(df)
        )
        assert table.name != RENTAL_LEDGER.name or "max_by" not in get_query_plan(
            df
        ), "versions are reduced only once"
        return original_write(target, table, df)

    with patch.object(Warehouse, "write", write_spy):
        summary_df = warehouse_quarantine_load(spark, source_dir, warehouse.location)
    assert_matches_reference(summary_df, "warehouse_quarantine_load", source_dir)
    assert_matches_reference(
        warehouse[RENTAL_LEDGER.name].drop("is_settled"), "current_rentals", source_dir
    )
    quarantined_counts = collect_by_key(
        summary_df, "table_name", "invalid_rows", "dependent_rows"
    )
    for name in FACTS:
        columns = list(TABLES[name].columns)
        assert copied_counts[name] == sum(quarantined_counts[name])
        assert all(
            footer.schema.names == columns
            for footer in read_parquet_footers(warehouse[name])
        )
        assert warehouse.area("quarantine")[name].columns == [
            *columns,
            "set_aside_as",
            "reasons",
        ]
        assert warehouse.marks(name) == {"rules": "default"}
    assert warehouse.unused_folders() == []


def test_duplicate_id_aborts_quarantine_load_and_leaves_warehouse_unchanged(
    spark, warehouse, tmp_path
):
    source_dir = shop.write(
        tmp_path, films=[*shop.CLEAN_DATASET["films"], shop.make_film(1)]
    )
    with pytest.raises(ContractError, match="fact_rental.rental_id unique"):
        warehouse_quarantine_load(spark, source_dir, warehouse.location)
    assert not warehouse and not warehouse.area("quarantine")


@pytest.mark.parametrize("name", FACTS)
def test_longest_reasons_partition_name_fits_filesystem_limit(name):
    checked_columns = {column for column, _, _ in CONTRACTS[name].row_checks()}
    assert (
        len(
            "reasons="
            + ",".join(
                quote(column + PARENT_QUARANTINED_SUFFIX) for column in checked_columns
            )
        )
        <= 255
    )
