"""Tests for warehouse guarantees: atomic commits, data file retention and catalog synchronization."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from reelmart.operators.frames import literal_rows
from reelmart.storage import files
from reelmart.storage.catalog import Database
from reelmart.storage.scratch import Scratch, get_shared_folder
from reelmart.storage.tables import MAX_RANGES, RANGE_SETTING, Table
from reelmart.storage.warehouse import ConcurrentChangeError, Staging, Warehouse
from tests.helpers import partitions_read, collect_tuples

NOTES = Table("notes", {"id": "bigint", "note": "string"}, "What's been noted.")
SALES = Table(
    "sales", {"id": "bigint", "date_key": "int"}, "Sales by day.", dated_by="date_key"
)
LOANS = Table(
    "loans",
    {"id": "bigint", "units": "int"},
    ranged_by="id",
    ids_per_range=10,
    defaults={"units": 1},
)


def create_table_df(warehouse, table, *rows):
    return literal_rows(warehouse.spark, rows, **table.columns)


def overwrite_table(warehouse, table, *rows):
    with warehouse.change() as txn:
        txn.replace(table, create_table_df(warehouse, table, *rows))


def test_failed_transaction_publishes_no_tables(spark, warehouse):
    overwrite_table(warehouse, NOTES, (1, "first"))
    with pytest.raises(InterruptedError), warehouse.change() as txn:
        txn.replace(NOTES, create_table_df(warehouse, NOTES, (2, "second")))
        txn.replace(SALES, create_table_df(warehouse, SALES, (1, 20240101)))
        raise InterruptedError
    reopened = Warehouse(spark, warehouse.location)
    assert list(reopened) == ["notes"]
    assert collect_tuples(reopened["notes"]) == [(1, "first")]


def test_existing_reader_keeps_snapshot_and_new_reader_sees_latest(spark, warehouse):
    overwrite_table(warehouse, NOTES, (0, "first"))
    snapshot_df = warehouse["notes"]
    for note_id in range(1, 6):
        overwrite_table(warehouse, NOTES, (note_id, "later"))
    assert collect_tuples(snapshot_df) == [(0, "first")]
    assert collect_tuples(Warehouse(spark, warehouse.location)["notes"]) == [
        (5, "later")
    ]
    assert len(warehouse.unused_folders()) == 5


def test_insert_matches_columns_by_name_and_casts_to_schema(spark, warehouse):
    warehouse.ensure(NOTES)
    with warehouse.change() as txn:
        txn.insert(
            "notes",
            literal_rows(
                spark, [("a", 1, True)], note="string", id="int", extra="boolean"
            ),
        )
        with pytest.raises(KeyError, match="no table sales"):
            txn.insert("sales", create_table_df(warehouse, SALES))
    assert warehouse["notes"].dtypes == list(NOTES.columns.items())
    assert collect_tuples(warehouse["notes"]) == [(1, "a")]


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    overwrite_table(
        warehouse, SALES, (1, 20240101), (2, 20240201), (3, 20240202), (4, None)
    )
    january_files = warehouse.months("sales", [202401]).inputFiles()
    with warehouse.change() as txn:
        txn.merge(
            "sales",
            create_table_df(warehouse, SALES, (2, 20240301)),
            literal_rows(spark, [(2,), (4,)], id="bigint"),
        )
    assert sorted(collect_tuples(warehouse["sales"])) == [
        (1, 20240101),
        (2, 20240301),
        (3, 20240202),
    ]
    assert warehouse.months("sales", [202401]).inputFiles() == january_files
    assert warehouse.months("sales", [-1]).count() == 0
    assert [Path(folder).name for folder in warehouse.unused_folders()] == [
        "month_key=-1",
        "month_key=202402",
    ]


def test_merge_reads_only_affected_id_range_partitions(spark, warehouse):
    overwrite_table(
        warehouse, LOANS, (-15, 1), (5, 1), (20, 1), (21, 1), (10 * MAX_RANGES + 20, 1)
    )
    with partitions_read() as scanned_partitions, warehouse.change() as txn:
        txn.merge(
            "loans",
            create_table_df(warehouse, LOANS, (20, 7)),
            literal_rows(spark, [(20,), (99,)], id="bigint"),
        )
    assert scanned_partitions == {"loans": {"id_range=2"}}
    assert sorted(collect_tuples(warehouse["loans"], "units")) == [
        (1,),
        (1,),
        (1,),
        (1,),
        (7,),
    ]


def test_table_keeps_range_width_configured_at_creation(spark, warehouse):
    spark.conf.set(RANGE_SETTING, 1000)
    try:
        overwrite_table(warehouse, LOANS, (5, 1), (999, 1), (1000, 1))
    finally:
        spark.conf.unset(RANGE_SETTING)
    assert (
        Warehouse(spark, warehouse.location).beside("loans", spark.range(1)).count()
        == 2
    )


def test_insert_uses_default_for_missing_column(spark, warehouse):
    warehouse.ensure(LOANS)
    with warehouse.change() as txn:
        txn.insert("loans", spark.range(1))
    assert collect_tuples(warehouse["loans"]) == [(0, 1)]


def test_compaction_rewrites_only_fragmented_partitions(warehouse):
    overwrite_table(warehouse, SALES, (0, 20240101), (1, 20240201))
    january_files = warehouse.months("sales", [202401]).inputFiles()
    with warehouse.change() as txn:
        for sale_id in (2, 3):
            txn.insert("sales", create_table_df(warehouse, SALES, (sale_id, 20240202)))
        txn.compact("sales", most_folders=2)
    assert sorted(collect_tuples(warehouse["sales"], "id")) == [(0,), (1,), (2,), (3,)]
    assert len(warehouse.months("sales", [202402]).inputFiles()) == 1
    assert warehouse.months("sales", [202401]).inputFiles() == january_files


def test_staged_tables_are_visible_only_after_promotion_and_not_rewritten(warehouse):
    overwrite_table(warehouse, SALES, (1, 20240101))
    with Staging(warehouse) as staging:
        overwrite_table(staging, SALES, (2, 20240201))
        overwrite_table(staging, NOTES, (1, "never promoted"))
        staged_files = {Path(path).name for path in staging["sales"].inputFiles()}
        assert collect_tuples(warehouse["sales"]) == [(1, 20240101)]
        staging.promote(["sales"])
    assert {name: collect_tuples(df) for name, df in warehouse.items()} == {
        "sales": [(2, 20240201)]
    }
    assert {Path(path).name for path in warehouse["sales"].inputFiles()} == staged_files
    assert not files.exists(warehouse.spark, staging.location)


def test_catalog_reflects_every_commit(spark, warehouse):
    overwrite_table(warehouse, SALES, (1, 20240101))
    warehouse.register()
    qualified_name = f"{warehouse.database.name}.sales"
    assert collect_tuples(spark.table(qualified_name)) == [(1, 20240101)]
    overwrite_table(warehouse, SALES, (2, None))
    with warehouse.change() as txn:
        txn.insert("sales", create_table_df(warehouse, SALES, (3, 20240101)))
    assert sorted(collect_tuples(spark.table(qualified_name), "id")) == [(2,), (3,)]
    assert collect_tuples(warehouse.sql("SELECT sum(id) AS total FROM sales")) == [(5,)]
    assert spark.catalog.currentDatabase() == "default"


def test_catalog_table_is_complete_after_each_statement_and_after_failure(
    spark, warehouse
):
    overwrite_table(warehouse, SALES, (1, 20240101))
    warehouse.register()
    snapshots, original_sql = [], spark.sql

    def read_ids_from_catalog():
        return sorted(
            collect_tuples(spark.table(f"{warehouse.database.name}.sales"), "id")
        )

    def run_sql_and_record_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(read_ids_from_catalog())
        return result

    with patch.object(spark, "sql", run_sql_and_record_snapshot):
        overwrite_table(warehouse, SALES, (2, 20240201), (3, 20240301))
    assert snapshots == [[(1,)], [(2,), (3,)]]

    with patch.object(Database, "point", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        overwrite_table(warehouse, SALES, (4, 20240401))
    assert read_ids_from_catalog() == [(2,), (3,)]
    assert (
        collect_tuples(Warehouse(spark, warehouse.location).sql("SELECT id FROM sales"))
        == read_ids_from_catalog()
        == [(4,)]
    )


def test_catalog_tracks_unpartitioned_table_from_empty_to_multiple_folders(warehouse):
    def query_notes(columns="*"):
        return sorted(collect_tuples(warehouse.sql(f"SELECT {columns} FROM notes")))

    warehouse.ensure(NOTES)
    assert query_notes() == []
    for note in ("first", "second"):
        overwrite_table(warehouse, NOTES, (1, note))
        assert query_notes() == [(1, note)]
    with warehouse.change() as txn:
        txn.insert("notes", create_table_df(warehouse, NOTES, (2, "third")))
    assert query_notes("id, note") == [(1, "second"), (2, "third")]


def test_recreate_leaves_only_declared_empty_tables(spark, warehouse):
    overwrite_table(warehouse, SALES, (1, 20240101))
    warehouse.replace({"notes": spark.range(3)})
    warehouse.sql("CREATE VIEW stray AS SELECT 1 AS one")
    warehouse.recreate([NOTES])
    assert warehouse.database.comments() == {"notes": NOTES.comment}
    assert warehouse.sql("SELECT id, note FROM notes").collect() == []


def test_recreate_refuses_to_drop_managed_table(warehouse):
    warehouse.sql("CREATE TABLE notes USING parquet AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.recreate([NOTES])
    assert collect_tuples(warehouse.sql("SELECT id FROM notes")) == [(1,)]


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.location)
    with warehouse.change() as txn:
        txn.create(SALES)
        overwrite_table(other_writer, NOTES, (1, "theirs"))
    with pytest.raises(ConcurrentChangeError, match="notes"), warehouse.change() as txn:
        txn.create(NOTES)
        overwrite_table(other_writer, NOTES, (2, "theirs"))
    assert set(warehouse) == {"notes", "sales"}
    assert collect_tuples(warehouse["notes"]) == [(2, "theirs")]


def test_release_file_is_never_overwritten(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/release", "one")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/release", "two")
    assert files.read_text(spark, f"{tmp_path}/release") == "one"


def test_scratch_tables_are_written_to_shared_folder_and_cleaned_up(spark):
    with Scratch(spark) as scratch:
        scratch_file = Path(
            scratch.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
