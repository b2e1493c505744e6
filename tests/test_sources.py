"""Tests for reading extracts, snapshots, text exports and databases."""

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelmart.sources.extracts import EXTRACTS
from reelmart.sources.file_schemas import require_in_every_file
from reelmart.sources.snapshot import extract_source_snapshot, open_snapshot
from reelmart.sources.text import import_text, read_csv_export
from reelmart.star.build import StarBuilder
from reelmart.storage.tables import SchemaError, Table
from tests import shop
from tests.helpers import assert_matches_reference, collect_by_key, collect_tuples


def test_snapshot_overwrites_previous_and_builds_same_star_schema(
    spark, warehouse, clean_shop, odd_shop
):
    extract_source_snapshot(spark, clean_shop, warehouse.location)
    assert_matches_reference(
        extract_source_snapshot(spark, odd_shop, warehouse.location),
        "extract_source_snapshot",
        odd_shop,
    )
    assert_matches_reference(warehouse["rental"], "current_rentals", odd_shop)
    assert_matches_reference(
        StarBuilder(open_snapshot(warehouse))["fact_payment"], "fact_payment", odd_shop
    )
    assert collect_tuples(
        spark.table(f"{warehouse.database.name}.country"), "country_id", "country"
    ) == [(10, "Freedonia")]


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"film_id": [1]}, "actor_id is missing"),
        ({"film_id": [1], "actor_id": ["5"]}, "actor_id is string"),
    ],
)
def test_malformed_extract_raises_schema_error(
    spark, warehouse, tmp_path, columns, complaint
):
    source_dir = shop.write(tmp_path)
    pq.write_table(pa.table(columns), tmp_path / "film_actors.parquet")
    with pytest.raises(SchemaError, match=f"film_actors: {complaint}"):
        extract_source_snapshot(spark, source_dir, warehouse.location)
    assert not warehouse


def test_import_text_casts_columns_and_reports_failed_casts(spark, warehouse, tmp_path):
    # The second row is deliberately malformed to mimic how exports encode missing and negative values.
    csv_path = tmp_path / "payments.csv"
    csv_path.write_text(
        "id,amount,paid\n1,2.50,2024-03-10 02:30:00\n2,(2.49),0000-00-00 00:00:00\n3,,\n"
    )
    table = Table(
        "payment", {"id": "bigint", "amount": "decimal(12,2)", "paid": "timestamp_ntz"}
    )
    imported_df = import_text(read_csv_export(spark, str(csv_path)), table, warehouse)
    assert collect_by_key(imported_df, "id", "amount", "paid", "failed_casts") == {
        1: (Decimal("2.50"), datetime(2024, 3, 10, 2, 30), 0),
        2: (None, None, 2),
        3: (None, None, 0),
    }
    assert dict(collect_tuples(warehouse["payment_failed_casts"])) == {
        "id": 0,
        "amount": 1,
        "paid": 1,
    }


# Dummy password used only in tests.
SPECIAL_CHARS_PASSWORD = "p@ss;word/&?=%"


@pytest.mark.parametrize(
    ("extract", "column", "complaint"),
    [
        ("rentals", "return_date", "return_date is missing in .*second"),
        ("films", "rating", "rating is missing in .*second"),
        ("payments", "amount", "disagree on the type"),
    ],
)
def test_every_extract_file_must_match_declared_schema(
    spark, tmp_path, extract, column, complaint
):
    for name in ("first", "second"):
        shop.write_extract(
            tmp_path / f"{name}.parquet", extract, shop.DIRTY_DATASET[extract]
        )
    require_in_every_file(spark, str(tmp_path), EXTRACTS[extract])

    original_table = pq.read_table(tmp_path / "second.parquet")
    invalid_table = original_table.drop_columns(column)
    if "type" in complaint:
        invalid_table = invalid_table.append_column(
            column, original_table[column].cast(pa.string())
        )
    pq.write_table(invalid_table, tmp_path / "second.parquet")
    with pytest.raises(SchemaError, match=complaint):
        require_in_every_file(spark, str(tmp_path), EXTRACTS[extract])
