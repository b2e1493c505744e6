"""Helpers for comparing Spark results with the reference SQL queries and inspecting query plans."""

import io
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from inspect import isfunction
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelmart.definitions import load_query
from reelmart.sources.corrections import CORRECTIONS
from reelmart.sources.extracts import EXTRACTS, extract_path
from reelmart.storage.warehouse import Warehouse

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(statement: str, source_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against a folder of extracts."""
    connection = duckdb.connect()
    for extract in EXTRACTS | CORRECTIONS:
        connection.read_parquet(extract_path(source_dir, extract)).create_view(extract)
    return connection.sql(statement)


def run_reference_query(name: str, source_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query against a folder of extracts."""
    return run_sql(load_query(name), source_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique key to its column value, or to a tuple for multiple columns."""
    rows = collect_tuples(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def assert_matches_reference(
    df: DataFrame, name: str, source_dir: str, in_order: bool = False
) -> None:
    """Assert that the DataFrame has the same schema and rows as the result of the named reference query."""
    assert_rows_equal(df, run_reference_query(name, source_dir), in_order)


def assert_rows_equal(
    df: DataFrame, expected: duckdb.DuckDBPyRelation, in_order: bool = False
) -> None:
    dtypes = (str(dtype).lower().replace(" ", "") for dtype in expected.types)
    assert df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, dtypes)
    ]
    to_comparable = list if in_order else Counter
    assert to_comparable(collect_tuples(df)) == to_comparable(expected.fetchall())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session config for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def public_functions(module, but=()) -> list:
    """Return a module's public functions, except those in ``but``, so that new ones are tested automatically."""
    defined = (
        value
        for value in vars(module).values()
        if isfunction(value) and value.__module__ == module.__name__
    )
    return [
        function
        for function in defined
        if not function.__name__.startswith("_") and function not in but
    ]


def fail_before_publish(table_name: str):
    """Return a patch that fails a job after the table's files are written but before they are committed."""
    original_write = Warehouse.write

    def write_then_fail(warehouse, table, rows):
        folders = original_write(warehouse, table, rows)
        if table.name == table_name:
            raise InterruptedError("stopped for the test")
        return folders

    return patch.object(Warehouse, "write", write_then_fail)


@contextmanager
def partitions_read():
    """Record, by table, the partitions that any warehouse scans within a ``with`` block."""
    scanned = defaultdict(set)
    original_scan = Warehouse._scan

    def record_scan(warehouse, table, folders):
        scanned[table.name].update(folder.partition("/")[2] for folder in folders)
        return original_scan(warehouse, table, folders)

    with patch.object(Warehouse, "_scan", record_scan):
        yield scanned
