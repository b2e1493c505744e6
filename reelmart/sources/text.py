"""Ingestion of untyped text extracts, such as CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.coercion import coerce, failed_casts
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Warehouse


def read_csv_export(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header, with all columns as strings. With ``multiline``, each file is read by one task."""
    return spark.read.csv(path, header=True, escape='"', multiLine=multiline)


def import_text(df: DataFrame, table: Table, staging: Warehouse) -> DataFrame:
    """Cast string columns to the table's declared types, write the result to staging and return the stored rows.

    Unparseable values become null instead of failing the job. They are counted in each row's ``failed_casts`` and in
    a per-column report stored as ``<table>_failed_casts``. A missing column raises ``SchemaError``.
    """
    coerced = coerce(df, table)
    with staging.change() as transaction:
        report = failed_casts(
            transaction.replace(Table.like(table.name, coerced), coerced)
        )
        transaction.replace(Table.like(f"{table.name}_failed_casts", report), report)
    return staging[table.name].drop("failed")
