"""Snapshots of the operational tables, stored so that downstream jobs need not deduplicate the extracts again."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.profiling import get_table_shapes
from reelmart.sources.extracts import verify_extracts
from reelmart.sources.source import Source
from reelmart.storage.warehouse import Warehouse


def store_snapshot(source: Source, snapshot: Warehouse) -> DataFrame:
    """Overwrite the snapshot with the source's current rows, uncleaned, and return the stored row and column counts."""
    snapshot.replace(source)
    snapshot.register()
    return snapshot_shapes(snapshot)


def snapshot_shapes(snapshot: Warehouse) -> DataFrame:
    """Return the row and column counts of each stored table, plus a total."""
    return get_table_shapes(open_snapshot(snapshot))


def open_snapshot(snapshot: Warehouse) -> Source:
    """Return a source backed by a stored snapshot."""
    return Source(snapshot.__getitem__)


def extract_source_snapshot(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Validate and deduplicate the raw extracts into a snapshot of the fifteen operational tables at ``location``."""
    verify_extracts(spark, source_dir)
    return store_snapshot(
        Source.from_extracts(spark, source_dir), Warehouse(spark, location)
    )
