"""A load that can be interrupted at any point and resumed without reloading completed tables."""

import hashlib
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import map_concurrently
from reelmart.operators.frames import drill_across, literal_rows
from reelmart.plans.ledgers import LEDGERS
from reelmart.plans.provenance import record_provenance
from reelmart.plans.steps import count_stored_rows, load_verified_source
from reelmart.sources.extracts import EXTRACTS, extract_path
from reelmart.star.build import StarBuilder
from reelmart.star.schema import BRIDGES, DIMENSIONS, FACTS, TABLES
from reelmart.storage import files
from reelmart.storage.warehouse import Warehouse

# Load the fact tables sequentially, so an interruption loses progress on only one of them.
_STAGES = (DIMENSIONS, BRIDGES, *((fact,) for fact in FACTS))


def resumable_load(source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the default star schema table by table, skipping those already loaded from the same extracts.

    Each table is committed atomically with its run metadata, so a partial write is never mistaken for a
    complete table. If the extracts have changed, the load starts over, and tables not yet reloaded
    are missing rather than stale. Returns each table's ``completed_in_run`` and row count.
    """
    spark = warehouse.spark
    fingerprint = _fingerprint(spark, source_dir)
    if pending_tables := [
        name for name in TABLES if warehouse.marks(name).get("extracts") != fingerprint
    ]:
        star = StarBuilder(load_verified_source(spark, source_dir), stored=warehouse)
        run_number = _start_run(warehouse, fingerprint)
        with warehouse.change() as change:
            for name in filter(
                warehouse.__contains__,
                [
                    *pending_tables,
                    *(LEDGERS if "fact_rental" in pending_tables else ()),
                ],
            ):
                change.drop(name)

        def load_table(name: str) -> None:
            with warehouse.change() as change:
                change.replace(TABLES[name], star[name])
                change.mark(name, extracts=fingerprint, run=run_number)
                record_provenance(change, star.source)

        for stage in _STAGES:
            map_concurrently(
                load_table, [name for name in stage if name in pending_tables]
            )
    warehouse.register()

    table_runs = [(name, warehouse.marks(name)["run"]) for name in TABLES]
    progress_df = literal_rows(
        spark, table_runs, table_name="string", completed_in_run="int"
    )
    return drill_across([progress_df, count_stored_rows(warehouse)], "table_name")


def _fingerprint(spark: SparkSession, source_dir: str) -> str:
    signatures = (
        files.signature(spark, extract_path(source_dir, name)) for name in EXTRACTS
    )
    return hashlib.sha256(" ".join(signatures).encode()).hexdigest()[:16]


def _start_run(warehouse: Warehouse, fingerprint: str) -> int:
    """Record a new load attempt for the given extract fingerprint, and return its run number."""
    runs_dir = f"{warehouse.location}/_runs/{fingerprint}"
    run_number = next(
        number
        for number in count(1)
        if not files.exists(warehouse.spark, f"{runs_dir}/{number}")
    )
    files.create_text(
        warehouse.spark,
        f"{runs_dir}/{run_number}",
        warehouse.spark.sparkContext.applicationId,
    )
    return run_number
