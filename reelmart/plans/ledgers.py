"""Ledgers of the source rows used to build the default facts, stored alongside them for change detection.

Versions are compared per rental, so late-arriving rows are handled regardless of how old their timestamps are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.operators.lookup import Link
from reelmart.operators.versions import get_newer_versions
from reelmart.sources.source import SOURCE_TABLES, Source
from reelmart.star import facts
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import FACT_RENTAL
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Change, Warehouse

RENTAL_LEDGER = Table(
    "_applied_rentals",
    {**SOURCE_TABLES["rental"].columns, "is_settled": "boolean"},
    "The latest version of every rental seen, resolved or not. It is settled once its payments have followed it.",
    ranged_by="rental_id",
)
INVENTORY_LEDGER = Table(
    "_applied_copies",
    SOURCE_TABLES["inventory"].columns,
    "The inventory of the last load or update.",
)
LEDGERS = (RENTAL_LEDGER.name, INVENTORY_LEDGER.name)


def init_ledgers(change: Change, source: Source) -> None:
    """Initialize the ledgers for a change whose facts are built from the full ``source``."""
    run_concurrently(
        lambda: change.replace(
            RENTAL_LEDGER, source["rental"].withColumn("is_settled", F.lit(True))
        ),
        lambda: change.replace(INVENTORY_LEDGER, source["inventory"]),
    )


def init_ledger_backed_source(change: Change, source: Source) -> Source:
    """Initialize the ledgers and return a source that reads rentals from the ledger, to deduplicate them only once."""
    init_ledgers(change, source)
    return source.with_rows(
        "rental", change.read(RENTAL_LEDGER.name).drop("is_settled")
    )


def get_unapplied_rentals(batch_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each rental's latest version in the batch if newer than the ledger's. Reads only the batch's ID ranges."""
    applied_df = warehouse.beside(RENTAL_LEDGER.name, batch_df).select(
        "rental_id", "last_update"
    )
    return get_newer_versions(batch_df, applied_df, "rental_id", "last_update").drop(
        "previous"
    )


def merge_rentals(
    change: Change,
    updates_df: DataFrame,
    source: Source,
    lookups: Sequence[Link],
    settled: bool,
) -> None:
    """Upsert the materialized ``updates_df``, one row per rental, into the ledger and the fact table.

    A version with unresolved lookups deletes the fact row but stays in the ledger, so older versions can't restore it.
    """
    fact_df = facts.rental_facts(
        source.with_rows("rental", updates_df), lookups, DEFAULT
    )
    ids_df = updates_df.select("rental_id")
    run_concurrently(
        lambda: change.merge(FACT_RENTAL.name, fact_df, superseded=ids_df),
        lambda: change.merge(
            RENTAL_LEDGER.name,
            updates_df.withColumn("is_settled", F.lit(settled)),
            superseded=ids_df,
        ),
    )
