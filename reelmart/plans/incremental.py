"""Incremental loads that update a single stored table from a new batch instead of rebuilding it.

``refresh_dimension``, ``upsert_rentals`` and ``append_payments`` are safe to rerun after an interruption. The entry
points below them replay an extract as an initial load followed by one incremental batch.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import date_key, month_of_key
from reelmart.functions.measures import cents_total
from reelmart.operators.frames import union_by_name
from reelmart.operators.lookup import Link, materialize_lookups, anti_join_keys
from reelmart.operators.refresh import INSERTED, UPDATED, apply_scd_type1
from reelmart.plans.ledgers import RENTAL_LEDGER, merge_rentals, get_unapplied_rentals
from reelmart.plans.provenance import require_rules, get_stored_rules
from reelmart.plans.steps import store_tables
from reelmart.sources.source import Source
from reelmart.star import dimensions, facts
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT, Rules
from reelmart.star.schema import (
    FACT_PAYMENT,
    FACT_RENTAL,
    TABLES,
    natural_id,
    surrogate_key,
)
from reelmart.storage.scratch import Scratch, materialize
from reelmart.storage.warehouse import Change, Warehouse

KEPT = "kept"

# A replay initially loads rows that arrived before the cutoff. Payment extracts overlap, so their batch starts earlier.
REPLAY_CUTOFF = date(2024, 7, 1)
REPLAY_OVERLAP_START = date(2024, 6, 1)

logger = logging.getLogger(__name__)


def refresh_dimension(source: Source, warehouse: Warehouse, name: str) -> DataFrame:
    """Overwrite a stored dimension from a full snapshot (SCD Type 1), preserving surrogate keys.

    Members missing from the snapshot are deleted, and their keys are never reused. Returns the stored
    dimension with each member's ``change_type``.
    """
    with warehouse.change() as change:
        members_df = overwrite_dimension(source, warehouse, change, name)
    natural_key = natural_id(name)
    return (
        warehouse[name]
        .join(members_df.select(natural_key, "change_type"), natural_key)
        .select(members_df.columns)
    )


def overwrite_dimension(
    source: Source, warehouse: Warehouse, change: Change, name: str
) -> DataFrame:
    """Like ``refresh_dimension``, but within an existing change. Returns the members with their ``change_type``."""
    key = surrogate_key(name)
    current_df = warehouse[name]
    rules = get_stored_rules(warehouse, name)
    last_key = max(
        warehouse.marks(name).get("last_key", 0),
        current_df.agg(F.max(key)).first()[0] or 0,
    )
    members_df = apply_scd_type1(
        current_df,
        dimensions.build_dimension_members(source, name, rules),
        natural_id(name),
        key,
        last_key,
    )
    change.replace(TABLES[name], members_df)
    change.mark(name, last_key=last_key, rules=rules.name)
    return members_df


def upsert_rentals(
    batch: Source, warehouse: Warehouse, lookups: Sequence[Link]
) -> DataFrame:
    """Upsert a batch of rentals into the default fact table, reading and rewriting only the affected ID ranges.

    Unless a newer version has been applied, a rental's latest version replaces its entire stored row, or deletes it
    if its lookups no longer resolve. Returns the stored fact table with each row's ``change_type``.
    """
    require_rules(warehouse, DEFAULT)
    with Scratch(warehouse.spark) as scratch, warehouse.change() as change:
        latest_df = scratch.keep(batch["rental"])
        ids_df = latest_df.select("rental_id")
        existing_df = warehouse.beside(FACT_RENTAL.name, ids_df).join(
            ids_df, "rental_id", "left_semi"
        )
        updated_df = existing_df.select(
            "rental_id", F.lit(UPDATED).alias("change_type")
        )
        changes_df = materialize(
            ids_df.join(updated_df, "rental_id", "left").fillna(INSERTED), "changes"
        )
        merge_rentals(
            change,
            scratch.keep(get_unapplied_rentals(latest_df, warehouse)),
            batch,
            lookups,
            settled=False,
        )
    return (
        warehouse[FACT_RENTAL.name].join(changes_df, "rental_id", "left").fillna(KEPT)
    )


def filter_new_payments(batch: Source, warehouse: Warehouse, table: str) -> Source:
    """Return the batch without the payments already stored in the given date-partitioned table.

    Payments are immutable, so a duplicate falls in the same month as the original. Only those months are read.
    """
    raw_df = batch.delivered("payment")
    months = (
        raw_df.select(month_of_key(date_key(F.col("payment_date"))))
        .distinct()
        .collect()
    )
    existing_ids_df = warehouse.months(table, [month for (month,) in months]).select(
        "payment_id"
    )
    return batch.with_delivery(
        "payment",
        raw_df,
        anti_join_keys(batch["payment"], existing_ids_df, origin=raw_df),
    )


def append_payments(
    batch: Source, warehouse: Warehouse, lookups: Sequence[Link], rules: Rules = DEFAULT
) -> DataFrame:
    """Append a batch's new payments to the fact table, leaving existing rows unchanged. Returns the rows written."""
    with warehouse.change() as change:
        filtered_batch = filter_new_payments(batch, warehouse, FACT_PAYMENT.name)
        written_df = change.insert(
            FACT_PAYMENT.name, facts.payment_facts(filtered_batch, lookups, rules)
        )
        rows_written = written_df.count()
        change.mark(FACT_PAYMENT.name, rows_last_appended=rows_written)
    logger.info("appended %d rows to %s", rows_written, FACT_PAYMENT.name)
    return written_df


def dim_customer_scd1_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: date = REPLAY_CUTOFF,
) -> DataFrame:
    """Load the customers as known before ``cutoff``, then refresh them from the full extract."""
    source = Source.from_extracts(spark, source_dir)
    warehouse = Warehouse(spark, location)
    store_tables(source.arrived("customer", before=cutoff), warehouse, ["dim_customer"])
    return refresh_dimension(source, warehouse, "dim_customer")


def fact_rental_upsert(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: date = REPLAY_CUTOFF,
) -> DataFrame:
    """Load the rentals as known before ``cutoff``, then upsert all later rows as one batch."""
    source = Source.from_extracts(spark, source_dir)
    warehouse = Warehouse(spark, location)
    lookups = materialize_lookups(
        facts.rental_lookups(source, StarBuilder(source, stored=warehouse))
    )
    with warehouse.change() as change:
        initial_df = source.arrived("rental", before=cutoff)["rental"].withColumn(
            "is_settled", F.lit(False)
        )
        initial_source = source.with_rows(
            "rental", change.replace(RENTAL_LEDGER, initial_df)
        )
        change.replace(
            FACT_RENTAL, facts.rental_facts(initial_source, lookups, DEFAULT)
        )
    return upsert_rentals(source.arrived("rental", since=cutoff), warehouse, lookups)


def fact_payment_append(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: date = REPLAY_CUTOFF,
    overlap_start: date = REPLAY_OVERLAP_START,
) -> DataFrame:
    """Load the payments that arrived before ``cutoff``, then append those that arrived on or after ``overlap_start``.

    Returns the number of rows written by each load and the total amount, per payment month.
    """
    source = Source.from_extracts(spark, source_dir)
    warehouse = Warehouse(spark, location)
    lookups = materialize_lookups(
        facts.payment_lookups(source, StarBuilder(source, stored=warehouse), DEFAULT)
    )
    with warehouse.change() as change:
        change.create(FACT_PAYMENT)
    initial_df = append_payments(
        source.arrived("payment", before=cutoff), warehouse, lookups
    )
    appended_df = append_payments(
        source.arrived("payment", since=overlap_start), warehouse, lookups
    )

    stored_df = union_by_name(
        [
            initial_df.withColumn("appended", F.lit(False)),
            appended_df.withColumn("appended", F.lit(True)),
        ]
    )
    return stored_df.groupBy(month_of_key(F.col("date_key")).alias("month_key")).agg(
        F.count_if(~F.col("appended")).alias("rows_before"),
        F.count_if("appended").alias("rows_appended"),
        cents_total("payment_amount").alias("total_amount"),
    )
