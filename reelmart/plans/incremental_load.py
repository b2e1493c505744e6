"""Incremental load of the entire star schema. The result matches a full rebuild except for surrogate keys."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently, run_concurrently
from reelmart.operators.frames import drill_across, union_by_name
from reelmart.operators.key_sets import KeySet
from reelmart.operators.lookup import apply_lookups, existence_lookup
from reelmart.operators.profiling import count_rows_by_table
from reelmart.plans.incremental import (
    REPLAY_CUTOFF,
    overwrite_dimension,
    filter_new_payments,
)
from reelmart.plans.ledgers import (
    INVENTORY_LEDGER,
    RENTAL_LEDGER,
    merge_rentals,
    init_ledgers,
    get_unapplied_rentals,
)
from reelmart.plans.provenance import record_provenance, require_rules
from reelmart.plans.steps import build_tables, store_tables, count_stored_rows
from reelmart.sources.corrections import Corrections
from reelmart.sources.source import Source
from reelmart.star import facts
from reelmart.star.build import StarBuilder
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import (
    BRIDGES,
    DIM_DATE,
    DIMENSIONS,
    FACT_PAYMENT,
    FACTS,
    TABLES,
)
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Change, Warehouse


def warehouse_incremental_load(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: date = REPLAY_CUTOFF,
) -> DataFrame:
    """Load the star schema with the data known before ``cutoff``, then apply all later rows and the corrections."""
    source = Source.from_extracts(spark, source_dir)
    warehouse = Warehouse(spark, location)
    store_tables(source.known_before(cutoff), warehouse, TABLES)
    corrections = Corrections(spark, source_dir, source)
    batch = source.arrived("rental", since=cutoff).arrived("payment", since=cutoff)
    return incremental_load(
        corrections.corrected_source(),
        warehouse,
        corrections.with_missed_rentals(batch),
    )


def incremental_load(
    source: Source, warehouse: Warehouse, batch: Source | None = None
) -> DataFrame:
    """Update a default star schema from a newer source, and return each table's ``rows_before`` and ``rows_after``.

    Dimensions are overwritten with their keys preserved; dates and bridges are rebuilt. ``batch`` holds the rentals
    and payments added to the source since the last load, regardless of timestamp, and may repeat older ones.
    Only those rows, and rows affected by inventory or dimension changes, are merged into the facts. Without a batch
    the facts are rebuilt, which is cheaper than detecting new rows.

    All eleven tables are committed atomically. Data contracts are not checked.
    """
    require_rules(warehouse, DEFAULT)
    tables_before = {name: warehouse[name] for name in TABLES}
    with Scratch(warehouse.spark) as scratch, warehouse.change() as change:
        dim_names = [name for name in DIMENSIONS if name != DIM_DATE.name]
        map_concurrently(
            lambda name: overwrite_dimension(source, warehouse, change, name), dim_names
        )
        dim_dfs = {name: change.read(name) for name in dim_names}
        if batch is None:
            init_ledgers(change, source)
        else:
            _merge_facts(source, batch, Star(dim_dfs), warehouse, change, scratch)
        current_source = source.with_rows("rental", change.read(RENTAL_LEDGER.name))
        tables_to_rebuild = (DIM_DATE.name, *BRIDGES, *(FACTS if batch is None else ()))
        build_tables(
            current_source,
            DEFAULT,
            tables_to_rebuild,
            lambda df, name: change.replace(TABLES[name], df),
            dim_dfs,
        )
        record_provenance(change, source)
    return drill_across(
        [
            count_rows_by_table(tables_before, "rows_before"),
            count_stored_rows(warehouse, "rows_after"),
        ],
        "table_name",
    )


def _merge_facts(
    source: Source,
    batch: Source,
    star: Star,
    warehouse: Warehouse,
    change: Change,
    scratch: Scratch,
) -> None:
    """Rebuild and merge new or affected rentals, then payments, which derive their film and store from rentals."""
    old_lookups = facts.build_lookup_tables(
        source.with_rows("inventory", warehouse[INVENTORY_LEDGER.name]), Star(warehouse)
    )
    new_lookups = facts.build_lookup_tables(source, star)

    def find_changed_ids(key: str) -> DataFrame:
        union_df = union_by_name([old_lookups[key], new_lookups[key]])
        return scratch.keep(
            union_df.groupBy(*union_df.columns)
            .count()
            .filter("count = 1")
            .select(key)
            .distinct(),
            key,
        )

    def build_key_set(df: DataFrame, key: str) -> KeySet:
        return KeySet(df.select(key), scratch.keep)

    changed_ids = dict(
        zip(new_lookups, map_concurrently(find_changed_ids, new_lookups))
    )
    ledger_df = warehouse[RENTAL_LEDGER.name]
    stale_df = _flag_affected_rows(ledger_df, "rental_id", changed_ids).filter(
        "is_reached OR NOT is_settled"
    )
    new_df = scratch.keep(get_unapplied_rentals(batch.delivered("rental"), warehouse))
    rentals_df = union_by_name(
        [
            new_df,
            scratch.keep(
                build_key_set(new_df, "rental_id")
                .outside(stale_df)
                .select(new_df.columns)
            ),
        ]
    )
    merge_rentals(
        change, rentals_df, source, facts.rental_lookups(source, star), settled=True
    )

    raw_payments_df = source.delivered("payment")
    changed_dim_ids = {key: changed_ids[key] for key in ("staff_id", "customer_id")}
    dim_affected_df = _flag_affected_rows(
        raw_payments_df, "payment_id", changed_dim_ids
    ).filter("is_reached")
    rental_affected_df = build_key_set(rentals_df, "rental_id").among(
        raw_payments_df, spread_by="payment_id"
    )
    new_df = scratch.keep(
        filter_new_payments(batch, warehouse, FACT_PAYMENT.name)["payment"]
    )
    stale_df = build_key_set(new_df, "payment_id").outside(
        union_by_name([dim_affected_df, rental_affected_df]).select(new_df.columns)
    )
    payments_df = union_by_name([new_df, scratch.keep(stale_df.distinct())])
    rental_inventory_df = change.read(RENTAL_LEDGER.name).select(
        "rental_id", "inventory_id"
    )
    paid_rentals_df = scratch.keep(
        build_key_set(payments_df, "rental_id").among(rental_inventory_df)
    )
    builder = StarBuilder(
        source.with_rows("payment", payments_df).with_rows("rental", paid_rentals_df),
        stored=star.stored,
    )
    run_concurrently(
        lambda: change.merge(
            FACT_PAYMENT.name,
            builder[FACT_PAYMENT.name],
            superseded=payments_df.select("payment_id"),
        ),
        lambda: change.replace(INVENTORY_LEDGER, source["inventory"]),
    )
    map_concurrently(change.compact, (*FACTS, RENTAL_LEDGER.name))


def _flag_affected_rows(
    df: DataFrame, id_column: str, changed_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``is_reached``, true for rows that reference a changed ID. Small change sets need a scan but no shuffle."""
    flag_columns = {key: f"changed_{key}" for key in changed_ids}
    lookups = [
        existence_lookup(ids_df, key, flag_columns[key])
        for key, ids_df in changed_ids.items()
    ]
    flagged_df = apply_lookups(df, lookups, spread_by=id_column, origin=df)
    return flagged_df.withColumn(
        "is_reached", F.coalesce(*flag_columns.values(), F.lit(False))
    )
