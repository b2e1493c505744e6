"""The recommended full load, and a variant with a data quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently, run_concurrently
from reelmart.functions.measures import MONEY_TOTAL, verdict
from reelmart.operators.frames import drill_across
from reelmart.operators.profiling import key_profile_aggregates, profile_tables
from reelmart.operators.versions import get_latest_versions
from reelmart.plans.ledgers import LEDGERS
from reelmart.plans.steps import (
    load_order,
    store_tables,
    count_stored_rows,
    load_verified_source,
)
from reelmart.quality.contracts import (
    CONTRACTS,
    contract_findings,
    summarize_findings_by_table,
)
from reelmart.quality.reconciliation import fact_totals
from reelmart.sources.source import VERSIONED_TABLES, Source, source_key
from reelmart.star.model import Star
from reelmart.star.schema import TABLES
from reelmart.storage.scratch import Scratch
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Staging, Warehouse


def warehouse_full_load(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Take raw extracts to a stored, validated and reconciled star by the default rules. See ``full_load``."""
    return full_load(
        load_verified_source(spark, source_dir), Warehouse(spark, location)
    )


def warehouse_gated_load(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load raw extracts only if every table satisfies its data contract. See ``gated_load``."""
    return gated_load(
        load_verified_source(spark, source_dir), Warehouse(spark, location)
    )


def full_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Profile, build, validate, atomically replace all eleven tables, and reconcile the facts with the source.

    Violations are reported but don't fail the load. The profile, findings and totals are written to the
    warehouse's ``audit`` area. Returns one row per table with its row and violation counts. Fact tables also
    include the source row count, the amount difference and a status.
    """
    audit_area = warehouse.area("audit")
    with Scratch(warehouse.spark) as scratch, Staging(
        warehouse
    ) as staging, audit_area.change() as audit_change:

        def write_audit_table(name: str, df: DataFrame) -> DataFrame:
            return audit_change.replace(Table.like(name, df), df)

        deduped_source, profile_df = _deduplicate_and_profile(source, scratch)
        write_audit_table("source_profile", profile_df)
        store_tables(deduped_source, staging, TABLES)
        findings_df = summarize_findings_by_table(
            write_audit_table("contract_findings", contract_findings(Star(staging)))
        )
        staging.promote([*TABLES, *LEDGERS])
        run_concurrently(
            warehouse.register,
            lambda: write_audit_table(
                "fact_totals", fact_totals(deduped_source, Star(warehouse))
            ),
        )

    summary_dfs = [
        load_order(warehouse.spark),
        count_stored_rows(warehouse),
        findings_df,
        audit_area["fact_totals"],
    ]
    amount_diff = (F.col("source_amount") - F.col("stored_amount")).cast(MONEY_TOTAL)
    is_reconciled = (F.col("row_count") == F.col("source_count")) & (
        F.coalesce(amount_diff, F.lit(0)) == 0
    )
    return (
        drill_across(summary_dfs, "table_name")
        .select(
            "table_name",
            "load_order",
            "row_count",
            F.coalesce("violations", F.lit(0)).alias("violations"),
            "source_count",
            amount_diff.alias("amount_gap"),
            F.when(F.col("source_count").isNotNull(), verdict(is_reconciled)).alias(
                "status"
            ),
        )
        .orderBy("load_order")
    )


def gated_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Replace all eleven tables if every contract check passes; otherwise replace none.

    Findings are always written to the ``audit`` area. Returns one row per validated table summarizing the staged
    data, the failures, the stored row count after the load, and whether the load was ``published``.
    """
    warehouse.ensure(*TABLES.values())
    with Staging(warehouse) as staging:
        findings_df = _stage_and_validate(source, staging, warehouse.area("audit"))
        should_publish = findings_df.filter(F.col("violations") > 0).isEmpty()
        if should_publish:
            staging.promote([*TABLES, *LEDGERS])
            warehouse.register()

    summary_dfs = [
        summarize_findings_by_table(findings_df).drop("violations"),
        count_stored_rows(warehouse, "stored_rows", CONTRACTS),
    ]
    return drill_across(summary_dfs, "table_name").withColumn(
        "published", F.lit(should_publish)
    )


def _deduplicate_and_profile(
    source: Source, scratch: Scratch
) -> tuple[Source, DataFrame]:
    """Return the source with rentals and payments deduplicated, along with its profile.

    These two tables are read and shuffled by ID only once, with their profiling metrics computed in the same
    aggregation. The other tables are profiled concurrently.
    """
    large_dfs = {name: source.delivered(name) for name in ("rental", "payment")}
    other_tables = [name for name in source if name not in large_dfs]

    def deduplicate(name: str) -> DataFrame:
        profile_aggs = key_profile_aggregates(
            large_dfs[name], "last_update" if name in VERSIONED_TABLES else None
        )
        return scratch.keep(
            get_latest_versions(
                large_dfs[name], *source_key(name), "last_update", **profile_aggs
            ),
            name,
        )

    deduped_dfs, profile_df = run_concurrently(
        lambda: dict(zip(large_dfs, map_concurrently(deduplicate, large_dfs))),
        lambda: scratch.keep(
            profile_tables({name: source.delivered(name) for name in other_tables}),
            "profile",
        ),
    )
    for name, df in deduped_dfs.items():
        source = source.with_rows(name, df.select(large_dfs[name].columns))
    return source, profile_df.union(profile_tables(large_dfs, deduped_dfs))


def _stage_and_validate(
    source: Source, staging: Staging, audit_area: Warehouse
) -> DataFrame:
    """Build the star schema in staging, then store and return its contract findings."""
    store_tables(source, staging, TABLES)
    audit_area.replace({"contract_findings": contract_findings(Star(staging))})
    return audit_area["contract_findings"]
