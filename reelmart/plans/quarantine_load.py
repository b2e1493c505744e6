"""A load that quarantines invalid rows so that the warehouse satisfies its data contracts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.frames import drill_across, union_by_name
from reelmart.operators.lookup import apply_lookups, existence_lookup
from reelmart.plans.ledgers import LEDGERS, init_ledger_backed_source
from reelmart.plans.provenance import record_provenance
from reelmart.plans.steps import build_tables, count_stored_rows, load_verified_source
from reelmart.quality.contracts import CONTRACTS, enforce_contracts
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import (
    FACTS,
    FOREIGN_KEYS,
    TABLES,
    ForeignKey,
    primary_key,
    surrogate_key,
)
from reelmart.storage.scratch import Scratch
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Change, Staging, Warehouse

INVALID, DEPENDENT = "invalid", "dependent"
PARENT_QUARANTINED_SUFFIX = ":set_aside"

# fact_payment.film_key is not a declared foreign key, but it must not be orphaned either.
DEPENDENCIES = (*FOREIGN_KEYS, ForeignKey("fact_payment", "film_key", "dim_film"))


def warehouse_quarantine_load(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load raw extracts, quarantining the rows that violate a contract. See ``quarantine_load``."""
    return quarantine_load(
        load_verified_source(spark, source_dir), Warehouse(spark, location)
    )


def quarantine_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Load the default star schema, excluding invalid rows and the rows that depend on them.

    Surrogate keys are not renumbered. Rejected rows are written to a table of the same name in the warehouse's
    ``quarantine`` area, with ``set_aside_as`` and ``reasons`` columns. Returns the loaded, invalid and dependent
    row counts for each table.
    """
    quarantine_area = warehouse.area("quarantine")
    with Staging(warehouse) as staging, quarantine_area.change() as change:
        _stage_and_quarantine(source, staging, change)
        enforce_contracts(Star(staging))
        staging.promote([*TABLES, *LEDGERS])
    warehouse.register()

    causes_df = union_by_name(
        quarantine_area[name].select(F.lit(name).alias("table_name"), "set_aside_as")
        for name in TABLES
    )
    counts_df = causes_df.groupBy("table_name").agg(
        *(
            F.count_if(F.col("set_aside_as") == cause).alias(f"{cause}_rows")
            for cause in (INVALID, DEPENDENT)
        )
    )
    return drill_across(
        [count_stored_rows(warehouse, "loaded_rows"), counts_df], "table_name"
    ).fillna(0)


def _stage_and_quarantine(
    source: Source, staging: Staging, quarantine_change: Change
) -> None:
    """Build the star schema, writing valid rows to ``staging`` and rejected rows to ``quarantine_change``."""
    quarantined_dfs: dict[str, DataFrame] = {}
    with Scratch(staging.spark) as scratch, staging.change() as staging_change:

        def validate_and_write(df: DataFrame, name: str) -> DataFrame:
            flagged_df = _with_rejection_reasons(df, name, quarantined_dfs)
            if name in FACTS:
                rejected_df = _classify_rejected_rows(
                    staging.sort_out(
                        staging_change, TABLES[name], flagged_df, "reasons"
                    )
                )
                table_df = staging_change.read(name)
            else:
                # Downstream tables look up keys against all members, including quarantined ones.
                table_df = scratch.keep(flagged_df, name)
                rejected_df = _classify_rejected_rows(table_df.dropna(subset="reasons"))
                staging_change.replace(
                    TABLES[name], table_df.filter(F.isnull("reasons"))
                )
            quarantined_dfs[name] = quarantine_change.replace(
                Table.like(name, rejected_df), rejected_df
            )
            return table_df

        deduped_source = init_ledger_backed_source(
            staging_change, source.reduced_once(scratch.keep, "rental")
        )
        build_tables(deduped_source, DEFAULT, TABLES, validate_and_write)
        record_provenance(staging_change, deduped_source)


def _with_rejection_reasons(
    df: DataFrame, name: str, quarantined_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Add comma-separated rejection ``reasons``, null for valid rows. A row's own failures are listed first."""
    parent_failures = []
    for _, column, parent in (
        dependency for dependency in DEPENDENCIES if dependency.table == name
    ):
        quarantined_keys_df = quarantined_dfs[parent].select(
            F.col(surrogate_key(parent)).alias(column)
        )
        other_key = next(key for key in primary_key(name) if key != column)
        df = apply_lookups(
            df,
            [existence_lookup(quarantined_keys_df, column, f"lost_{column}")],
            spread_by=other_key,
        )
        parent_failures.append(
            F.when(F.col(f"lost_{column}"), column + PARENT_QUARANTINED_SUFFIX)
        )

    reasons = F.concat_ws(",", *_contract_failures(name), *parent_failures)
    return df.select(
        *TABLES[name].columns, F.when(reasons != "", reasons).alias("reasons")
    )


def _classify_rejected_rows(rejected_df: DataFrame) -> DataFrame:
    """Add the ``set_aside_as`` cause and split ``reasons`` into an array. Invalid takes precedence over dependent."""
    reasons = F.split("reasons", ",")
    cause = F.when(reasons[0].endswith(PARENT_QUARANTINED_SUFFIX), DEPENDENT).otherwise(
        INVALID
    )
    return rejected_df.select(
        *rejected_df.drop("reasons").columns,
        cause.alias("set_aside_as"),
        reasons.alias("reasons"),
    )


def _contract_failures(name: str) -> list[Column]:
    failures = CONTRACTS[name].failures() if name in CONTRACTS else []
    if name == "dim_category":
        # The only uniqueness check that built rows can fail. Keep the category with the smallest key for each name.
        is_duplicate = (
            F.row_number().over(
                Window.partitionBy("category_name").orderBy("category_key")
            )
            > 1
        )
        failures.append(F.when(is_duplicate, "category_name:unique"))
    return failures
