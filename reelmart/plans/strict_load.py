"""The strict load: recreate the warehouse and insert only rows whose parent rows exist."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently, run_concurrently
from reelmart.operators.frames import drill_across, literal_rows, union_by_name
from reelmart.operators.profiling import count_rows_by_table
from reelmart.plans.provenance import record_provenance, require_rules
from reelmart.plans.steps import (
    build_tables,
    load_order,
    store_tables,
    count_stored_rows,
    load_verified_source,
)
from reelmart.quality.constraints import (
    invalid_row_condition,
    constraint_violations,
    collect_key_findings,
    find_invalid_rows,
)
from reelmart.quality.reconciliation import control_totals, source_totals
from reelmart.quality.source_rules import audit_source
from reelmart.quality.warehouse_rules import audit_warehouse
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import STRICT
from reelmart.star.schema import (
    BRIDGES,
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACTS,
    TABLES,
    subject,
)
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Staging, Warehouse


def warehouse_full_load_strict(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load raw extracts into the star schema using the strict rules, then audit it. See ``strict_load``."""
    return strict_load(
        load_verified_source(spark, source_dir), Warehouse(spark, location)
    )


def warehouse_gated_load_strict(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load raw extracts using the strict rules only if every constraint passes. See ``gated_strict_load``."""
    return gated_strict_load(
        load_verified_source(spark, source_dir), Warehouse(spark, location)
    )


def load_dimensions_strict(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Recreate the warehouse, load its dimensions and bridges, and list the catalog tables with row counts."""
    warehouse = Warehouse(spark, location)
    warehouse.recreate(TABLES.values())
    _insert(Source.from_extracts(spark, source_dir), warehouse, DIMENSIONS + BRIDGES)
    return list_tables(warehouse)


def load_facts_strict(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load both fact tables using the stored dimension keys, and return source and warehouse control totals.

    Missing dimensions are loaded first, and dimensions loaded with the default rules are rejected.
    Fact rows from previous runs are cleared.
    """
    source = Source.from_extracts(spark, source_dir)
    warehouse = Warehouse(spark, location)
    require_rules(warehouse, STRICT, DIMENSIONS)
    store_tables(
        source,
        warehouse,
        [name for name in FACT_DIMENSIONS if not warehouse.marks(name)],
        STRICT,
    )
    with warehouse.change() as change:
        for name in FACTS:
            change.create(TABLES[name])
    _insert(source, warehouse, FACTS)
    return control_totals(source, Star(warehouse))


def strict_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Audit the source, recreate the warehouse, load all eleven tables, and audit the stored data.

    Violations are reported but don't fail the load. Violating rows and summaries for all fifteen rules, and the key,
    null and size constraint results, are written to the warehouse's ``audit`` area. Returns one row per table with
    its stored, source and dropped row counts.
    """
    audit = warehouse.area("audit")
    with Scratch(warehouse.spark) as scratch:
        source = source.reduced_once(scratch.keep, "rental", "customer")
        audit.replace(
            {
                "source_rules": audit_source(source, audit),
                "source_counts": _source_counts(source),
            }
        )
        warehouse.recreate(TABLES.values())
        _insert(source, warehouse, TABLES)
        star = Star(warehouse.pinned())
        run_concurrently(
            lambda: audit.replace({"constraints": constraint_violations(star)}),
            lambda: audit.replace(
                {"warehouse_rules": audit_warehouse(source, star, audit)}
            ),
        )

    metric_dfs = [
        load_order(warehouse.spark),
        count_stored_rows(warehouse),
        audit["source_counts"],
    ]
    summary = drill_across(metric_dfs, "table_name")
    return summary.withColumn(
        "dropped_rows", F.col("source_count") - F.col("row_count")
    ).orderBy("load_order")


def gated_strict_load(source: Source, warehouse: Warehouse) -> DataFrame:
    """Stage a strict build and publish all eleven tables only if all null, size, key and foreign key checks pass.

    Invalid rows are written to ``refused_<table>`` in the ``audit`` area with the constraints they violate. Returns
    each table's ``built_rows``, its ``bad_rows`` with a null or oversized value, its ``stored_rows`` after the load,
    and whether the load was ``published``.
    """
    audit = warehouse.area("audit")
    reject_tables = [f"refused_{name}" for name in TABLES]
    warehouse.ensure(*TABLES.values())
    with Staging(warehouse) as staging:
        store_tables(source, staging, TABLES, STRICT)
        staged = staging.pinned()
        findings = collect_key_findings(Star(staged))
        invalid_dfs = map_concurrently(
            lambda name: find_invalid_rows(Star(staged), name, findings), TABLES
        )
        audit.replace(
            dict(zip(reject_tables, invalid_dfs))
            | {"built_rows": count_rows_by_table(staged, "built_rows")}
        )
        published = union_by_name(
            audit[name].select("broken") for name in reject_tables
        ).isEmpty()
        if published:
            staging.promote(TABLES)
    warehouse.register()

    bad_rows = {
        name: audit[table].filter(invalid_row_condition(name))
        for name, table in zip(TABLES, reject_tables)
    }
    metric_dfs = [
        audit["built_rows"],
        count_rows_by_table(bad_rows, "bad_rows"),
        count_stored_rows(warehouse, "stored_rows"),
    ]
    return drill_across(metric_dfs, "table_name").withColumn(
        "published", F.lit(published)
    )


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the catalog tables of a registered warehouse with their comments and row counts."""
    comments = warehouse.database.comments()
    catalog_df = literal_rows(
        warehouse.spark,
        list(comments.items()),
        table_name="string",
        table_comment="string",
    )
    return drill_across(
        [catalog_df, count_rows_by_table(warehouse.pinned())], "table_name"
    ).orderBy("table_name")


def _source_counts(source: Source) -> DataFrame:
    """Count the source rows per ``table_name``. Payments are counted without first deduplicating the table."""
    deduplicated = {
        name: source[subject(name)]
        for name in TABLES
        if name not in ("dim_date", "fact_payment")
    }
    return union_by_name(
        [
            count_rows_by_table(deduplicated, "source_count"),
            source_totals(source, "fact_payment").drop("source_amount"),
        ]
    )


def _insert(source: Source, warehouse: Warehouse, names: Collection[str]) -> None:
    """Insert into existing tables by column name, parent tables first, using keys from the stored dimensions."""
    dimensions = {
        name: warehouse[name]
        for name in DIMENSIONS
        if name in warehouse and name not in names
    }
    with warehouse.change() as change:
        build_tables(
            source, STRICT, names, lambda df, name: change.insert(name, df), dimensions
        )
        record_provenance(change, source, STRICT)
