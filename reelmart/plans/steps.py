"""Common steps shared by the load plans."""

from collections import ChainMap
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import map_concurrently
from reelmart.operators.frames import literal_rows
from reelmart.operators.profiling import count_rows_by_table
from reelmart.plans.ledgers import init_ledger_backed_source
from reelmart.plans.provenance import needs_ledgers, record_provenance, require_rules
from reelmart.sources.extracts import verify_extracts
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT, Rules
from reelmart.star.schema import (
    BRIDGES,
    DIMENSIONS,
    FACT_DIMENSIONS,
    FACTS,
    TABLES,
    subject,
)
from reelmart.storage.scratch import Scratch
from reelmart.storage.warehouse import Warehouse


def load_verified_source(spark: SparkSession, source_dir: str) -> Source:
    """Verify that every extract in a directory has its declared columns, then load them as a ``Source``."""
    verify_extracts(spark, source_dir)
    return Source.from_extracts(spark, source_dir)


def group_by_dependency_level(
    names: Collection[str], rules: Rules = DEFAULT
) -> list[list[str]]:
    """Group tables into levels ordered by key dependencies. Tables in the same level can be built concurrently."""
    if rules.payments_follow_copy:
        order = [DIMENSIONS, BRIDGES + FACTS]
    else:
        order = [DIMENSIONS, (*BRIDGES, "fact_rental"), ("fact_payment",)]
    return [
        level for group in order if (level := [name for name in group if name in names])
    ]


def build_tables(
    source: Source,
    rules: Rules,
    names: Collection[str],
    write_table: Callable[[DataFrame, str], DataFrame],
    stored: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build tables in dependency order and pass each to ``write_table``, which writes it and reads it back.

    Downstream tables look up keys in the written or already ``stored`` tables, so nothing is recomputed.
    Raises ``SchemaError`` before writing a table that doesn't match its declared columns and types.
    """
    written: dict[str, DataFrame] = {}
    star = StarBuilder(source, rules, ChainMap(written, stored or {}))

    def build_table(name: str) -> DataFrame:
        TABLES[name].require(star[name])
        return write_table(star[name], name)

    for level in group_by_dependency_level(names, rules):
        # Assign surrogate keys up front, or two concurrent fact builds would both count the unstored dimensions.
        star.number(FACT_DIMENSIONS if set(FACTS) <= set(level) else ())
        written.update(zip(level, map_concurrently(build_table, level)))
    return written


def store_tables(
    source: Source, warehouse: Warehouse, names: Collection[str], rules: Rules = DEFAULT
) -> None:
    """Build the given tables directly into the warehouse without data quality checks, and publish them together."""
    with Scratch(warehouse.spark) as scratch, warehouse.change() as change:
        source = source.reduced_once(
            scratch.keep, *(subject(name) for name in FACTS if name in names)
        )
        if needs_ledgers(names, rules):
            source = init_ledger_backed_source(change, source)
        build_tables(
            source, rules, names, lambda df, name: change.replace(TABLES[name], df)
        )
        record_provenance(change, source, rules)


def get_or_create_warehouse(
    spark: SparkSession,
    source: Source,
    location: str | None,
    names: Collection[str],
    rules: Rules = DEFAULT,
) -> Warehouse:
    """Return the warehouse at ``location``, loading the given tables first only if it has no tables at all.

    Raises ``ValueError`` if a requested table is missing or was loaded with a different rule set.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse:
        store_tables(source, warehouse, names, rules)
    if missing := [name for name in names if name not in warehouse]:
        raise ValueError(f"{warehouse.location} lacks {', '.join(missing)}")
    require_rules(warehouse, rules, names)
    return warehouse


def count_stored_rows(
    warehouse: Warehouse,
    count_column: str = "row_count",
    names: Collection[str] = tuple(TABLES),
) -> DataFrame:
    """Count the rows stored in the warehouse per ``table_name``."""
    return count_rows_by_table({name: warehouse[name] for name in names}, count_column)


def load_order(spark: SparkSession) -> DataFrame:
    """Return each ``table_name`` with its 1-based ``load_order``."""
    positions = [(name, position) for position, name in enumerate(TABLES, start=1)]
    return literal_rows(spark, positions, table_name="string", load_order="int")
