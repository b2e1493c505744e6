"""Audits of a stored warehouse. If no warehouse exists at the location, the audited tables are loaded first."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans.incremental import REPLAY_CUTOFF
from reelmart.plans.steps import get_or_create_warehouse
from reelmart.quality.constraints import constraint_violations
from reelmart.quality.drift import find_drifted_rows
from reelmart.quality.reconciliation import reconcile
from reelmart.quality.warehouse_rules import audit_warehouse
from reelmart.sources.corrections import Corrections
from reelmart.sources.source import Source
from reelmart.star.model import Star
from reelmart.star.rules import STRICT
from reelmart.star.schema import FACT_DIMENSIONS, FACTS, TABLES


def reconciliation_summary(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Reconcile the stored facts with the source on rental count, payment count and revenue."""
    source = Source.from_extracts(spark, source_dir)
    return reconcile(
        source, Star(get_or_create_warehouse(spark, source, location, FACTS))
    )


def warehouse_quality_audit(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Run the five post-load rules on the stored strict star schema, writing violations to the ``audit`` area."""
    source = Source.from_extracts(spark, source_dir)
    warehouse = get_or_create_warehouse(
        spark, source, location, FACT_DIMENSIONS + FACTS, STRICT
    )
    return audit_warehouse(source, Star(warehouse), warehouse.area("audit"))


def check_warehouse_constraints(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Report primary key, natural key, foreign key, null and size constraint violations in the strict star schema."""
    source = Source.from_extracts(spark, source_dir)
    return constraint_violations(
        Star(get_or_create_warehouse(spark, source, location, TABLES, STRICT))
    )


def warehouse_drift_audit(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    cutoff: date = REPLAY_CUTOFF,
) -> DataFrame:
    """Return the rows that differ between the stored default star schema and the corrected extracts.

    A new warehouse is first loaded with the data known before ``cutoff``. An existing one is not modified.
    """
    source = Source.from_extracts(spark, source_dir)
    warehouse = get_or_create_warehouse(
        spark, source.known_before(cutoff), location, TABLES
    )
    corrected_source = Corrections(spark, source_dir, source).corrected_source()
    return find_drifted_rows(corrected_source, Star(warehouse.pinned()))
