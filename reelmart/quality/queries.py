"""Standalone entry points that run each profile, rule and check on a directory of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import profiling
from reelmart.quality import constraints, contracts, reconciliation, source_rules
from reelmart.quality.comparison import compare_rule_sets
from reelmart.quality.duplicates import cluster_customers
from reelmart.sources.extracts import (
    read_extract,
    read_extracts,
    read_extracts_as_written,
)
from reelmart.sources.source import Source
from reelmart.star.build import StarBuilder
from reelmart.star.rules import STRICT
from reelmart.star.schema import DIMENSIONS, FACTS
from reelmart.storage.warehouse import Warehouse

PREVIEWED_EXTRACTS = ("rentals", "payments")
_VIOLATION_COLUMNS = ("table_name", "column_name", "check_name", "violations")


def source_profile(
    spark: SparkSession, source_dir: str, audit: Warehouse | None = None
) -> DataFrame:
    """Count the rows, duplicate rows and null values in every extract.

    The profile is stored in ``audit``, along with five-row previews of the rentals and payments.
    """
    audit = Warehouse(spark) if audit is None else audit
    raw_extracts = read_extracts(spark, source_dir)
    previews = {
        f"{name}_preview": profiling.preview(raw_extracts[name])
        for name in PREVIEWED_EXTRACTS
    }
    audit.replace({"source_profile": profiling.profile_tables(raw_extracts)} | previews)
    return audit["source_profile"]


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position, type and null count of every column as stored in the extract files."""
    return profiling.profile_columns(read_extracts_as_written(spark, source_dir))


def rentals_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five rows of the rental extract with the lowest ids."""
    return profiling.preview(read_extract(spark, source_dir, "rentals"))


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each raw extract for primary key violations."""
    return constraints.extract_key_violations(read_extracts(spark, source_dir))


def dq_rental_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals with a missing rental date or a return date before the rental date."""
    return source_rules.find_invalid_rental_dates(
        Source.from_extracts(spark, source_dir)
    )


def dq_nonpositive_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments with a zero or negative amount."""
    return source_rules.find_nonpositive_payments(
        Source.from_extracts(spark, source_dir)
    )


def dq_orphan_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments whose customer or staff member doesn't exist."""
    return source_rules.find_orphan_payments(Source.from_extracts(spark, source_dir))


def dq_unresolved_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find rentals whose inventory item doesn't exist or doesn't resolve to a film and a store."""
    return source_rules.find_unresolved_rentals(Source.from_extracts(spark, source_dir))


def dq_duplicate_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find emails shared by multiple active customers."""
    return source_rules.shared_emails(Source.from_extracts(spark, source_dir))


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster active and inactive accounts that are transitively linked by shared emails or addresses."""
    return cluster_customers(Source.from_extracts(spark, source_dir)["customer"])


def dq_invalid_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find films with a zero or negative rate, or without a recognized rating."""
    return source_rules.invalid_films(Source.from_extracts(spark, source_dir))


def source_quality_audit(
    spark: SparkSession, source_dir: str, audit: Warehouse | None = None
) -> DataFrame:
    """Return violation counts for all ten source rules and store the violating rows in ``audit``."""
    audit = Warehouse(spark) if audit is None else audit
    return source_rules.audit_source(Source.from_extracts(spark, source_dir), audit)


def validate_dimension_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations per contract check for the seven dimensions built with the default rules."""
    star = StarBuilder.from_extracts(spark, source_dir).number()
    return contracts.contract_findings(star, DIMENSIONS).select(*_VIOLATION_COLUMNS)


def validate_fact_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations per contract check for the two fact tables built with the default rules."""
    star = StarBuilder.from_extracts(spark, source_dir)
    return contracts.contract_findings(star, FACTS).select(*_VIOLATION_COLUMNS)


def validation_column_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the type, nulls, uniqueness and status of every contract column under the default rules."""
    return contracts.build_column_reports(
        StarBuilder.from_extracts(spark, source_dir).number()
    )


def check_column_limits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count not-null, string length and numeric range violations in the star schema built with the strict rules."""
    return constraints.column_limit_violations(
        StarBuilder.from_extracts(spark, source_dir, STRICT, numbered=False)
    )


def dropped_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every rental and payment that the default load drops, with the reasons."""
    star = StarBuilder.from_extracts(spark, source_dir, numbered=False)
    return reconciliation.find_dropped_rows(star.source, star)


def warehouse_build_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return summary statistics for the star schema built with the default rules."""
    return reconciliation.build_stats(
        StarBuilder.from_extracts(spark, source_dir, numbered=False)
    )


def rule_set_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare rentals, late returns and revenue per store under the default and strict rules."""
    return compare_rule_sets(Source.from_extracts(spark, source_dir))
