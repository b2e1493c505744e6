"""Command-line interface. Each subcommand runs one job and prints its summary."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart.models.scoring import MODELS
from reelmart.operators.profiling import profile_columns, profile_tables
from reelmart.plans.full_load import full_load, gated_load
from reelmart.plans.incremental_load import incremental_load
from reelmart.plans.provenance import get_stored_rules
from reelmart.plans.publishing import (
    ADDITIONAL_REPORTS,
    publish_reports,
    get_report_definitions,
)
from reelmart.plans.quarantine_load import quarantine_load
from reelmart.plans.resumable_load import resumable_load
from reelmart.plans.steps import count_stored_rows, load_verified_source
from reelmart.plans.strict_load import gated_strict_load, list_tables, strict_load
from reelmart.quality.constraints import constraint_violations
from reelmart.quality.contracts import build_column_reports
from reelmart.quality.drift import find_drifted_rows
from reelmart.quality.reconciliation import reconcile
from reelmart.quality.source_rules import audit_source
from reelmart.quality.warehouse_rules import audit_warehouse
from reelmart.session import tune_id_ranges, tune_shuffle_partitions, start_session
from reelmart.sources.corrections import Corrections
from reelmart.sources.database import Connection, export_tables, extract_tables
from reelmart.sources.feeds import read_feed
from reelmart.sources.snapshot import open_snapshot, snapshot_shapes, store_snapshot
from reelmart.sources.source import SOURCE_TABLES, Source
from reelmart.star.model import Star
from reelmart.star.schema import TABLES
from reelmart.storage import files
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import payments, rentals

LOADS = {
    "default": full_load,
    "gated": gated_load,
    "quarantine": quarantine_load,
    "strict": strict_load,
    "gated-strict": gated_strict_load,
}
STREAMS = {
    "payment-fact": ("payments", payments.feed_payment_fact),
    "daily-revenue": ("payments", payments.track_daily_store_revenue),
    "payment-quality": ("payments", payments.monitor_payment_quality),
    "rental-fact": ("rentals", rentals.feed_rental_fact),
    "exposure": ("rentals", rentals.track_unreturned_exposure),
}
EXIT_REJECTED = 3

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit code, which is ``EXIT_REJECTED`` if a gated load published nothing."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelmart").setLevel(logging.INFO)
    spark = spark or start_session(
        dict(setting.split("=", 1) for setting in options.conf)
    )
    input_paths = (
        getattr(options, name, None) for name in ("extracts", "snapshot", "location")
    )
    input_bytes = files.size(spark, next(filter(None, input_paths)))
    tune_shuffle_partitions(spark, input_bytes)
    tune_id_ranges(spark, input_bytes)
    summary_df = options.job(
        Warehouse(spark, options.location, options.database), options
    )
    summary_df.show(options.rows, truncate=False)
    is_gated = getattr(options, "mode", "").startswith("gated")
    return EXIT_REJECTED if is_gated and not summary_df.first().published else 0


def _source(spark: SparkSession, options: Options) -> Source:
    if options.extracts:
        return load_verified_source(spark, options.extracts)
    return open_snapshot(Warehouse(spark, options.snapshot))


def _snapshot(snapshot: Warehouse, options: Options) -> DataFrame:
    """Snapshot the fifteen source tables from extracts, or else from the database configured in the environment."""
    if options.extracts:
        return store_snapshot(
            load_verified_source(snapshot.spark, options.extracts), snapshot
        )
    extract_tables(Connection.from_environment(), SOURCE_TABLES.values(), snapshot)
    return snapshot_shapes(snapshot)


def _load(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a full load of the star schema."""
    return LOADS[options.mode](_source(warehouse.spark, options), warehouse)


def _resume(warehouse: Warehouse, options: Options) -> DataFrame:
    """Load the star schema table by table, resuming where a previous run stopped."""
    return resumable_load(options.extracts, warehouse)


def _update(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run an incremental load, preserving existing surrogate keys."""
    spark = warehouse.spark
    source = _source(warehouse.spark, options)
    delivery = (
        Source.from_extracts(spark, options.delivery) if options.delivery else None
    )
    if options.corrections:
        corrections = Corrections(spark, options.corrections, source)
        source = corrections.corrected_source()
        delivery = delivery and corrections.with_missed_rentals(delivery)
    return incremental_load(source, warehouse, delivery)


def _drift(warehouse: Warehouse, options: Options) -> DataFrame:
    """List warehouse rows that are missing, obsolete or changed relative to the source."""
    source = _source(warehouse.spark, options)
    if options.corrections:
        source = Corrections(
            warehouse.spark, options.corrections, source
        ).corrected_source()
    return find_drifted_rows(
        source, Star(warehouse.pinned()), get_stored_rules(warehouse)
    )


def _profile(warehouse: Warehouse, options: Options) -> DataFrame:
    """Profile source row, duplicate and null counts by table and by column, and save both profiles."""
    source = _source(warehouse.spark, options)
    audit = warehouse.area("audit")
    tables = {name: source.delivered(name) for name in source}
    audit.replace(
        {
            "source_profile": profile_tables(tables),
            "source_column_profile": profile_columns(tables),
        }
    )
    return audit["source_profile"]


def _validate(warehouse: Warehouse, _: Options) -> DataFrame:
    """Check every stored column against its data contract."""
    return build_column_reports(Star(warehouse.pinned()))


def _constraints(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the key, null and size constraints that the stored tables violate."""
    return constraint_violations(Star(warehouse.pinned())).filter("violations > 0")


def _audit_source(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the ten source data quality rules and save the audit results."""
    return audit_source(_source(warehouse.spark, options), warehouse.area("audit"))


def _audit_warehouse(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the five post-load data quality rules and save the audit results."""
    return audit_warehouse(
        _source(warehouse.spark, options), Star(warehouse), warehouse.area("audit")
    )


def _reconcile(warehouse: Warehouse, options: Options) -> DataFrame:
    """Reconcile the fact tables against the source."""
    return reconcile(_source(warehouse.spark, options), Star(warehouse))


def _report(warehouse: Warehouse, options: Options) -> DataFrame:
    """Print one report."""
    reports = get_report_definitions(options.as_of, get_stored_rules(warehouse))
    build_report = (
        reports[options.name].answer
        if options.name in reports
        else ADDITIONAL_REPORTS[options.name]
    )
    return build_report(Star(warehouse.pinned()))


def _publish(warehouse: Warehouse, options: Options) -> DataFrame:
    """Publish all standard reports."""
    return publish_reports(warehouse, options.as_of)


def _train(warehouse: Warehouse, options: Options) -> DataFrame:
    """Train a model on the source data and save its results."""
    results = warehouse.area("models")
    results.replace(
        {
            options.name: MODELS[options.name](
                _source(warehouse.spark, options), options.cutoff
            )
        }
    )
    return results[options.name]


def _sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a SQL query against the stored tables."""
    return warehouse.sql(options.query)


def _tables(warehouse: Warehouse, _: Options) -> DataFrame:
    """List the stored tables with their comments and row counts."""
    warehouse.register()
    return list_tables(warehouse)


def _export(warehouse: Warehouse, options: Options) -> DataFrame:
    """Export the star schema to new tables in the database configured in the environment."""
    export_tables(
        {name: warehouse[name] for name in TABLES},
        Connection.from_environment(),
        options.prefix,
    )
    return count_stored_rows(warehouse)


def _stream(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run a streaming job on the files that land in a folder."""
    extract_name, job = STREAMS[options.name]
    stream_df = read_feed(
        warehouse.spark, options.feed, extract_name, options.files_per_batch
    )
    job(
        stream_df, _source(warehouse.spark, options), warehouse, options.every
    ).awaitTermination()
    return count_stored_rows(warehouse, names=warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmart", description="A film rental warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        job: Callable[[Warehouse, Options], DataFrame],
        needs_source: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("location", help="the folder of the stored tables")
        subparser.add_argument(
            "--database", help="the catalog database under which they are queryable"
        )
        subparser.add_argument(
            "--rows", type=int, default=100, help="how many rows of the result to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        if needs_source:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--extracts", help="a folder of raw extracts")
            source_group.add_argument("--snapshot", help="a stored snapshot")
        return subparser

    add_command("snapshot", _snapshot).add_argument(
        "--extracts", help="a folder of raw extracts"
    )
    add_command("load", _load, needs_source=True).add_argument(
        "--mode", choices=LOADS, default="default"
    )
    add_command("resume", _resume).add_argument(
        "--extracts", required=True, help="a folder of raw extracts"
    )
    update = add_command("update", _update, needs_source=True)
    drift = add_command("drift", _drift, needs_source=True)
    update.add_argument(
        "--delivery", help="a folder with just the source's new rentals and payments"
    )
    for command in (update, drift):
        command.add_argument(
            "--corrections", help="a folder of corrections to apply to the source"
        )
    add_command("profile", _profile, needs_source=True)
    add_command("validate", _validate)
    add_command("constraints", _constraints)
    add_command("audit-source", _audit_source, needs_source=True)
    add_command("audit-warehouse", _audit_warehouse, needs_source=True)
    add_command("reconcile", _reconcile, needs_source=True)
    report = add_command("report", _report)
    publish = add_command("publish", _publish)
    report.add_argument(
        "name", choices=[*get_report_definitions(), *ADDITIONAL_REPORTS]
    )
    for command in (report, publish):
        command.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="the day up to which ages count (default: today)",
        )
    learn = add_command("learn", _train, needs_source=True)
    learn.add_argument("name", choices=MODELS)
    learn.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=date.today(),
        help="the first day to predict",
    )
    add_command("sql", _sql).add_argument("query")
    add_command("tables", _tables)
    add_command("export", _export).add_argument(
        "--prefix", default="", help="put before each table's name"
    )
    stream = add_command("stream", _stream, needs_source=True)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="the folder in which Parquet files land"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every",
        help='keep running with this pause, such as "1 minute", and not just catch up',
    )
    return parser
