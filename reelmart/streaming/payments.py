"""Streaming jobs for payments, which may arrive late, out of order and more than once.

Lookup tables are read from ``source`` when a job starts; restart the job to pick up changes to them.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.concurrency import run_concurrently
from reelmart.functions.dates import date_of_key
from reelmart.functions.measures import MONEY, MONEY_TOTAL, total
from reelmart.operators.frames import union_by_name
from reelmart.operators.lookup import Link, apply_lookups, materialize_lookups
from reelmart.operators.rules import find_violations
from reelmart.plans.incremental import filter_new_payments
from reelmart.plans.provenance import require_rules
from reelmart.quality.source_rules import (
    NONPOSITIVE_PAYMENT,
    ORPHAN_PAYMENT,
    customer_staff_lookups,
)
from reelmart.reports.totals import payment_rollup_aggregates, sum_payments
from reelmart.sources.source import SOURCE_TABLES, Source
from reelmart.star import facts
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import FACT_PAYMENT
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Change, Warehouse
from reelmart.streaming.batches import start_stream

DAILY_STORE_REVENUE = Table(
    "daily_store_revenue",
    {
        "store_id": "bigint",
        "payment_day": "date",
        "total_revenue": MONEY_TOTAL,
        "total_payments": "bigint",
    },
    "Revenue per store and day of payment, revised when late payments arrive.",
)
COUNTED_PAYMENTS = Table(
    "counted_payments",
    {
        "payment_id": "bigint",
        "date_key": "int",
        "store_id": "bigint",
        "payment_amount": MONEY,
    },
    "The payments that daily_store_revenue includes.",
    dated_by="date_key",
)
PAYMENT_QUALITY = Table(
    "payment_quality",
    {"arrival_day": "date"}
    | dict.fromkeys(
        ["rows_seen", "nonpositive_rows", "orphan_rows", "clean_rows"], "bigint"
    ),
    "Delivered payment rows and their rule violations per day of arrival.",
)
OFFENDING_PAYMENTS = Table(
    "offending_payments",
    {
        "rule_id": "string",
        "issue": "string",
        **SOURCE_TABLES["payment"].columns,
        "copies": "bigint",
    },
    "Delivered payment rows that break a rule, with how often each came in its batch.",
)


def feed_payment_fact(
    payments: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each payment to the fact table exactly once, using the warehouse's dimension keys if it has any."""
    require_rules(warehouse, DEFAULT)
    get_lookups = materialize_payment_lookups(
        facts.payment_lookups(source, StarBuilder(source, stored=warehouse), DEFAULT)
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_payments = filter_new_payments(
            source.with_delivery("payment", batch_df), warehouse, FACT_PAYMENT.name
        )
        change.insert(
            FACT_PAYMENT.name,
            facts.payment_facts(new_payments, get_lookups(batch_df), DEFAULT),
        )

    return start_stream(payments, warehouse, (FACT_PAYMENT,), process_batch, every)


def track_daily_store_revenue(
    payments: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate revenue by store and payment date, counting each payment exactly once."""
    columns = ("payment_id", "date_key", "store_key", "payment_amount")
    get_lookups = materialize_payment_lookups(
        facts.payment_lookups(
            source, StarBuilder(source, numbered=False), DEFAULT, columns
        )
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        new_payments = filter_new_payments(
            source.with_delivery("payment", batch_df), warehouse, COUNTED_PAYMENTS.name
        )
        facts_df = facts.payment_facts(
            new_payments, get_lookups(batch_df), DEFAULT, columns
        ).toDF(*COUNTED_PAYMENTS.columns)
        inserted_df = change.insert(
            COUNTED_PAYMENTS.name, facts_df.dropna(subset=["date_key", "store_id"])
        )
        delta_df = sum_payments(
            inserted_df, "store_id", date_of_key(F.col("date_key")).alias("payment_day")
        )
        grouped = union_by_name(
            [warehouse[DAILY_STORE_REVENUE.name], delta_df]
        ).groupBy("store_id", "payment_day")
        change.replace(DAILY_STORE_REVENUE, grouped.agg(*payment_rollup_aggregates()))

    return start_stream(
        payments,
        warehouse,
        (DAILY_STORE_REVENUE, COUNTED_PAYMENTS),
        process_batch,
        every,
    )


def monitor_payment_quality(
    payments: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Validate every incoming row, including duplicates; store the violations and count them by arrival date."""
    lookups = materialize_lookups(customer_staff_lookups(source))

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        deduped_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("copies")
        )
        enriched_df = apply_lookups(
            deduped_df, lookups, spread_by="payment_id", origin=batch_df
        )
        violations_df = find_violations(
            enriched_df, [NONPOSITIVE_PAYMENT, ORPHAN_PAYMENT], deduped_df.columns
        )
        inserted_df = change.insert(OFFENDING_PAYMENTS.name, violations_df)
        grouped = union_by_name(
            [warehouse[PAYMENT_QUALITY.name], _quality_counts(batch_df, inserted_df)]
        ).groupBy("arrival_day")
        measures = (
            total(column).alias(column)
            for column in PAYMENT_QUALITY.columns
            if column != "arrival_day"
        )
        change.replace(PAYMENT_QUALITY, grouped.agg(*measures))

    return start_stream(
        payments, warehouse, (PAYMENT_QUALITY, OFFENDING_PAYMENTS), process_batch, every
    )


def materialize_payment_lookups(
    lookups: Sequence[Link],
) -> Callable[[DataFrame], list[Link]]:
    """Materialize the lookup tables once, and return a function that builds the lookups for a batch of payments.

    The last lookup, from rental to inventory item, grows with the rental history. It is partitioned by ID range, so a
    batch reads only the partitions containing the rentals it references.
    """
    *dim_lookups, rental_lookup = lookups
    rental_inventory_df = rental_lookup.table()
    table = replace(
        Table.like("rented_copies", rental_inventory_df), ranged_by=rental_lookup.key
    )
    warehouse = Warehouse(rental_inventory_df.sparkSession)
    with warehouse.change() as change:
        dim_lookups, _ = run_concurrently(
            lambda: materialize_lookups(dim_lookups),
            lambda: change.replace(table, rental_inventory_df),
        )
    return lambda batch_df: [
        *dim_lookups,
        replace(rental_lookup, table=lambda: warehouse.beside(table.name, batch_df)),
    ]


def _quality_counts(batch_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Return per-row deltas for the daily quality counts.

    Every row counts as seen and clean; each invalid row is then subtracted from the clean count exactly once.
    """
    arrival_day = F.col("last_update").cast("date").alias("arrival_day")
    row_count = F.col("copies")
    is_orphan = F.col("rule_id") == ORPHAN_PAYMENT.rule_id
    is_second_violation = is_orphan & NONPOSITIVE_PAYMENT.broken()
    return union_by_name(
        [
            batch_df.select(
                arrival_day, F.lit(1).alias("rows_seen"), F.lit(1).alias("clean_rows")
            ),
            violations_df.select(
                arrival_day,
                F.when(~is_orphan, row_count).alias("nonpositive_rows"),
                F.when(is_orphan, row_count).alias("orphan_rows"),
                F.when(~is_second_violation, -row_count).alias("clean_rows"),
            ),
        ]
    )
