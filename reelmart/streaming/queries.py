"""Entry points that backfill each streaming job from a folder of raw extracts and then stop.

When called again with the same ``location``, a job resumes from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmart.sources.feeds import replay_extract
from reelmart.sources.source import Source
from reelmart.star.schema import FACT_PAYMENT, FACT_RENTAL
from reelmart.storage.warehouse import Warehouse
from reelmart.streaming import payments, rentals

Job = Callable[[DataFrame, Source, Warehouse], StreamingQuery]


def stream_fact_payment(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream payments into the payment fact table and return it."""
    warehouse = _run_backfill(
        spark, source_dir, location, "payments", payments.feed_payment_fact
    )
    return warehouse[FACT_PAYMENT.name]


def stream_daily_store_revenue(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream payments into the daily store revenue table and return it."""
    warehouse = _run_backfill(
        spark, source_dir, location, "payments", payments.track_daily_store_revenue
    )
    return warehouse[payments.DAILY_STORE_REVENUE.name]


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream payments through the data quality rules and return the stored counts by arrival date."""
    warehouse = _run_backfill(
        spark, source_dir, location, "payments", payments.monitor_payment_quality
    )
    return warehouse[payments.PAYMENT_QUALITY.name]


def stream_fact_rental(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream every rental version into the rental fact table and return it."""
    warehouse = _run_backfill(
        spark, source_dir, location, "rentals", rentals.feed_rental_fact
    )
    return warehouse[FACT_RENTAL.name]


def stream_unreturned_exposure(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream every rental version into the table of unreturned rental totals per store and return it."""
    warehouse = _run_backfill(
        spark, source_dir, location, "rentals", rentals.track_unreturned_exposure
    )
    return warehouse[rentals.STORE_EXPOSURE.name]


def _run_backfill(
    spark: SparkSession, source_dir: str, location: str | None, extract: str, job: Job
) -> Warehouse:
    warehouse = Warehouse(spark, location)
    stream_df = replay_extract(
        spark, source_dir, extract, f"{warehouse.location}/_feeds"
    )
    job(
        stream_df, Source.from_extracts(spark, source_dir), warehouse
    ).awaitTermination()
    return warehouse
