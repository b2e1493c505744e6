"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries or restarts."""

import random
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.plans.steps import store_tables
from reelmart.sources.feeds import read_feed, replay_extract
from reelmart.sources.source import Source
from reelmart.storage.tables import IDS_PER_RANGE
from reelmart.streaming import payments, queries, rentals
from tests import shop
from tests.helpers import (
    assert_matches_reference,
    collect_by_key,
    partitions_read,
    fail_before_publish,
    collect_tuples,
)

JOBS = {
    "fact_payment": (
        "payments",
        payments.feed_payment_fact,
        queries.stream_fact_payment,
    ),
    "daily_store_revenue": (
        "payments",
        payments.track_daily_store_revenue,
        queries.stream_daily_store_revenue,
    ),
    "payment_quality": (
        "payments",
        payments.monitor_payment_quality,
        queries.stream_quality_monitor,
    ),
    "fact_rental": ("rentals", rentals.feed_rental_fact, queries.stream_fact_rental),
    "store_exposure": (
        "rentals",
        rentals.track_unreturned_exposure,
        queries.stream_unreturned_exposure,
    ),
}


class StreamHarness:
    """Test harness that writes input files to a directory and runs a streaming job on them."""

    def __init__(self, warehouse, input_dir: Path, source_dir: str, table: str):
        self.warehouse, self.folder = warehouse, input_dir
        self.extract, self.job, _ = JOBS[table]
        self.source = Source.from_extracts(warehouse.spark, source_dir)

    def deliver(self, *rows) -> None:
        """Write one input file atomically so that a running query never reads a partial file."""
        shop.write_extract(self.folder / "_arriving", self.extract, rows)
        (self.folder / "_arriving").rename(self.folder / f"{uuid4().hex}.parquet")

    def catch_up(self) -> None:
        stream_df = read_feed(
            self.warehouse.spark, str(self.folder), self.extract, files_per_batch=1
        )
        self.job(stream_df, self.source, self.warehouse).awaitTermination()


@pytest.mark.parametrize("table", JOBS)
def test_replayed_history_matches_batch_reference(spark, extracts, table):
    assert_matches_reference(JOBS[table][2](spark, extracts), table, extracts)


@pytest.mark.parametrize("table", JOBS)
def test_result_is_unaffected_by_out_of_order_rows_restarts_and_replayed_batches(
    warehouse, tmp_path, odd_shop, table
):
    harness = StreamHarness(warehouse, tmp_path / "feed", odd_shop, table)
    rows = random.Random(5).sample(
        shop.DIRTY_DATASET[harness.extract], len(shop.DIRTY_DATASET[harness.extract])
    )
    harness.deliver(*rows[::2])
    with fail_before_publish(table), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        harness.catch_up()
    assert all(df.isEmpty() for df in warehouse.values())
    harness.catch_up()

    # Delete the checkpoint commit files so Spark replays the batch, simulating a crash just after publishing.
    for commit_file in Path(
        warehouse.location.removeprefix("file:"), "_checkpoints", table, "commits"
    ).iterdir():
        commit_file.unlink()
    harness.deliver(*rows[1::2])
    harness.catch_up()
    assert_matches_reference(warehouse[table], table, odd_shop)


@pytest.mark.parametrize(
    ("table", "store_column"),
    [("fact_rental", "store_key"), ("store_exposure", "store_id")],
)
def test_rental_is_updated_then_deleted_and_stale_version_is_ignored(
    warehouse, tmp_path, clean_shop, table, store_column
):
    harness = StreamHarness(warehouse, tmp_path / "feed", clean_shop, table)
    harness.deliver(shop.make_rental(1, back=None, copy=1, seen="2024-06-01"))
    stream_df = read_feed(
        warehouse.spark, str(harness.folder), "rentals", files_per_batch=1
    )
    query = harness.job(stream_df, harness.source, warehouse, every="100 milliseconds")
    try:
        for inventory_id, updated_at, expected in [
            (2, "2024-06-02", [(2,)]),
            (shop.MISSING_ID, "2024-06-04", []),
            (1, "2024-06-03", []),
        ]:
            query.processAllAvailable()
            harness.deliver(
                shop.make_rental(1, back=None, copy=inventory_id, seen=updated_at)
            )
            query.processAllAvailable()
            assert collect_tuples(warehouse[table], store_column) == expected
    finally:
        query.stop()


def test_stream_continues_from_batch_load_without_reverting_rows(
    warehouse, tmp_path, clean_shop
):
    harness = StreamHarness(warehouse, tmp_path / "feed", clean_shop, "fact_rental")
    store_tables(harness.source, warehouse, ["fact_rental"])
    harness.deliver(
        shop.make_rental(1, back=None, seen="2024-05-24"),
        shop.make_rental(3, seen="2024-06-01"),
    )
    harness.catch_up()
    assert collect_by_key(warehouse["fact_rental"], "rental_id", "is_returned") == {
        1: 1,
        2: 1,
        3: 1,
    }


def test_late_rows_predating_batch_load_are_resolved_per_rental(warehouse, tmp_path):
    loaded_rows = [
        shop.make_rental(1, seen="2024-12-01"),
        shop.make_rental(2, back=None, seen="2024-05-24"),
    ]
    loaded_rows.append(shop.make_rental(3, copy=shop.MISSING_ID))
    late_rows = [
        shop.make_rental(1, back=None),
        shop.make_rental(2),
        shop.make_rental(3, seen="2024-05-28"),
        shop.make_rental(50),
    ]
    harness = StreamHarness(
        warehouse,
        tmp_path / "feed",
        shop.write(tmp_path / "loaded", rentals=loaded_rows),
        "fact_rental",
    )
    store_tables(harness.source, warehouse, ["fact_rental"])
    harness.deliver(*late_rows)
    harness.catch_up()
    assert_matches_reference(
        warehouse["fact_rental"],
        "fact_rental",
        shop.write(tmp_path / "all", rentals=loaded_rows + late_rows),
    )


@pytest.mark.parametrize(
    "table", ["fact_rental", "store_exposure", "fact_payment", "daily_store_revenue"]
)
def test_small_batch_reads_and_rewrites_only_affected_id_range(
    warehouse, tmp_path, table
):
    history = [
        shop.make_rental(range_index * IDS_PER_RANGE, back=None)
        for range_index in range(12)
    ]
    harness = StreamHarness(
        warehouse,
        tmp_path / "feed",
        shop.write(tmp_path / "shop", rentals=history),
        table,
    )
    harness.deliver(
        *history if harness.extract == "rentals" else shop.CLEAN_DATASET["payments"]
    )
    returned_rental = shop.make_rental(5 * IDS_PER_RANGE, seen="2024-08-01")
    payment = shop.make_payment(9, rental=5 * IDS_PER_RANGE)
    stream_df = read_feed(
        warehouse.spark, str(harness.folder), harness.extract, files_per_batch=1
    )
    query = harness.job(stream_df, harness.source, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        with partitions_read() as scanned_partitions:
            harness.deliver(
                returned_rental if harness.extract == "rentals" else payment
            )
            query.processAllAvailable()
    finally:
        query.stop()
    accessed_partitions = {
        *(Path(folder).name for folder in warehouse.unused_folders()),
        *set().union(*scanned_partitions.values()),
    }
    assert {
        partition
        for partition in accessed_partitions
        if partition.startswith("id_range")
    } == {"id_range=5"}


def test_replay_spans_multiple_batches_and_is_not_reprocessed(
    spark, warehouse, odd_shop
):
    def replay_and_count_batches() -> int:
        stream_df = replay_extract(
            spark, odd_shop, "payments", f"{warehouse.location}/_feeds"
        )
        query = payments.monitor_payment_quality(
            stream_df, Source.from_extracts(spark, odd_shop), warehouse
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert (replay_and_count_batches(), replay_and_count_batches()) == (3, 0)
