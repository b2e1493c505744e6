"""Exactly-once writes of streaming micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Change, Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    tables: tuple[Table, ...],
    process_batch: Callable[[DataFrame, Change], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the given tables in one transaction, creating missing tables.

    The batch ID is committed in the same transaction, as a progress marker on the first table. A batch that Spark
    replays after a restart was therefore either fully committed and is skipped, or had no visible effect. Tables are
    compacted as the query runs, so that their file count doesn't grow with the number of batches.

    With a ``trigger_interval``, such as ``"1 minute"``, the query keeps running; without one, it processes all
    available data and stops.
    """
    warehouse.ensure(*tables)
    target = tables[0].name

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Key the marker by query ID: a new checkpoint resets batch IDs, but also gets a new query ID.
        marker_key = f"stream:{warehouse.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id > warehouse.marks(target).get(marker_key, -1):
            with warehouse.change() as change:
                process_batch(batch_df, change)
                for table in tables:
                    change.compact(table.name)
                change.mark(target, **{marker_key: batch_id})

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.start(
        checkpointLocation=f"{warehouse.location}/_checkpoints/{target}"
    )
