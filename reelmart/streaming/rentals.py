"""Streaming jobs for new rentals, returns and corrections, keeping each rental's latest version by ``last_update``.

Lookup tables are read from ``source`` when a job starts; restart the job to pick up changes to them. A batch reads and
rewrites only the ID range partitions that contain its rentals, regardless of the size of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmart.functions.measures import MONEY, MONEY_TOTAL
from reelmart.operators.frames import union_by_name
from reelmart.operators.lookup import materialize_lookups
from reelmart.operators.versions import get_newer_versions
from reelmart.plans.ledgers import RENTAL_LEDGER, merge_rentals, get_unapplied_rentals
from reelmart.plans.provenance import require_rules
from reelmart.sources.source import Source
from reelmart.star import facts
from reelmart.star.build import StarBuilder
from reelmart.star.rules import DEFAULT
from reelmart.star.schema import FACT_RENTAL
from reelmart.storage.scratch import Scratch
from reelmart.storage.tables import Table
from reelmart.storage.warehouse import Change, Warehouse
from reelmart.streaming.batches import start_stream

STORE_EXPOSURE = Table(
    "store_exposure",
    {
        "store_id": "bigint",
        "unreturned_count": "bigint",
        "total_replacement_value": MONEY_TOTAL,
    },
    "Each store's unreturned rentals and the cost of replacing them.",
)
EXPOSURE_LEDGER = Table(
    "exposure_ledger",
    {
        "rental_id": "bigint",
        "last_update": "timestamp_ntz",
        "store_id": "bigint",
        "replacement_cost": MONEY,
    },
    "What each applied rental version added to store_exposure; nothing where the store is null.",
    ranged_by="rental_id",
)


def feed_rental_fact(
    rentals: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert and delete rows in the rental fact table as newer versions arrive.

    Each rental is compared with its last applied version, whether that came from this stream or from a batch load.
    """
    require_rules(warehouse, DEFAULT)
    lookups = materialize_lookups(
        facts.rental_lookups(source, StarBuilder(source, stored=warehouse))
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with Scratch(warehouse.spark) as scratch:
            merge_rentals(
                change,
                scratch.keep(get_unapplied_rentals(batch_df, warehouse)),
                source,
                lookups,
                settled=False,
            )

    return start_stream(
        rentals, warehouse, (FACT_RENTAL, RENTAL_LEDGER), process_batch, every
    )


def track_unreturned_exposure(
    rentals: DataFrame, source: Source, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain exposure totals per store: a newer version retracts the previous contribution and adds its own."""
    builder = StarBuilder(source, numbered=False)
    lookups = materialize_lookups(
        facts.rental_lookups(source, builder, builder.films("replacement_cost"))
    )

    def get_unreturned_rentals(versions_df: DataFrame) -> DataFrame:
        unreturned = source.with_delivery(
            "rental", versions_df, versions_df.filter(F.col("return_date").isNull())
        )
        return facts.resolve_rentals(unreturned, lookups, DEFAULT).select(
            "rental_id", "store_id", "replacement_cost"
        )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        with Scratch(warehouse.spark) as scratch:
            ledger_df = warehouse.beside(EXPOSURE_LEDGER.name, batch_df)
            updates_df = scratch.keep(
                get_newer_versions(batch_df, ledger_df, "rental_id", "last_update")
            )
            inserted_df = change.insert(
                EXPOSURE_LEDGER.name,
                updates_df.join(
                    get_unreturned_rentals(updates_df), "rental_id", "left"
                ),
            )
            totals_and_deltas = [
                warehouse[STORE_EXPOSURE.name],
                _exposure_deltas(inserted_df, 1),
                _exposure_deltas(updates_df.select("previous.*"), -1),
            ]
            measures = (
                F.sum(column).alias(column)
                for column in ("unreturned_count", "total_replacement_value")
            )
            change.replace(
                STORE_EXPOSURE,
                union_by_name(totals_and_deltas)
                .groupBy("store_id")
                .agg(*measures)
                .filter("unreturned_count > 0"),
            )

    return start_stream(
        rentals, warehouse, (STORE_EXPOSURE, EXPOSURE_LEDGER), process_batch, every
    )


def _exposure_deltas(ledger_df: DataFrame, sign: int) -> DataFrame:
    return ledger_df.dropna(subset="store_id").select(
        "store_id",
        F.lit(sign).alias("unreturned_count"),
        (F.col("replacement_cost") * sign).alias("total_replacement_value"),
    )
