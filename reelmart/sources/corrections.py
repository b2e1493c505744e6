"""Corrections delivered after the extracts: dimension updates, deleted accounts and late-arriving rentals.

``film_updates`` and ``inventory_updates`` upsert whole rows. ``member_changes`` upserts staff and stores, keeping the
highest ``change_id`` per key, and lists deleted customers. ``delayed_rentals`` contains rental versions missing from
the extracts, which may be older or newer than the extracted versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.lookup import anti_join_keys
from reelmart.operators.versions import get_latest_versions
from reelmart.sources.extracts import EXTRACTS, ID, TEXT, extract_path
from reelmart.sources.source import Source, source_key
from reelmart.storage.scratch import materialize
from reelmart.storage.tables import Table

_MEMBER_COLUMNS = {"change_id": ID, "kind": TEXT, "customer_id": ID}
CORRECTIONS = {
    "film_updates": EXTRACTS["films"],
    "inventory_updates": EXTRACTS["inventory"],
    "delayed_rentals": EXTRACTS["rentals"],
    "member_changes": Table(
        "member_changes",
        _MEMBER_COLUMNS | EXTRACTS["staff"].columns | EXTRACTS["stores"].columns,
    ),
}


class Corrections:
    """Reads corrections from a directory and applies them to a source."""

    def __init__(self, spark: SparkSession, corrections_dir: str, source: Source):
        self._source = source
        self._tables = {
            name: spark.read.schema(table.ddl).parquet(
                extract_path(corrections_dir, name)
            )
            for name, table in CORRECTIONS.items()
        }
        # The extracted version takes precedence over a delayed one with the same rental_id and last_update.
        delayed = self._tables["delayed_rentals"]
        existing = source.delivered("rental").select("rental_id", "last_update")
        self._missed = materialize(
            anti_join_keys(delayed, existing, origin=delayed), "missed-rentals"
        )

    def corrected_source(self) -> Source:
        """Return the source with all corrections applied."""
        source = self.with_missed_rentals(self._source)
        updates = {
            name: self._tables[f"{name}_updates"] for name in ("film", "inventory")
        }
        for name in ("staff", "store"):
            changes = self._member_changes(name, *source_key(name))
            updates[name] = get_latest_versions(
                changes, *source_key(name), "change_id"
            ).select(source[name].columns)
        for name, df in updates.items():
            source = source.with_rows(
                name,
                source[name].join(df, source_key(name), "left_anti").unionByName(df),
            )
        deleted = self._member_changes("deleted_customer", "customer_id")
        return source.with_delivery(
            "customer",
            source.delivered("customer").join(deleted, "customer_id", "left_anti"),
        )

    def with_missed_rentals(self, source: Source) -> Source:
        """Return ``source``, which may be a partial batch, with the late-arriving rental versions appended."""
        return source.with_delivery(
            "rental", source.delivered("rental").unionByName(self._missed)
        )

    def _member_changes(self, kind: str, key: str) -> DataFrame:
        return self._tables["member_changes"].filter(
            (F.col("kind") == kind) & F.col(key).isNotNull()
        )
