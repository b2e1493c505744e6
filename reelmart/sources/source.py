"""Storage-independent access to the fifteen operational tables that the warehouse is built from."""

from collections.abc import Callable, Collection, Iterator, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.functions.dates import timestamp_ntz_literal
from reelmart.operators.key_sets import KeyFilter, KeySet
from reelmart.operators.sizes import is_broadcastable
from reelmart.operators.versions import get_latest_versions
from reelmart.sources.extracts import EXTRACTS, primary_key, read_extract
from reelmart.storage.tables import Table

EXTRACT_BY_TABLE = {
    "rental": "rentals",
    "payment": "payments",
    "customer": "rental_customers",
    "address": "addresses",
    "film": "films",
    "inventory": "inventory",
    "actor": "actors",
    "film_actor": "film_actors",
    "film_category": "film_categories",
    "store": "stores",
    "staff": "staff",
}

# Tables stored together in the lookups extract, each mapping its column names to those of the extract.
LOOKUP_TABLES = {
    "city": {"city_id": "lookup_id", "city": "name", "country_id": "country_id"},
    "country": {"country_id": "lookup_id", "country": "name"},
    "language": {"language_id": "lookup_id", "name": "name"},
    "category": {"category_id": "lookup_id", "name": "name"},
}

SOURCE_TABLES = {
    name: Table(name, EXTRACTS[extract].columns)
    for name, extract in EXTRACT_BY_TABLE.items()
} | {
    name: Table(
        name,
        {
            column: EXTRACTS["lookups"].columns[raw_column]
            for column, raw_column in columns.items()
        },
    )
    for name, columns in LOOKUP_TABLES.items()
}

VERSIONED_TABLES = ("rental", "customer")
TABLES_WITH_DUPLICATES = ("payment", "film_actor", "film_category")


def source_key(name: str) -> list[str]:
    """Return the primary key columns of an operational table."""
    return (
        [f"{name}_id"] if name in LOOKUP_TABLES else primary_key(EXTRACT_BY_TABLE[name])
    )


class Source(Mapping[str, DataFrame]):
    """Maps each operational table name to its current rows, one per key. Tables are opened lazily.

    ``read_table`` returns a table as delivered, for example from a stored snapshot. The tables named in
    ``tables_to_deduplicate`` may contain older versions and duplicates. ``deduplicated_tables`` holds those that
    have already been deduplicated.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        tables_to_deduplicate: Collection[str] = (),
        deduplicated_tables: Mapping[str, DataFrame] | None = None,
    ):
        self._read = cache(read_table)
        self._piled_up = frozenset(tables_to_deduplicate)
        self._reduced = dict(deduplicated_tables or {})
        self._current = dict(self._reduced)

    @classmethod
    def from_extracts(cls, spark: SparkSession, source_dir: str) -> "Source":
        """Create a source from a directory of raw extracts."""
        get_extract = cache(partial(read_extract, spark, source_dir))

        def read_table(name: str) -> DataFrame:
            if name in EXTRACT_BY_TABLE:
                return get_extract(EXTRACT_BY_TABLE[name])
            columns = (
                f"{raw_column} AS {column}"
                for column, raw_column in LOOKUP_TABLES[name].items()
            )
            return (
                get_extract("lookups").filter(f"kind = '{name}'").selectExpr(*columns)
            )

        return cls(read_table, VERSIONED_TABLES + TABLES_WITH_DUPLICATES)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._current:
            raw_df = self.delivered(name)
            self._current[name] = (
                _deduplicate(name, raw_df) if name in self._piled_up else raw_df
            )
        return self._current[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def delivered(self, name: str) -> DataFrame:
        """Return the raw table, including any older versions and duplicates. Reading it requires no shuffle."""
        return self._read(name)

    def reduced_once(self, materialize: KeyFilter, *names: str) -> "Source":
        """Return a copy with the named tables deduplicated and materialized, so later reads require no shuffle."""
        names = [
            name
            for name in names
            if name in self._piled_up and name not in self._reduced
        ]
        dfs = map_concurrently(
            lambda name: _deduplicate_and_materialize(
                name, self.delivered(name), materialize
            ),
            names,
        )
        return Source(
            self.delivered, self._piled_up, self._reduced | dict(zip(names, dfs))
        )

    def with_delivery(
        self, name: str, raw_df: DataFrame, current_df: DataFrame | None = None
    ) -> "Source":
        """Return a copy with one table replaced by a batch of raw rows.

        Pass ``current_df`` if the batch has already been deduplicated to one row per key.
        """

        def read_table(table: str) -> DataFrame:
            return raw_df if table == name else self.delivered(table)

        deduplicated = {
            table: df
            for table, df in (self._reduced | {name: current_df}).items()
            if df is not None
        }
        return Source(read_table, self._piled_up | {name}, deduplicated)

    def with_rows(self, name: str, df: DataFrame) -> "Source":
        """Return a copy with one table replaced by ``df``, which must already have one row per key."""
        return self.with_delivery(name, df, df)

    def is_reduced(self, name: str) -> bool:
        """Return whether a table is delivered with one row per key."""
        return self[name] is self.delivered(name)

    def known_before(self, cutoff: date) -> "Source":
        """Return a copy with only the rentals, payments and customer versions that arrived before ``cutoff``."""
        return (
            self.arrived("rental", before=cutoff)
            .arrived("payment", before=cutoff)
            .arrived("customer", before=cutoff)
        )

    def arrived(
        self, name: str, since: date | None = None, before: date | None = None
    ) -> "Source":
        """Return a copy with one table filtered to rows whose arrival time (``last_update``) is in [since, before)."""
        df = self.delivered(name)
        arrival_time = F.col("last_update")
        if since:
            df = df.filter(arrival_time >= timestamp_ntz_literal(since))
        if before:
            df = df.filter(arrival_time < timestamp_ntz_literal(before))
        return self.with_delivery(name, df)


def _deduplicate(name: str, df: DataFrame) -> DataFrame:
    if name in VERSIONED_TABLES:
        return get_latest_versions(df, *source_key(name), "last_update")
    return df.dropDuplicates(source_key(name))


def _deduplicate_and_materialize(
    name: str, df: DataFrame, materialize: KeyFilter
) -> DataFrame:
    """Deduplicate and materialize a table. Rows with a unique key are current, so may skip the shuffle and write."""
    if is_broadcastable(df):
        return materialize(_deduplicate(name, df), name)
    key = source_key(name)
    duplicate_keys = KeySet(
        materialize(
            df.groupBy(*key).count().filter("count > 1").select(*key), "repeated-keys"
        ),
        materialize,
    )
    if not duplicate_keys.fits_broadcast:
        return materialize(_deduplicate(name, df), name)
    dedup_columns = [*key, "last_update"] if name in VERSIONED_TABLES else key
    all_not_null = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in dedup_columns)
    )
    dedup_candidates = duplicate_keys.among(df, or_where=~all_not_null)
    return duplicate_keys.outside(df.filter(all_not_null)).unionByName(
        materialize(_deduplicate(name, dedup_candidates), name)
    )
