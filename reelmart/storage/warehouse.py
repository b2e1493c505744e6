"""A set of Parquet tables under one location, with atomic multi-table commits.

Spark cannot overwrite a plain Parquet table safely: a job that fails midway leaves it partially written. Each
write therefore goes to its own partition folder, and a small numbered release manifest, written last, lists the
folders that make up each table::

    <location>/fact_payment/load_id=5f0c.../month_key=202403/part-....parquet
    <location>/_releases/00000007.json

Folders that no manifest references, such as those left by a failed job, are never read. Nothing is deleted, so
readers of an earlier release are isolated from later commits.
"""

import hashlib
import json
import logging
import threading
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.operators.key_sets import KeySet
from reelmart.operators.sizes import is_broadcastable
from reelmart.storage import files
from reelmart.storage.catalog import (
    LOAD_COLUMN,
    Database,
    partition_columns,
    stored_ddl,
)
from reelmart.storage.scratch import Scratch, create_temp_location
from reelmart.storage.tables import RANGE_SETTING, Table

MAX_FOLDERS_PER_PARTITION = 32
MAX_FILES_PER_FOLDER = 8
COMPRESSION = "zstd"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RELEASE_LOCK = threading.Lock()

logger = logging.getLogger(__name__)


class ConcurrentChangeError(RuntimeError):
    """Raised on commit when another job has modified one of the same tables since the transaction began."""


@dataclass(frozen=True)
class _ManifestEntry:
    table: Table
    folders: list[str] = field(default_factory=list)
    marks: dict[str, str | int] = field(default_factory=dict)

    @property
    def loads(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}

    def folders_in(self, partitions: Collection[int]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if int(folder.rpartition("=")[2]) in partitions
        ]

    def folders_beside(self, rows: DataFrame) -> list[str]:
        """Return the folders of the partitions that ``rows`` fall into."""
        if not self.folders:
            return []
        return self.folders_in(
            {
                partition
                for (partition,) in rows.select(self.table.partition())
                .distinct()
                .collect()
            }
        )


def _public_entries(
    entries: Mapping[str, _ManifestEntry | None],
) -> dict[str, _ManifestEntry | None]:
    return {name: entry for name, entry in entries.items() if not name.startswith("_")}


class Warehouse(Mapping[str, DataFrame]):
    """A mapping from table name to the current version of each table at a location.

    Without a location, tables are stored in the shared checkpoint folder until the Spark application ends. Without
    a database name, one is derived from the location. Tables whose names start with an underscore are internal:
    they are committed together with the others, but are neither listed nor registered in the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = files.qualify_path(
            spark, location or create_temp_location(spark, "warehouse")
        )
        name = (
            database
            or f"reelmart_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, name, self.location)
        self._known_release: tuple[int, dict[str, _ManifestEntry]] = (0, {})
        self._scans: dict[str, tuple[list[str], DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if not (entry := self._entries().get(name)):
            raise KeyError(f"there is no table {name} at {self.location}")
        return self._read(entry.table, entry.folders)

    def __contains__(self, name: object) -> bool:
        return name in self._entries()

    def __iter__(self) -> Iterator[str]:
        return iter(_public_entries(self._entries()))

    def __len__(self) -> int:
        return len(_public_entries(self._entries()))

    def pinned(self) -> dict[str, DataFrame]:
        """Return a snapshot of all tables in the current release, unaffected by later commits."""
        if not (entries := _public_entries(self._entries())):
            raise KeyError(f"there are no tables at {self.location}")
        return dict(
            zip(
                entries,
                map_concurrently(
                    lambda entry: self._read(entry.table, entry.folders),
                    entries.values(),
                ),
            )
        )

    def area(self, name: str) -> "Warehouse":
        """Return a separate warehouse in a subfolder, e.g. for audit findings or published reports."""
        return Warehouse(
            self.spark, f"{self.location}/{name}", f"{self.database.name}_{name}"
        )

    def months(self, name: str, month_keys: Collection[int]) -> DataFrame:
        """Read the given yyyyMM partitions of a date-partitioned table, without listing the other partitions."""
        entry = self._entries()[name]
        return self._read(entry.table, entry.folders_in(month_keys))

    def beside(self, name: str, rows: DataFrame) -> DataFrame:
        """Read the partitions of a table that ``rows`` fall into, without listing the other partitions."""
        entry = self._entries()[name]
        return self._read(entry.table, entry.folders_beside(rows))

    def marks(self, name: str) -> dict[str, str | int]:
        """Return the progress markers committed with a table, or an empty dict if the table doesn't exist."""
        entry = self._entries().get(name)
        return dict(entry.marks) if entry else {}

    def unused_folders(self) -> list[str]:
        """List the load and partition folders that the tables no longer reference, for retention cleanup."""
        unused = []
        for name, entry in self._entries().items():
            root, loads = f"{self.location}/{name}", entry.loads
            if files.exists(self.spark, root):
                partitions = (
                    f"{load}/{subdir}"
                    for load in loads
                    for subdir in files.list_subfolders(self.spark, f"{root}/{load}")
                )
                existing = {*files.list_subfolders(self.spark, root), *partitions}
                unused += [
                    f"{root}/{folder}"
                    for folder in sorted(existing.difference(loads, entry.folders))
                ]
        return unused

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction whose writes are committed atomically if the ``with`` block exits without an error."""
        change = Change(self, self._entries())
        yield change
        if change.after:
            self._publish(change)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently, each with its DataFrame's schema, in a single commit."""
        with self.change() as change:
            map_concurrently(
                lambda name: change.replace(
                    Table.like(name, tables[name]), tables[name]
                ),
                tables,
            )

    def ensure(self, *tables: Table) -> None:
        """Create each of the given tables as an empty table if it doesn't exist."""
        with self.change() as change:
            for table in tables:
                if table.name not in change.before:
                    change.create(table)

    def recreate(self, tables: Iterable[Table]) -> None:
        """Drop all tables from the warehouse and its database, then create the given tables, empty, in both.

        Tables are dropped individually, because ``DROP DATABASE`` would delete whatever location the catalog
        has registered for the database.
        """
        if self.database.exists():
            map_concurrently(self.database.drop_table, self.database.table_names())
        with self.change() as change:
            for name in change.before:
                change.drop(name)
            for table in tables:
                change.create(table)
        self.register()

    def register(self) -> None:
        """Register the tables in the catalog as ``<database>.<table>``. Later commits keep the catalog in sync."""
        self.database.create()
        self._update_catalog(self._entries())

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query that refers to the tables by their unqualified names."""
        self.register()
        return self.database.sql(query)

    def write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows to new folders of a table and return the folders. Readers don't see them until committed."""
        load = f"{LOAD_COLUMN}={uuid4().hex}"
        path = f"{self.location}/{table.name}/{load}"
        rows = table.conform(rows)
        if not (partition_col := table.partition_column):
            rows.write.parquet(path, compression=COMPRESSION)
            return [load]
        rows.select("*", table.partition()).write.partitionBy(partition_col).parquet(
            path, compression=COMPRESSION
        )
        return [
            f"{load}/{folder}"
            for folder in files.list_subfolders(self.spark, path)
            if folder.startswith(partition_col)
        ]

    def _release_path(self, version: int) -> str:
        return f"{self.location}/_releases/{version:08d}.json"

    def _latest_release(self) -> tuple[int, dict[str, _ManifestEntry]]:
        # Release versions are consecutive, so an exponential search finds the latest one.
        cached_version, entries = self._known_release
        latest, step = cached_version, 1
        while step:
            if files.exists(self.spark, self._release_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest != cached_version:
            manifest = json.loads(
                files.read_text(self.spark, self._release_path(latest))
            )
            entries = {
                name: _ManifestEntry(**entry | {"table": Table(**entry["table"])})
                for name, entry in manifest.items()
            }
            self._known_release = (latest, entries)
        return latest, entries

    def _entries(self) -> dict[str, _ManifestEntry]:
        return self._latest_release()[1]

    def _publish(self, change: "Change") -> None:
        with _RELEASE_LOCK:
            version, current = self._latest_release()
            if conflicts := [
                name
                for name in change.after
                if current.get(name) != change.before.get(name)
            ]:
                raise ConcurrentChangeError(
                    f"changed by another job in the meantime: {', '.join(conflicts)}"
                )
            manifest = {
                name: asdict(entry)
                for name, entry in (current | change.after).items()
                if entry
            }
            files.create_text(
                self.spark,
                self._release_path(version + 1),
                json.dumps(manifest, indent=1),
            )
        logger.info(
            "release %d of %s changes %s",
            version + 1,
            self.location,
            ", ".join(change.after),
        )
        if self.database.exists():
            self._update_catalog(change.after)

    def _update_catalog(self, entries: Mapping[str, _ManifestEntry | None]) -> None:
        def sync_table(name: str) -> None:
            if entry := entries[name]:
                self.database.point(entry.table, entry.folders)
            else:
                self.database.drop_table(name)

        map_concurrently(sync_table, _public_entries(entries))

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders, including partition columns. Each table's most recent file listing is cached."""
        cached_folders, df = self._scans.get(table.name, (None, None))
        if cached_folders != folders:
            root = f"{self.location}/{table.name}"
            reader = self.spark.read.schema(stored_ddl(table)).option("basePath", root)
            df = reader.parquet(*(f"{root}/{folder}" for folder in folders))
            self._scans[table.name] = (folders, df)
        return df

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        return self._scan(table, folders).drop(*partition_columns(table))


class Staging(Warehouse):
    """A temporary warehouse for building and validating tables before the target warehouse is modified.

    Anything that has not been promoted is deleted when the ``with`` block exits.
    """

    def __init__(self, target: Warehouse):
        self._target = target
        self._folder = files.ManagedFolder(target.spark, target.location, "_staging")
        super().__init__(target.spark, self._folder.path)

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def sort_out(
        self, change: "Change", table: Table, rows: DataFrame, label_col: str
    ) -> DataFrame:
        """Overwrite a partitioned table with the rows where ``label_col`` is null, and return the labelled rows.

        A single write partitions the rows by label, so either set can be read without scanning the other.
        Labels must therefore have low cardinality and be short enough to use as folder names.
        """
        change.create(table)
        entry = change.after[table.name]
        partition_col = table.partition_column
        folder = f"{table.name}/sorted-{uuid4().hex}"
        load = f"{LOAD_COLUMN}={uuid4().hex}"
        path = f"{self.location}/{folder}"
        unlabelled_folder = f"{label_col}={_NULL_PARTITION}"
        # Labelled rows get a null partition value; otherwise each label would create a small file per partition.
        partition_expr = F.when(F.isnull(label_col), entry.table.partition()).alias(
            partition_col
        )
        rebalanced_df = rows.select(
            *sorted(table.columns, key=table.columns.get), partition_expr, label_col
        ).hint("rebalance", partition_col)
        writer = rebalanced_df.select(
            *table.columns, label_col, partition_col
        ).write.partitionBy(label_col, partition_col)
        writer.parquet(path, compression=COMPRESSION)
        if files.exists(self.spark, f"{path}/{unlabelled_folder}"):
            new_folders = [
                f"{load}/{name}"
                for name in files.list_subfolders(
                    self.spark, f"{path}/{unlabelled_folder}"
                )
            ]
            self._folder.hand_over(
                f"{folder}/{unlabelled_folder}", f"{self.location}/{table.name}/{load}"
            )
            change.after[table.name] = replace(entry, folders=new_folders)
        return (
            self.spark.read.schema(
                f"{table.ddl}, {label_col} string, {partition_col} int"
            )
            .parquet(path)
            .drop(partition_col)
        )

    def promote(self, names: Iterable[str]) -> None:
        """Move tables to the target warehouse in the given order and commit them atomically, without rewriting data."""
        entries = self._entries()
        with self._target.change() as change:
            for name in names:
                for load in entries[name].loads:
                    self._folder.hand_over(
                        f"{name}/{load}", f"{self._target.location}/{name}/{load}"
                    )
                change.after[name] = entries[name]


class Change:
    """A transaction holding uncommitted warehouse writes. Different tables may be written from different threads."""

    def __init__(self, warehouse: Warehouse, before: dict[str, _ManifestEntry]):
        self._warehouse = warehouse
        self.before = before
        self.after: dict[str, _ManifestEntry | None] = {}

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing table of the same name."""
        ids_per_range = int(
            self._warehouse.spark.conf.get(RANGE_SETTING, None) or table.ids_per_range
        )
        self.after[table.name] = _ManifestEntry(
            replace(table, ids_per_range=ids_per_range)
        )

    def drop(self, name: str) -> None:
        """Drop a table from the warehouse."""
        self.after[name] = None

    def insert(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name, and return the rows as written."""
        entry = self._entry(name)
        new_folders = self._warehouse.write(entry.table, entry.table.gather(rows))
        self.after[name] = replace(entry, folders=entry.folders + new_folders)
        return self._warehouse._read(entry.table, new_folders)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the rows as written."""
        self.create(table)
        return self.insert(table.name, rows)

    def merge(self, name: str, rows: DataFrame, superseded: DataFrame) -> None:
        """Delete the existing rows that match ``superseded`` on all of its columns, and insert ``rows``.

        Only folders that contain a match are rewritten. They are found by scanning the key columns, with partition
        pruning if the table is range-partitioned by the key. Retained rows are already partitioned, so they are copied
        without a shuffle as long as the superseded keys can be broadcast and merges haven't left too many files.
        """
        entry = self._entry(name)
        table = entry.table
        with Scratch(self._warehouse.spark) as scratch:
            keys = KeySet(superseded, scratch.keep)
            affected_folders = self._folders_holding(entry, keys)
            existing_df = self._warehouse._read(table, affected_folders)
            within_file_limit = len(
                existing_df.inputFiles()
            ) <= MAX_FILES_PER_FOLDER * len(affected_folders)
            if (
                keys.fits_broadcast
                and within_file_limit
                and not is_broadcastable(existing_df)
            ):
                merged_df = keys.outside(existing_df).unionByName(table.gather(rows))
            else:
                merged_df = table.gather(
                    keys.outside(existing_df).unionByName(table.conform(rows))
                )
            self._rewrite(name, affected_folders, merged_df)

    def compact(self, name: str, most_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
        """Compact each partition (or unpartitioned table) that spans more than ``most_folders`` folders into one."""
        entry = self._entry(name)
        partitions = {folder: folder.partition("/")[2] for folder in entry.folders}
        folder_counts = Counter(partitions.values())
        if fragmented := [
            folder
            for folder, partition in partitions.items()
            if folder_counts[partition] > most_folders
        ]:
            self._rewrite(
                name,
                fragmented,
                entry.table.gather(self._warehouse._read(entry.table, fragmented)),
            )

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        entry = self._entry(name)
        return self._warehouse._read(entry.table, entry.folders)

    def mark(self, name: str, **marks: str | int) -> None:
        """Set progress markers on a table. They are committed with its data and cleared on overwrite or drop."""
        entry = self._entry(name)
        self.after[name] = replace(entry, marks=entry.marks | marks)

    def _entry(self, name: str) -> _ManifestEntry:
        entry = self.after.get(name, self.before.get(name))
        if entry is None:
            raise KeyError(f"there is no table {name} at {self._warehouse.location}")
        return entry

    def _rewrite(self, name: str, folders: list[str], rows: DataFrame) -> None:
        entry = self._entry(name)
        new_folders = self._warehouse.write(entry.table, rows)
        self.after[name] = replace(
            entry, folders=sorted(set(entry.folders).difference(folders)) + new_folders
        )

    def _folders_holding(self, entry: _ManifestEntry, key_set: KeySet) -> list[str]:
        keys_df = key_set.keys
        candidates = (
            entry.folders_beside(keys_df)
            if entry.table.ranged_by in keys_df.columns
            else entry.folders
        )
        if not candidates:
            return []
        partition_cols = list(partition_columns(entry.table))
        matched_df = key_set.among(self._warehouse._scan(entry.table, candidates))
        partitions = matched_df.select(*partition_cols).distinct().collect()
        return sorted(
            "/".join(f"{col}={partition[col]}" for col in partition_cols)
            for partition in partitions
        )
