"""Register stored tables in the Spark catalog so they can be queried with SQL.

An unpartitioned table with at most one directory is registered as an external table, and any other as a view over its
directories. Both expose exactly the declared columns, can be repointed to new directories in a single statement, and
can be dropped without deleting data files.
"""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.functions.quoting import identifier, literal
from reelmart.storage.tables import Table

LOAD_COLUMN = "load_id"
_SHAPE_PROPERTY = "reelmart.shape"


def partition_columns(table: Table) -> dict[str, str]:
    """Return the table's partition columns mapped to their data types."""
    return {LOAD_COLUMN: "string"} | (
        {table.partition_column: "int"} if table.partition_column else {}
    )


def stored_ddl(table: Table) -> str:
    """Return the table's schema as a DDL string, with the partition columns appended."""
    return ", ".join(
        [
            table.ddl,
            *(
                f"{column} {dtype}"
                for column, dtype in partition_columns(table).items()
            ),
        ]
    )


class Database:
    """A catalog database for the tables stored under one location."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.name = name
        self._spark = spark
        self._location = location
        self._folder = f"{location}/_catalog"

    def exists(self) -> bool:
        """Return whether the database exists in the catalog."""
        return self._spark.catalog.databaseExists(identifier(self.name))

    def create(self) -> None:
        """Create the database if it does not exist. Its own directory stays empty, so dropping it loses no data."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(self.name)} LOCATION {literal(self._folder)}"
        )

    def table_names(self) -> list[str]:
        """Return the names of the database's tables and views, excluding temporary views."""
        rows = self._spark.sql(f"SHOW TABLES IN {identifier(self.name)}").collect()
        return [row.tableName for row in rows if not row.isTemporary]

    def comments(self) -> dict[str, str | None]:
        """Return each table's catalog comment, keyed by table name."""
        return {
            name: self._spark.catalog.getTable(self._qualified(name)).description
            for name in self.table_names()
        }

    def point(self, table: Table, folders: Sequence[str]) -> None:
        """Point the table's catalog entry at exactly these directories, creating or recreating it if needed."""
        name = self._qualified(table.name)
        root = f"{self._location}/{table.name}"
        if table.partition_column or len(folders) > 1:
            source = f"AS {_build_select_sql(table, root, folders)}"
            definition = f"VIEW {name}"
            alter_sql = f"ALTER VIEW {name} {source}"
        else:
            source = f"LOCATION {literal(f'{root}/{folders[0]}' if folders else f'{self._folder}/{table.name}')}"
            definition = f"TABLE {name} ({table.ddl}) USING parquet"
            alter_sql = f"ALTER TABLE {name} SET {source}"

        ddl_hash = hashlib.sha256(
            f"{definition} {table.ddl} {table.comment}".encode()
        ).hexdigest()
        if self._spark.catalog.tableExists(name):
            if (
                dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
                    _SHAPE_PROPERTY
                )
                == ddl_hash
            ):
                self._spark.sql(alter_sql)
                return
            self.drop_table(table.name)
        metadata = f"COMMENT {literal(table.comment)} TBLPROPERTIES ('{_SHAPE_PROPERTY}' = '{ddl_hash}')"
        self._spark.sql(f"CREATE {definition} {metadata} {source}")

    def drop_table(self, table_name: str) -> None:
        """Take a table or view out of the catalog. A managed table is refused, as its files would go with it."""
        name = self._qualified(table_name)
        if not self._spark.catalog.tableExists(name):
            return
        table_type = self._spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise ValueError(
                f"{name} is a managed table; drop it yourself or use another database"
            )
        self._spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")

    def sql(self, query: str) -> DataFrame:
        """Resolve a SQL query against this database, then restore the session's current database."""
        catalog = self._spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(identifier(self.name))
        try:
            return self._spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def _qualified(self, table_name: str) -> str:
        return f"{identifier(self.name)}.{identifier(table_name)}"


def _build_select_sql(table: Table, root: str, folders: Sequence[str]) -> str:
    """Build a query that selects the table's columns from the given directories under ``root``."""
    if not folders:
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {identifier(column)}"
            for column, dtype in table.columns.items()
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    path_glob = (
        re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", root) + "/{" + ",".join(folders) + "}"
    )
    return f"SELECT {', '.join(map(identifier, table.columns))} FROM parquet.{identifier(path_glob)}"
