"""Check the key, not-null and column size constraints that a relational database would enforce on the warehouse."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmart.functions.measures import verdict
from reelmart.functions.quoting import literal, struct_array
from reelmart.operators.frames import union_by_name
from reelmart.operators.integrity import (
    broken_keys,
    count_orphan_keys,
    count_duplicate_keys,
)
from reelmart.operators.lookup import apply_lookups, existence_lookup
from reelmart.operators.sizes import is_broadcastable
from reelmart.sources import extracts
from reelmart.star import schema
from reelmart.star.model import Star
from reelmart.storage.scratch import materialize

KeyFindings = Mapping[tuple[str, str], Row]


class ColumnLimit(NamedTuple):
    """A column's nullability and size limit: at most ``length`` code points, or an absolute value ``below`` a bound."""

    column: str
    length: int | None = None
    below: int | None = None
    nullable: bool = False

    @property
    def is_missing(self) -> str:
        """The SQL predicate matching values that violate the not-null constraint."""
        return "false" if self.nullable else f"{self.column} IS NULL"

    @property
    def is_too_big(self) -> str:
        """The SQL predicate matching values that violate the size limit."""
        if self.length:
            return f"char_length({self.column}) > {self.length}"
        return f"abs({self.column}) >= {self.below}" if self.below else "false"


_ADDRESS_LIMITS = (
    ColumnLimit("address", 50),
    ColumnLimit("address2", 50, nullable=True),
    ColumnLimit("district", 20),
    ColumnLimit("city", 50),
    ColumnLimit("country", 50),
    ColumnLimit("postal_code", 10, nullable=True),
    ColumnLimit("phone", 20),
)

# Columns that can receive null or oversized values from the source data.
COLUMN_LIMITS = {
    "dim_date": (ColumnLimit("day_name", 10, nullable=True),),
    "dim_customer": (
        ColumnLimit("full_name", 91),
        ColumnLimit("email", 50),
        *_ADDRESS_LIMITS,
    ),
    "dim_film": (
        ColumnLimit("title", 128),
        ColumnLimit("language", 20),
        ColumnLimit("original_language", 20, nullable=True),
        ColumnLimit("rental_rate", below=100),
        ColumnLimit("replacement_cost", below=1000),
        ColumnLimit("rating", 10, nullable=True),
        ColumnLimit("special_features", 100, nullable=True),
    ),
    "dim_category": (ColumnLimit("category_name", 25),),
    "dim_actor": (ColumnLimit("full_name", 91),),
    "dim_store": (ColumnLimit("manager_full_name", 91), *_ADDRESS_LIMITS),
    "dim_staff": (
        ColumnLimit("full_name", 91),
        ColumnLimit("email", 50),
        ColumnLimit("store_id"),
    ),
    "fact_rental": (ColumnLimit("date_key_rental"),),
    "fact_payment": (
        ColumnLimit("date_key"),
        ColumnLimit("payment_amount", below=1000),
    ),
}

# The remaining non-nullable columns. A strict build always populates them, so a null indicates later corruption.
NOT_NULL_COLUMNS = {
    "dim_customer": ("active_status", "customer_since"),
    "dim_film": ("rental_duration_days",),
    "dim_staff": ("active_status",),
    "fact_rental": (
        "date_key_return",
        "customer_key",
        "film_key",
        "store_key",
        "staff_key",
        "expected_duration_days",
        "is_returned",
        "rental_count",
    ),
    "fact_payment": ("customer_key", "staff_key", "store_key", "payment_count"),
}


def column_limit_violations(
    star: Star, limits: Mapping[str, tuple[ColumnLimit, ...]] = COLUMN_LIMITS
) -> DataFrame:
    """Count ``null_violations`` and ``size_violations`` per constrained column, scanning each table once."""

    def check_table(name: str) -> DataFrame:
        counts = struct_array(
            {
                "column_name": literal(limit.column),
                "null_violations": f"count_if({limit.is_missing})",
                "size_violations": f"count_if({limit.is_too_big})",
            }
            for limit in limits[name]
        )
        rows = star.select(name, *(limit.column for limit in limits[name]))
        return rows.selectExpr(f"{counts} AS counts").selectExpr(
            f"{literal(name)} AS table_name", "inline(counts)"
        )

    return union_by_name(map(check_table, limits))


def foreign_key_violations(star: Star) -> DataFrame:
    """Count the rows with a non-null key and the orphan rows for each foreign key of the bridge and fact tables."""
    children = {
        name: star.select(
            name, *(key.column for key in schema.FOREIGN_KEYS if key.table == name)
        )
        for name in schema.BRIDGES + schema.FACTS
    }
    parents = {
        name: star.select(name, schema.surrogate_key(name))
        for name in schema.DIMENSIONS
    }
    return count_orphan_keys(children, parents, schema.FOREIGN_KEYS)


def key_violations(star: Star) -> DataFrame:
    """Count the rows with duplicate or null values for every primary key and every dimension's natural key."""
    keys = [(name, key) for name in schema.TABLES for key in _unique_keys(name)]
    return broken_keys({name: star[name] for name in schema.TABLES}, keys)


def constraint_violations(star: Star) -> DataFrame:
    """Count all key, null and size violations by ``table_name``, ``column_name`` and ``check_name``."""
    id_columns = ["table_name", "column_name"]
    limits = {name: _all_limits(name) for name in COLUMN_LIMITS}
    limit_violations = column_limit_violations(star, limits).toDF(
        *id_columns, "not_null", "size"
    )
    return union_by_name(
        [
            key_violations(star).select(
                *id_columns, F.lit("unique_key").alias("check_name"), "violations"
            ),
            foreign_key_violations(star).select(
                *id_columns, F.lit("foreign_key").alias("check_name"), "violations"
            ),
            limit_violations.unpivot(
                id_columns, ["not_null", "size"], "check_name", "violations"
            ),
        ]
    )


def invalid_row_condition(name: str) -> str:
    """Return a SQL predicate matching a table's rows with null or size violations. The sentinel date row is exempt."""
    return " OR ".join(_row_checks(name).values()) or "false"


def collect_key_findings(
    star: Star, names: Collection[str] = tuple(schema.TABLES)
) -> KeyFindings:
    """Collect the ``broken_keys`` results for the given tables and their parents, keyed by table and column name."""
    parents = {
        key.parent for key in schema.FOREIGN_KEYS if key.table in names
    }.difference(names)
    keys = [(name, key) for name in names for key in _unique_keys(name)]
    keys += [(parent, schema.primary_key(parent)) for parent in sorted(parents)]
    findings = broken_keys(
        {name: star[name] for name, _ in keys}, keys, with_ranges=True
    ).collect()
    return {(row.table_name, row.column_name): row for row in findings}


def find_invalid_rows(
    star: Star, name: str, findings: KeyFindings | None = None
) -> DataFrame:
    """Return a table's rows that violate null, size, key or foreign key constraints, listing those in ``broken``.

    For large tables, invalid keys are found from the key columns alone to avoid shuffling full rows.
    If a parent's keys are contiguous, a range check replaces the join. To check several tables, pass the result
    of ``collect_key_findings`` for all of them.
    """
    findings = findings or collect_key_findings(star, [name])
    rows = origin = star[name]
    checks = _row_checks(name)
    for key in _unique_keys(name):
        rows = _flag_duplicates(
            rows,
            origin,
            key,
            f"repeats_{key[0]}",
            findings[name, ",".join(key)].violations,
        )
        checks[f"{','.join(key)}:unique_key"] = " OR ".join(
            [f"repeats_{key[0]}", *(f"{col} IS NULL" for col in key)]
        )
    for _, column, parent in (key for key in schema.FOREIGN_KEYS if key.table == name):
        parent_stats = findings[parent, schema.surrogate_key(parent)]
        if (
            not parent_stats.violations
            and parent_stats.rows_checked
            == parent_stats.highest - parent_stats.lowest + 1
        ):
            checks[f"{column}:foreign_key"] = (
                f"{column} < {parent_stats.lowest} OR {column} > {parent_stats.highest}"
            )
            continue
        keys_df = star.select(parent, schema.surrogate_key(parent)).toDF(column)
        is_orphan = f"{column} IS NOT NULL AND lists_{column} IS NULL"
        if not is_broadcastable(keys_df):
            keys_df = materialize(
                origin.select(column).distinct().join(keys_df, column, "left_anti"),
                "dangling-keys",
            )
            is_orphan = f"lists_{column}"
        spread_key = next(col for col in schema.primary_key(name) if col != column)
        rows = apply_lookups(
            rows,
            [existence_lookup(keys_df, column, f"lists_{column}")],
            spread_by=spread_key,
            origin=origin,
        )
        checks[f"{column}:foreign_key"] = is_orphan
    labels = ", ".join(
        f"if({predicate}, {literal(label)}, NULL)"
        for label, predicate in checks.items()
    )
    invalid_rows = rows.filter(
        " OR ".join(f"({predicate})" for predicate in checks.values())
    )
    return invalid_rows.selectExpr(
        *origin.columns, f"array_compact(array({labels})) AS broken"
    )


def _flag_duplicates(
    rows: DataFrame, origin: DataFrame, key: list[str], flag_col: str, violations: int
) -> DataFrame:
    """Add ``flag_col``, which is true for rows whose key occurs more than once in the stored ``origin`` table."""
    if not violations:
        return rows.withColumn(flag_col, F.lit(False))
    duplicate_keys = (
        origin.groupBy(*key).agg(F.expr(f"count(*) > 1 AS {flag_col}")).filter(flag_col)
    )
    if is_broadcastable(origin):
        return rows.join(duplicate_keys, key, "left")
    return rows.join(materialize(duplicate_keys, "repeated-keys"), key, "left")


def _unique_keys(name: str) -> list[list[str]]:
    has_natural_id = name in schema.DIMENSIONS and name != "dim_date"
    return [
        schema.primary_key(name),
        *([[schema.natural_id(name)]] if has_natural_id else []),
    ]


def _all_limits(name: str) -> tuple[ColumnLimit, ...]:
    return *COLUMN_LIMITS.get(name, ()), *map(
        ColumnLimit, NOT_NULL_COLUMNS.get(name, ())
    )


def _row_checks(name: str) -> dict[str, str]:
    """Map each of a table's null and size constraint labels to a SQL predicate matching the violating rows."""
    limits = _all_limits(name)
    exemption = (
        f" AND date_key != {schema.NOT_RETURNED_KEY}" if name == "dim_date" else ""
    )
    null_checks = {
        f"{limit.column}:not_null": limit.is_missing
        for limit in limits
        if not limit.nullable
    }
    size_checks = {
        f"{limit.column}:size": limit.is_too_big
        for limit in limits
        if limit.length or limit.below
    }
    return {
        label: predicate + exemption
        for label, predicate in (null_checks | size_checks).items()
    }


def extract_key_violations(raw_extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count primary key violations per raw extract, distinguishing exact duplicates from conflicting rows."""
    duplicate_counts = union_by_name(
        count_duplicate_keys(rows, extracts.primary_key(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, rows in raw_extracts.items()
    )
    return duplicate_counts.withColumn("status", verdict(F.col("repeated_keys") == 0))
