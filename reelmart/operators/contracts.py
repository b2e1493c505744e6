"""Data contracts: define column constraints and count their violations."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import MONEY, verdict
from reelmart.functions.quoting import identifier, literal, struct_array
from reelmart.operators.distinct import (
    INTEGER_TYPES,
    bitmap_distinct_count,
    bitmap_bucket,
)
from reelmart.operators.frames import unpivot_columns, literal_rows, union_by_name
from reelmart.storage.tables import Table

NOT_NULL = "not_null"
UNIQUE = "unique"
VALUE = "value"


@dataclass(frozen=True)
class ColumnContract:
    """Constraints on a single column.

    ``valid`` is a SQL predicate that values must satisfy, such as ``rental_rate > 0``. It applies only to
    non-null values; ``required`` controls nullability.
    """

    column: str
    valid: str | None = None
    required: bool = True
    unique: bool = False

    def row_checks(self) -> dict[str, str]:
        """Map each row-level check name to its SQL failure condition."""
        value = identifier(self.column)
        checks = {NOT_NULL: f"{value} IS NULL"} if self.required else {}
        if self.valid:
            checks[VALUE] = f"{value} IS NOT NULL AND NOT ({self.valid})"
        return checks


@dataclass(frozen=True)
class Contract:
    """The column contracts of a table. Columns without a contract are optional."""

    table: Table
    promises: tuple[ColumnContract, ...]

    @property
    def shape(self) -> Table:
        """The table schema, restricted to the columns covered by the contract."""
        columns = (rule.column for rule in self.promises)
        return Table(
            self.table.name, {column: self.table.columns[column] for column in columns}
        )

    def row_checks(self) -> Iterator[tuple[str, str, str]]:
        """Yield the column, check name and SQL failure condition of each row-level check."""
        return (
            (rule.column, *check)
            for rule in self.promises
            for check in rule.row_checks().items()
        )

    def failures(self) -> list[Column]:
        """Return one column per row-level check: a label like ``email:not_null`` on failure, otherwise null."""
        return [
            F.when(F.expr(condition), f"{column}:{check}")
            for column, check, condition in self.row_checks()
        ]


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Count the violations of every check in a single pass, including checks with no violations.

    Returns one row per ``table_name``, ``column_name`` and ``check_name`` with its ``violations``, the table's
    ``row_count``, and ``bad_rows``, the number of rows failing any row-level check. Raises ``SchemaError`` if a
    contract column is missing or has the wrong type.
    """
    contract.shape.require(df)
    checks = [(column, check) for column, check, _ in contract.row_checks()]
    conditions = [condition for _, _, condition in contract.row_checks()]
    unique_cols = [rule.column for rule in contract.promises if rule.unique]
    counts = _count_violations(
        df, ["true", _any_of(conditions), *conditions], unique_cols
    )
    row_count, bad_rows, *violations = counts.columns
    results_sql = struct_array(
        {
            "column_name": literal(column),
            "check_name": literal(check),
            "violations": count,
        }
        for (column, check), count in zip(
            checks + [(name, UNIQUE) for name in unique_cols], violations, strict=True
        )
    )
    return counts.selectExpr(
        f"{literal(contract.table.name)} AS table_name",
        f"inline({results_sql})",
        f"{row_count} AS row_count",
        f"{bad_rows} AS bad_rows",
    )


def column_report(tables: Sequence[tuple[DataFrame, Contract]]) -> DataFrame:
    """Report the data type, presence of nulls, uniqueness and status of each table's contract columns.

    Uniqueness is measured even where it isn't required, and two nulls count as duplicates. A distinct count
    per column would replicate each full-width row once per column, so the tables are unpivoted into narrow rows
    instead. Partial aggregation merges most of these before the single shuffle.
    """
    metadata, partials = [], []
    has_duplicates = F.expr(
        f"count(*) > coalesce({bitmap_distinct_count('number')}, 1) AS has_repeats"
    )
    for df, contract in tables:
        contract.shape.require(df)
        name, dtypes = contract.table.name, contract.table.columns
        rules = list(enumerate(contract.promises, start=len(metadata)))
        metadata += [
            (i, name, rule.column, dtypes[rule.column], rule.unique, bool(rule.valid))
            for i, rule in rules
        ]
        unpivoted = unpivot_columns(
            df, {i: _normalize_value(rule, dtypes[rule.column]) for i, rule in rules}
        )
        partials.append(
            unpivoted.groupBy(
                "place", F.expr(bitmap_bucket("number")).alias("word"), "text", "fails"
            ).agg(has_duplicates)
        )

    stats = (
        union_by_name(partials)
        .groupBy("place")
        .agg(
            F.bool_or(F.col("word").isNull() & F.col("text").isNull()).alias(
                "has_nulls"
            ),
            F.bool_or("has_repeats").alias("has_repeats"),
            F.bool_or("fails").alias("fails"),
        )
    )
    labels = dict.fromkeys(["table_name", "column_name", "data_type"], "string")
    rules_df = literal_rows(
        stats.sparkSession,
        metadata,
        place="int",
        **labels,
        unique="boolean",
        value_checks="int",
    )
    report = rules_df.join(stats, "place", "left").fillna(False)
    is_unique = ~F.col("has_repeats")
    status = verdict(~F.col("fails") & (is_unique | ~F.col("unique")))
    return report.select(
        *labels,
        "has_nulls",
        is_unique.alias("is_unique"),
        "value_checks",
        status.alias("status"),
    )


def _count_violations(
    df: DataFrame, conditions: Sequence[str], unique_cols: Sequence[str]
) -> DataFrame:
    """Return one row with the match count of each condition, followed by the duplicate count of each unique column.

    Each unique column gets its own grouping set, which covers all rows and counts that column's duplicates.
    """
    counts = [
        f"count_if({condition}) AS count_{i}" for i, condition in enumerate(conditions)
    ]
    if not unique_cols:
        return df.selectExpr(*counts)
    totals = [f"sum(count_{i}) DIV {len(unique_cols)}" for i in range(len(conditions))]
    dtypes, groupings = dict(df.dtypes), {}
    for i, column in enumerate(unique_cols):
        is_integer = dtypes[column] in INTEGER_TYPES
        groupings[f"_group_{i}"] = F.expr(
            bitmap_bucket(column) if is_integer else identifier(column)
        )
        distinct_count = bitmap_distinct_count(column) if is_integer else "1"
        counts.append(f"count({identifier(column)}) - {distinct_count} AS repeats_{i}")
        totals.append(f"sum(repeats_{i}) FILTER (WHERE _group_{i} IS NOT NULL)")
    grouped = df.withColumns(groupings).groupingSets(
        [[name] for name in groupings], *groupings
    )
    total_exprs = (
        f"coalesce({total}, 0) AS total_{i}" for i, total in enumerate(totals)
    )
    return grouped.agg(*map(F.expr, counts)).selectExpr(*total_exprs)


def _normalize_value(rule: ColumnContract, dtype: str) -> dict[str, str]:
    """Map a column to the common unpivot schema: integers and cents as ``number``, other types as ``text``."""
    value = identifier(rule.column)
    number = (
        value
        if dtype in INTEGER_TYPES
        else f"{value} * 100" if dtype == MONEY else None
    )
    return {
        "number": f"bigint({number or 'NULL'})",
        "text": f"string({'NULL' if number else value})",
        "fails": _any_of(rule.row_checks().values()),
    }


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions) or "false"
