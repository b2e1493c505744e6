"""Data profiling: table shapes, duplicate rows and null counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import percentage, total
from reelmart.functions.quoting import identifier, literal, struct_array
from reelmart.operators.frames import literal_rows, union_by_name

NO_NULLS = "—"
TOTAL = "TOTAL"


def count_rows_by_table(
    tables: Mapping[str, DataFrame], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count per ``table_name``, including empty tables."""
    table_indexes = union_by_name(
        df.selectExpr(f"{i} AS place") for i, df in enumerate(tables.values())
    )
    names = literal_rows(
        table_indexes.sparkSession,
        list(enumerate(tables)),
        place="int",
        table_name="string",
    )
    by_table = union_by_name([table_indexes.groupBy("place").count(), names]).groupBy(
        "place"
    )
    return by_table.agg(
        F.max("table_name").alias("table_name"), total("count").alias(count_col)
    ).drop("place")


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and column counts per table, plus a ``TOTAL`` row with the overall row count."""
    column_counts = F.create_map(
        *(
            F.lit(item)
            for name, df in tables.items()
            for item in (name, len(df.columns))
        )
    )
    totals = (
        count_rows_by_table(tables)
        .rollup("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
    name = F.col("table_name")
    return totals.withColumns(
        {
            "table_name": F.coalesce(name, F.lit(TOTAL)),
            "column_count": column_counts[name],
        }
    )


def key_profile_aggregates(df: DataFrame, version_col: str | None) -> dict[str, Column]:
    """Return per-key profiling aggregates. Rows with the same key are duplicates unless ``version_col`` differs.

    A job that already groups a table by its key can add these to profile the table without an extra scan.
    """
    distinct_count = F.size(F.collect_set(version_col)) if version_col else F.lit(1)
    null_counts = {
        f"_nulls_{i}": F.count_if(F.isnull(column))
        for i, column in enumerate(df.columns)
    }
    return {"_rows": F.count("*"), "_distinct": distinct_count, **null_counts}


def profile_tables(
    tables: Mapping[str, DataFrame], key_stats: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Report each table's row count, duplicate rows, null cells and columns containing nulls.

    Tables with precomputed ``key_profile_aggregates`` in ``key_stats`` are not scanned.
    """
    null_cells = F.aggregate(
        "nulls", F.lit(0).cast("bigint"), lambda acc, column: acc + column.nulls
    )
    total_cells = F.col("row_count") * F.size("nulls")
    return _count_duplicates_and_nulls(tables, key_stats or {}).select(
        "table_name",
        "row_count",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
        null_cells.alias("null_cells"),
        percentage(null_cells, F.greatest(total_cells, F.lit(1)), 2).alias("null_pct"),
        _format_null_counts(F.col("nulls")).alias("columns_with_nulls"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the position, data type, and null and non-null counts of every column in each table."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        stats_sql = struct_array(
            {
                "column_name": literal(column),
                "column_position": literal(position),
                "data_type": literal(dtype),
                "non_null_count": f"count({identifier(column)})",
                "null_count": f"count(*) - count({identifier(column)})",
            }
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        return df.selectExpr(f"{stats_sql} AS counts").selectExpr(
            f"{literal(name)} AS table_name", "inline(counts)"
        )

    return union_by_name(profile(name, df) for name, df in tables.items())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, which gives the lowest ids if the id column comes first."""
    return df.orderBy(*df.columns).limit(n)


def _count_duplicates_and_nulls(
    tables: Mapping[str, DataFrame], key_stats: Mapping[str, DataFrame]
) -> DataFrame:
    column_indexes = range(max(len(df.columns) for df in tables.values()))
    partials = [
        df.withColumn("table_name", F.lit(name)).drop(*tables[name].columns)
        for name, df in key_stats.items()
    ]
    if row_hashes := [
        _hash_rows(name, df) for name, df in tables.items() if name not in key_stats
    ]:
        distinct_rows = (
            union_by_name(row_hashes)
            .groupBy(*row_hashes[0].columns)
            .agg(F.expr("count(*) AS _rows"))
        )
        null_exprs = (
            f"if(get(is_null, {i}), _rows, 0) AS _nulls_{i}" for i in column_indexes
        )
        partials.append(
            distinct_rows.selectExpr(
                "table_name", "_rows", "1 AS _distinct", *null_exprs
            )
        )
    names = literal_rows(
        partials[0].sparkSession, [(name,) for name in tables], table_name="string"
    )
    null_counts = ", ".join(f"coalesce(sum(_nulls_{i}), 0)" for i in column_indexes)
    counts = (
        union_by_name([*partials, names])
        .groupBy("table_name")
        .agg(
            total("_rows").alias("row_count"),
            total("_distinct").alias("distinct_rows"),
            F.expr(f"array({null_counts}) AS null_counts"),
        )
    )
    labels = ", ".join(
        f"{literal(name)}, array({', '.join(map(literal, df.columns))})"
        for name, df in tables.items()
    )
    struct_sql = "named_struct('nulls', null_counts[place], 'precedence', -place, 'label', label)"
    return counts.withColumn(
        "nulls",
        F.expr(f"transform(map({labels})[table_name], (label, place) -> {struct_sql})"),
    )


def _hash_rows(table_name: str, df: DataFrame) -> DataFrame:
    """Reduce each row to a 128-bit hash and per-column null flags, so all tables can share one compact shuffle."""
    columns = list(map(identifier, df.columns))
    return df.selectExpr(
        f"{literal(table_name)} AS table_name",
        *(
            f"xxhash64({seed}, {', '.join(columns)}) AS digest_{seed}"
            for seed in range(2)
        ),
        f"array({', '.join(f'{column} IS NULL' for column in columns)}) AS is_null",
    )


def _format_null_counts(null_counts: Column) -> Column:
    """Format null counts as ``return_date (10,702), rental_date (138)``: most nulls first, ties in column order."""
    nonzero = F.sort_array(
        F.filter(null_counts, lambda column: column.nulls > 0), asc=False
    )
    entries = F.transform(
        nonzero,
        lambda x: F.format_string("%s (%s)", x.label, F.format_number(x.nulls, 0)),
    )
    return F.when(F.size(nonzero) > 0, F.array_join(entries, ", ")).otherwise(NO_NULLS)
