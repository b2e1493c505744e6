"""Primary and foreign key checks, run by jobs because Parquet tables don't enforce constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier
from reelmart.operators.distinct import bitmap_distinct_count, bitmap_bucket
from reelmart.operators.frames import unpivot_columns, literal_rows, union_by_name


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicates on the candidate primary key ``key_cols``.

    ``repeated_keys`` counts keys with multiple rows, ``conflicting_keys`` counts keys whose rows differ, and
    ``surplus_rows`` counts rows beyond the first per key.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.expr("count(*) AS _rows"))
    key_counts = distinct_rows.groupBy(*key_cols).agg(
        F.expr("sum(_rows) AS _rows"), F.expr("count(*) AS _variants")
    )
    return key_counts.selectExpr(
        "count(*) AS distinct_keys",
        "count_if(_rows > 1) AS repeated_keys",
        "coalesce(sum(_rows - 1), 0) AS surplus_rows",
        "count_if(_variants > 1) AS conflicting_keys",
    )


def broken_keys(
    tables: Mapping[str, DataFrame],
    keys: Sequence[tuple[str, Sequence[str]]],
    with_ranges: bool = False,
) -> DataFrame:
    """Count duplicate or null-key rows as ``violations`` per unique key, given as a table and its integer columns.

    Each table is scanned once, and all keys of all tables share one shuffle. ``with_ranges`` adds ``rows_checked``
    and the ``lowest`` and ``highest`` value of the key's first column, which are 0 if it has no values.
    """
    key_width = max(len(columns) for _, columns in keys)

    def key_exprs(columns: Sequence[str]) -> dict[str, str]:
        parts = [*map(identifier, columns), *["NULL"] * (key_width - len(columns))]
        has_null = " OR ".join(f"{identifier(column)} IS NULL" for column in columns)
        return {"is_partial": has_null} | {
            f"part_{i}": f"bigint({part})" for i, part in enumerate(parts)
        }

    def select_keys(name: str) -> DataFrame:
        projections = {
            i: key_exprs(columns)
            for i, (table, columns) in enumerate(keys)
            if table == name
        }
        if len(projections) > 1:
            return unpivot_columns(tables[name], projections)
        [(index, exprs)] = projections.items()
        return tables[name].selectExpr(
            f"{index} AS place",
            *(f"{expr} AS {column}" for column, expr in exprs.items()),
        )

    key_values = union_by_name(map(select_keys, sorted({table for table, _ in keys})))
    bucket_counts = key_values.groupBy(
        F.expr(bitmap_bucket("part_0")), *key_values.drop("part_0").columns
    ).agg(
        F.expr(
            f"count(*) - if(is_partial, 0, {bitmap_distinct_count('part_0')}) AS violations"
        ),
        F.expr("count(*) AS rows_checked"),
        F.expr("min(part_0) AS lowest"),
        F.expr("max(part_0) AS highest"),
    )
    counts = bucket_counts.groupBy("place").agg(
        F.expr("sum(violations) AS violations"),
        F.expr("sum(rows_checked) AS rows_checked"),
        F.expr("min(lowest) AS lowest"),
        F.expr("max(highest) AS highest"),
    )
    if not with_ranges:
        counts = counts.select("place", "violations")
    return _label_key_counts(
        counts,
        [(table, ",".join(columns)) for table, columns in keys],
        "table_name",
        "column_name",
    )


def count_orphan_keys(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    foreign_keys: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Count rows with a non-null key (``rows_checked``) and orphaned rows (``violations``) per foreign key.

    A foreign key is a (child table, integer column, parent table) tuple. Each parent must contain only its key
    column. Each child is scanned once and aggregated by key before the join, so a hot key becomes a single row.
    """
    parent_ids = {parent: str(i) for i, parent in enumerate(parents)}

    def count_child_keys(child: str) -> DataFrame:
        exprs = {
            i: {"parent": parent_ids[parent], "key": f"bigint({identifier(column)})"}
            for i, (table, column, parent) in enumerate(foreign_keys)
            if table == child
        }
        return (
            unpivot_columns(children[child], exprs)
            .dropna(subset="key")
            .groupBy("place", "parent", "key")
            .count()
        )

    def select_parent_keys(parent: str) -> DataFrame:
        keys = parents[parent].toDF("key")
        return keys.selectExpr(
            f"{parent_ids[parent]} AS parent", "bigint(key) AS key", "true AS known"
        )

    parent_keys = union_by_name(map(select_parent_keys, parents)).distinct()
    joined = union_by_name(map(count_child_keys, children)).join(
        parent_keys, ["parent", "key"], "left"
    )
    counts = joined.groupBy("place").agg(
        F.expr("sum(count) AS rows_checked"),
        F.expr("sum(count) FILTER (WHERE known IS NULL) AS violations"),
    )
    return _label_key_counts(
        counts, foreign_keys, "table_name", "column_name", "parent_table"
    )


def _label_key_counts(
    counts: DataFrame, keys: Sequence[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Replace each ``place`` index with the labels of its key, filling missing counts with zero."""
    indexed_keys = [(i, *key) for i, key in enumerate(keys)]
    labels = literal_rows(
        counts.sparkSession,
        indexed_keys,
        place="int",
        **dict.fromkeys(columns, "string"),
    )
    return labels.join(counts, "place", "left").drop("place").fillna(0)
