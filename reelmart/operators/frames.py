"""DataFrame helpers for unpivoting, unioning, drilling across and ranking."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier, literal, struct_array


def literal_rows(
    spark: SparkSession, rows: Sequence[tuple], **columns: str
) -> DataFrame:
    """Build a small DataFrame with the given column types, inlined in the query plan to avoid a Python worker."""
    values = struct_array(
        dict(zip(columns, map(literal, row), strict=True)) for row in rows
    )
    schema = ", ".join(
        f"{identifier(column)}: {dtype}" for column, dtype in columns.items()
    )
    return spark.range(1, numPartitions=1).selectExpr(
        f"inline(CAST({values} AS array<struct<{schema}>>))"
    )


def unpivot_columns(rows: DataFrame, places: Mapping[int, dict[str, str]]) -> DataFrame:
    """Unpivot to multiple value columns, emitting each row once per ``place`` index with that index's SQL expressions.

    This takes half the time of an unpivot that builds a struct for every cell.
    """

    def case_expr(name: str) -> str:
        branches = " ".join(
            f"WHEN {i} THEN {exprs[name]}" for i, exprs in places.items()
        )
        return f"CASE _place {branches} END AS {identifier(name)}"

    exploded = rows.selectExpr(
        "*", f"explode(array({', '.join(map(str, places))})) AS _place"
    )
    return exploded.selectExpr(
        "_place AS place", *map(case_expr, next(iter(places.values())))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    # Union as a balanced tree so Spark doesn't reanalyse a growing plan for every DataFrame.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def drill_across(aggregates: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Combine aggregates of the same grain into one row per key; a measure is null if its input lacks the key.

    Aggregating each fact table before combining them prevents fan-out.
    All inputs share a single shuffle.
    """
    combined = union_by_name(aggregates)
    measures = (column for column in combined.columns if column not in keys)
    return combined.groupBy(*keys).agg(
        *(F.max(measure).alias(measure) for measure in measures)
    )


def order_by_measure(rows: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort by ``measure`` descending, then by ``tie_breakers`` ascending."""
    return rows.orderBy(F.desc(measure), *tie_breakers)


def top_n(rows: DataFrame, n: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the first ``n`` rows of ``order_by_measure``. Each task keeps its local top n, avoiding a full sort."""
    return order_by_measure(rows, measure, *tie_breakers).limit(n)
