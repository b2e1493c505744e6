"""Exact bitmap-based distinct counts of integers, shuffling one row per bucket of 64 consecutive values.

A regular distinct count on an id column shuffles every row, since ids don't repeat within a task. Grouping by
``bitmap_bucket`` instead encodes the ids in 64-bit bitmaps, which are merged before the shuffle. The count is exact
for any input, but sparse ids don't reduce the shuffle size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier

INTEGER_TYPES = ("int", "bigint")


def bitmap_bucket(column: str) -> str:
    """Return SQL for the bucket of 64 consecutive values that contains an integer."""
    return f"shiftright({identifier(column)}, 6)"


def bitmap_mask(column: str) -> str:
    """Return SQL for an integer's bitmask within its ``bitmap_bucket``."""
    return f"shiftleft(1L, int({identifier(column)} & 63))"


def bitmap_distinct_count(column: str) -> str:
    """Return a SQL aggregate counting the distinct values in one ``bitmap_bucket``; null for the null bucket."""
    return f"bit_count(bit_or({bitmap_mask(column)}))"


def partial_distinct_counts(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Return partial ``distinct_values`` that sum, per group, to an integer column's distinct non-null count."""
    buckets = df.groupBy(F.expr(bitmap_bucket(column)), *group_cols)
    return buckets.agg(
        F.expr(bitmap_distinct_count(column)).alias("distinct_values")
    ).select(*group_cols, "distinct_values")
