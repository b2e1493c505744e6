"""Find a column's frequent values (heavy hitters) in a single pass with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTERS_PER_VALUE = 20
MERGE_GROUPS = 256


def frequent_values(rows: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Find values, including null, with an estimated frequency of at least ``share`` in columns of the same type.

    Returns ``column_name``, ``key_value``, ``approx_rows`` and the exact ``total_rows``. Each task keeps a
    frequent-items sketch per column, with an estimation error below ``share * total_rows / 6``.
    Only the sketches are shuffled, and they are merged in two stages so that no task receives them all.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(COUNTERS_PER_VALUE / share)

    def column_exprs(template: str) -> list[Column]:
        return [
            F.expr(template.format(f"`{column}`")).alias(column) for column in columns
        ]

    sketches = (
        rows.withColumn("_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("total_rows"),
            *column_exprs(f"approx_top_k_accumulate({{}}, {num_counters})"),
        )
    )
    # Group by a constant, because an ungrouped merge fails in any task that has no sketch to merge.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("total_rows").alias("total_rows"),
        *column_exprs(
            f"approx_top_k_estimate(approx_top_k_combine({{}}, {num_counters}), {top_k})"
        ),
    )
    return (
        merged.unpivot("total_rows", list(columns), "column_name", "estimates")
        .select(
            "column_name",
            F.inline("estimates").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.col("approx_rows") >= F.col("total_rows") * share)
    )
