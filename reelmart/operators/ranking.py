"""Rank items within large groups without sorting a whole group in a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIE_BUCKETS = 256


def with_group_rank(
    df: DataFrame, group_col: str, count_col: str, item_col: str
) -> DataFrame:
    """Add each item's 1-based ``position`` in its group by descending count. Tie order is arbitrary but deterministic.

    Items are sorted only within (group, count, hash bucket) partitions, then offset by the size of the higher-ranked
    partitions. Counts that sum to n have at most sqrt(2n) distinct values, so each group has few partitions.
    """
    partition_cols = [group_col, count_col, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(item_col), F.lit(TIE_BUCKETS))
    )
    running_total = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy(F.desc(count_col), "_bucket")
    )
    sizes = bucketed.groupBy(*partition_cols).agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        *partition_cols, (running_total - F.col("_size")).alias("_offset")
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(item_col)
    )
    return bucketed.join(offsets, partition_cols).select(
        *df.columns, (F.col("_offset") + local_rank).alias("position")
    )
