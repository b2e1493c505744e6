"""DataFrame size estimates that don't trigger a Spark job."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame fits the session's broadcast threshold. Inputs of unknown size count as large.

    Spark estimates a join by multiplying the sizes of its sides, which greatly overestimates a denormalized
    dimension. For a DataFrame with no fan-out, the total size of its inputs is also an upper bound.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    query = df._jdf.queryExecution()
    inputs = query.analyzed().collectLeaves()
    input_bytes = sum(
        _estimate_size_bytes(inputs.apply(index)) for index in range(inputs.size())
    )
    return (
        input_bytes <= threshold
        or _estimate_size_bytes(query.optimizedPlan()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
