"""Deduplication of accumulated extracts to one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier


def get_latest_versions(
    rows: DataFrame, key: str, version: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version`` per key, preserving nulls. Ties must be exact duplicates.

    Uses an aggregate instead of a window, so heavily duplicated keys are partially aggregated before the shuffle
    and unused columns are pruned. ``extra_aggs`` are additional aggregates over all rows of each key.
    """
    version_col = identifier(version)
    value_cols = (
        identifier(column) for column in rows.columns if column not in (key, version)
    )
    agg_exprs = [
        f"max({version_col}) AS {version_col}",
        *(f"max_by({col}, {version_col}) AS {col}" for col in value_cols),
    ]
    latest_df = rows.groupBy(key).agg(
        *map(F.expr, agg_exprs), *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return latest_df.selectExpr(*map(identifier, [*rows.columns, *extra_aggs]))


def get_newer_versions(
    batch_df: DataFrame, ledger_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Return the batch's latest version of each key if it is newer than every version in the ledger.

    The ``previous`` struct holds the ledger's latest row, or null for a new key. The ledger is filtered to the
    batch's keys before aggregation, so a small batch avoids shuffling the rest of it.
    """
    latest_df = get_latest_versions(batch_df, key, version)
    previous_df = get_latest_versions(
        ledger_df.join(latest_df.select(key), key, "left_semi"), key, version
    )
    joined_df = latest_df.join(
        previous_df.select(key, F.struct(*ledger_df.columns).alias("previous")),
        key,
        "left",
    )
    return joined_df.filter(
        F.col("previous").isNull() | (F.col(version) > F.col("previous")[version])
    )
