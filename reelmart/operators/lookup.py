"""Lookup joins that adapt to table size and key skew."""

import math
import threading
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelmart.concurrency import map_concurrently
from reelmart.operators.frequent import frequent_values
from reelmart.operators.sizes import is_broadcastable, get_shuffle_partitions
from reelmart.storage.scratch import materialize

SALTS_PER_PARTITION = 4
MIN_HOT_KEY_SHARE = 0.001

_hot_values_cache: WeakKeyDictionary[
    DataFrame, tuple[threading.Lock, dict[str, list[Row]]]
] = WeakKeyDictionary()


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    *,
    spread_by: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using an ``inner``, ``left`` or ``left_anti`` join.

    A small lookup table is broadcast. If only the input is small, its keys prefilter the lookup table with a
    broadcast semi join. If both are large, hot keys are salted by ``spread_by``, a high-cardinality column,
    and only the lookup rows for those keys are replicated.

    ``origin`` is used to detect hot keys. It must be cheap to scan and contain every key at least as often as
    ``df``, and is usually the stored source table. If it is omitted, a large ``df`` is materialized first to
    avoid computing it twice.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if origin is None:
        df = origin = _materialize_if_large(df)
    if is_broadcastable(origin):
        return df.join(
            lookup_df.join(F.broadcast(origin.select(key)), key, "left_semi"), key, how
        )

    num_salts = _salt_count_per_key(origin, key)
    if num_salts is None:
        return df.join(lookup_df, key, how)
    # Derive the salt from the row's content so a retried task sends it to the same partition.
    salted = df.withColumn(
        "_piece", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = lookup_df.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, "_piece"], how).drop("_piece")


def anti_join_keys(df: DataFrame, existing: DataFrame, origin: DataFrame) -> DataFrame:
    """Return the rows whose unique key is not in ``existing``, which must contain only the key columns.

    Spark never broadcasts the left side of an anti join, so even a tiny input would shuffle all existing keys.
    If ``origin`` is small, the existing keys are first filtered to those it contains.
    """
    if is_broadcastable(origin) and not is_broadcastable(existing):
        existing = existing.join(
            F.broadcast(origin.select(existing.columns)), existing.columns, "left_semi"
        )
    return df.join(existing, existing.columns, "left_anti")


def _materialize_if_large(df: DataFrame) -> DataFrame:
    return df if is_broadcastable(df) else materialize(df, "lookup")


def _salt_count_per_key(origin: DataFrame, key: str) -> Column | None:
    """Return the salt count per key, sized so each salt gets a fraction of a partition, or None if no key is hot."""
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(origin)
    hot_values = _find_hot_values(origin, key, max(1 / total_salts, MIN_HOT_KEY_SHARE))
    if not hot_values:
        return None
    # Round up to powers of two so the expression needs only a few set lookups, however many keys are hot.
    keys_by_salt_count = defaultdict(list)
    for value in hot_values:
        salts_needed = total_salts * value.approx_rows / value.total_rows
        keys_by_salt_count[2 ** max(1, math.ceil(math.log2(salts_needed)))].append(
            value.key_value
        )
    return F.coalesce(
        *(
            F.when(_null_safe_isin(key, keys), n)
            for n, keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )


def _find_hot_values(origin: DataFrame, key: str, min_share: float) -> list[Row]:
    """Return a key's frequent values. One scan caches all columns with the same suffix and type, such as ``*_id``."""
    lock, cache = _hot_values_cache.setdefault(origin, (threading.Lock(), {}))
    with lock:
        if key not in cache:
            signatures = {
                column: (column.rpartition("_")[2], dtype)
                for column, dtype in origin.dtypes
            }
            similar_cols = [
                column for column in signatures if signatures[column] == signatures[key]
            ]
            hot_values = frequent_values(origin, similar_cols, min_share).collect()
            cache.update(
                {
                    column: [row for row in hot_values if row.column_name == column]
                    for column in similar_cols
                }
            )
        return cache[key]


def _null_safe_isin(key: str, values: list) -> Column:
    in_values = F.col(key).isin([value for value in values if value is not None])
    return in_values | F.col(key).isNull() if None in values else in_values


@dataclass(frozen=True)
class Link:
    """A join key, the lookup table it references, and the output columns that depend on that table.

    A ``required`` lookup drops unmatched rows; an optional one leaves nulls. ``table`` is called lazily, only
    if the lookup is applied.
    """

    key: str
    table: Callable[[], DataFrame]
    feeds: Collection[str] = ()
    required: bool = False


def apply_lookups(
    df: DataFrame,
    specs: Iterable[Link],
    output_cols: Collection[str] | None = None,
    *,
    spread_by: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Apply the lookups in order, skipping optional ones that none of the ``output_cols`` depend on.

    Spark cannot eliminate these joins itself, since it doesn't know that the lookup key is unique.
    """
    for spec in specs:
        if (
            spec.required
            or output_cols is None
            or not set(output_cols).isdisjoint(spec.feeds)
        ):
            lookup_df = spec.table()
            how = "inner" if spec.required else "left"
            if (
                origin is None or spec.key not in origin.columns
            ) and not is_broadcastable(lookup_df):
                df = origin = _materialize_if_large(df)
            df = lookup(
                df, lookup_df, spec.key, how, spread_by=spread_by, origin=origin
            )
    return df


def materialize_lookups(specs: Iterable[Link]) -> list[Link]:
    """Return the specs with their lookup tables materialized once, for reuse across batches."""

    def materialize_spec(spec: Link) -> Link:
        lookup_df = materialize(spec.table(), "link")
        return replace(spec, table=lambda: lookup_df)

    return map_concurrently(materialize_spec, specs)


def existence_lookup(lookup_df: DataFrame, key: str, flag_col: str) -> Link:
    """Build a lookup that sets ``flag_col`` to true if the key exists, and null otherwise."""
    return Link(
        key, lambda: lookup_df.select(key, F.lit(True).alias(flag_col)), [flag_col]
    )
