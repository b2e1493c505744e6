"""Filter rows by membership in a large key set without shuffling them.

Integer key sets too large to broadcast are encoded as bitmaps, one row per 64 consecutive values, which often fit.
The result is exact for any keys. If neither form can be broadcast, filtering falls back to a shuffle join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.distinct import INTEGER_TYPES, bitmap_mask, bitmap_bucket
from reelmart.operators.lookup import lookup
from reelmart.operators.sizes import is_broadcastable

KeyFilter = Callable[[DataFrame, str], DataFrame]


class KeySet:
    """A set of keys built from a stored table's key columns. Duplicates are allowed, and nulls never match.

    If ``fits_broadcast`` is true, filtering needs no shuffle. ``materialize_fn`` writes the bitmaps to storage.
    """

    def __init__(self, keys: DataFrame, materialize_fn: KeyFilter):
        self.keys = keys
        self.fits_broadcast = is_broadcastable(keys)
        self._words = None
        (column, dtype), *other_cols = keys.dtypes
        if not self.fits_broadcast and not other_cols and dtype in INTEGER_TYPES:
            by_bucket = keys.groupBy(F.expr(bitmap_bucket(column)).alias("_word"))
            bitmaps = by_bucket.agg(
                F.bit_or(F.expr(bitmap_mask(column))).alias("_bits")
            )
            bitmaps = materialize_fn(bitmaps.sortWithinPartitions("_word"), "key-bits")
            if is_broadcastable(bitmaps):
                self._words, self.fits_broadcast = bitmaps, True

    def among(
        self,
        df: DataFrame,
        spread_by: str | None = None,
        or_where: Column | None = None,
    ) -> DataFrame:
        """Return the rows whose key is in the set or that satisfy ``or_where``, in a single scan.

        If keys may be skewed, pass ``spread_by`` to salt the join as in ``lookup``. It is ignored with ``or_where``.
        """
        if spread_by and or_where is None and not self.fits_broadcast:
            return lookup(
                df,
                self.keys,
                *self.keys.columns,
                "left_semi",
                spread_by=spread_by,
                origin=df,
            )
        return self._filter(df, is_held=True, or_where=or_where)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set."""
        return self._filter(df, is_held=False)

    def _filter(
        self, df: DataFrame, is_held: bool, or_where: Column | None = None
    ) -> DataFrame:
        if self._words is None:
            keys = F.broadcast(self.keys) if self.fits_broadcast else self.keys
            if or_where is None:
                return df.join(
                    keys, keys.columns, "left_semi" if is_held else "left_anti"
                )
            return df.filter(F.struct(*keys.columns).isin(keys) | or_where)
        (column,) = self.keys.columns
        joined = df.withColumn("_word", F.expr(bitmap_bucket(column))).join(
            F.broadcast(self._words), "_word", "left"
        )
        predicate = (
            F.expr(f"coalesce(_bits & {bitmap_mask(column)}, 0) != 0") == is_held
        )
        return joined.filter(
            predicate if or_where is None else predicate | or_where
        ).drop("_word", "_bits")
