"""Refresh a type 1 slowly changing dimension (SCD), overwriting changed attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keys import DenseKeys
from reelmart.storage.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def apply_scd_type1(
    current: DataFrame,
    snapshot: DataFrame,
    natural_key: str,
    surrogate_key: str,
    max_key: int,
) -> DataFrame:
    """Return the snapshot rows with stable surrogate keys and a ``change_type``.

    Existing members keep their key and take the snapshot's attributes, including nulls. New members get keys
    after ``max_key`` in natural key order. Members missing from the snapshot are omitted.
    """
    attributes = F.struct(
        *(column for column in snapshot.columns if column != natural_key)
    )
    existing = current.select(natural_key, surrogate_key, attributes.alias("_before"))
    is_unchanged = attributes.eqNullSafe(F.col("_before"))
    change = (
        F.when(F.col(surrogate_key).isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    diff = snapshot.join(existing, natural_key, "left").select(
        surrogate_key, *snapshot.columns, change.alias("change_type")
    )
    diff = materialize(diff, "compared-members")
    inserts = diff.filter(F.col(surrogate_key).isNull()).drop(surrogate_key)
    return diff.dropna(subset=surrogate_key).unionByName(
        DenseKeys(inserts, natural_key, max_key).assign(inserts, surrogate_key)
    )
