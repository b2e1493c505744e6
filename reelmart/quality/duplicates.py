"""Entity resolution for duplicate customer accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import fold
from reelmart.operators.components import connected_components
from reelmart.operators.frames import union_by_name
from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import materialize


def cluster_customers(customers: DataFrame) -> DataFrame:
    """Cluster customers transitively by address or email, returning each with its cluster's minimum id and size.

    Email matching ignores case and accents. Null addresses and null or empty emails never match.
    """
    normalized_email = F.when(F.col("email") != "", fold(F.col("email"))).alias("email")
    accounts = materialize(
        customers.select("customer_id", "address_id", normalized_email), "accounts"
    )
    edges = union_by_name(
        _build_match_edges(accounts, match_key) for match_key in ("address_id", "email")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    return accounts.join(components, "customer_id", "left").select(
        "customer_id",
        F.coalesce("smallest", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _build_match_edges(accounts: DataFrame, match_key: str) -> DataFrame:
    """Link each account to the lowest id sharing its ``match_key``. One edge each avoids an all-pairs explosion."""
    keyed_df = accounts.select("customer_id", match_key).dropna()
    groups = keyed_df.groupBy(match_key).agg(
        F.min("customer_id").alias("a"), F.count("*").alias("holders")
    )
    matches = lookup(
        keyed_df,
        groups.filter("holders > 1"),
        match_key,
        "inner",
        spread_by="customer_id",
        origin=keyed_df,
    )
    return matches.select("a", F.col("customer_id").alias("b")).filter("a != b")
