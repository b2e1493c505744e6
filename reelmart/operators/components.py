"""Connected components by iterative graph contraction.

In each iteration, every node elects a leader among itself and its neighbours, and edges are remapped to those
leaders. Electing by a reseeded hash removes a constant fraction of the nodes regardless of topology, so even a long
chain takes a logarithmic number of iterations over a shrinking edge set (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges ``(a, b)`` with its component's ``smallest`` node and ``size``."""
    with Scratch(edges.sparkSession) as scratch:
        edges, leader_maps = scratch.keep(edges, "edges"), []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(
                scratch.keep(_elect_leaders(edges, len(leader_maps)), "leaders")
            )
            edges = scratch.keep(_contract_edges(edges, leader_maps[-1]), "edges")
        labels = materialize(_resolve_final_leaders(leader_maps), "components")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return lookup(
        labels, components, "leader", "inner", spread_by="node", origin=labels
    ).drop("leader")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration elects by smallest id, which contracts a whole star into its centre in one step.
    a, b = (
        F.xxhash64(endpoint, F.lit(seed)) if seed else F.col(endpoint)
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(a < b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(a, b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("candidate", "priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges
    for side, other in (("a", "b"), ("b", "a")):
        joined = lookup(
            joined,
            leaders.toDF(side, f"{side}_leader"),
            side,
            "inner",
            spread_by=other,
            origin=edges,
        )
    endpoints = ("a_leader", "b_leader")
    return (
        joined.select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
        .filter("a != b")
        .distinct()
    )


def _resolve_final_leaders(leader_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's final leader, working backwards from the last and smallest mapping."""
    labels = leader_maps[-1]
    for leaders in reversed(leader_maps[:-1]):
        joined = lookup(
            leaders,
            labels.toDF("leader", "final"),
            "leader",
            "left",
            spread_by="node",
            origin=leaders,
        )
        labels = joined.select("node", F.coalesce("final", "leader").alias("leader"))
    return labels
