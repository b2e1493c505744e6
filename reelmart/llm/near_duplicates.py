"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Texts that match on an LSH band of consistent weighted samples are candidates. Two candidates are linked if their exact
weighted Jaccard similarity meets the threshold, and each connected component is a duplicate class.

TF-IDF links texts whose boilerplate differs, but it also downweights the body of a heavily duplicated text, so a
single edit gains weight as the group and the corpus grow. Texts are therefore also sampled and compared by raw shingle
counts, and either similarity is enough for a link.

Candidate pairs are never materialized. The most representative text in each LSH bucket is its leader, and all texts
with the same leader form a neighbourhood, so a vector is shuffled once per leader rather than once per band.
Neighbourhoods are verified in tiles of bounded size. Each tile includes the leader and skips pairs that are already
connected. In the first pass, a text takes part in only the closest of its multi-tile neighbourhoods. If such a
neighbourhood still contains several classes, a second pass compares the texts outside its largest class with the rest.

The weight of a text's unique shingles bounds its similarity to any other text, so pairs with too much unique weight
are pruned. A candidate is skipped only if it cannot affect the result. Cost stays linear in group size, even for huge
groups of near duplicates or of templates filled in with different values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import offsets, concat_ranges, unpack
from reelmart.llm.corpus import text_or_empty, workspace
from reelmart.llm.shingle_weights import (
    ENTRY_DTYPE,
    WEIGHTINGS,
    build_shared_shingle_vectors,
)
from reelmart.llm.tasks import Batches, map_batches, map_groups
from reelmart.llm.weighted_sampling import band_hashes
from reelmart.operators.components import connected_components
from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import Scratch, materialize

# Weights are single-precision, and a similarity exactly at the threshold must still match.
_ROUNDING_TOLERANCE = 1e-6
_MIN_TEXTS_PER_TILE = 4
_SHARE_BINS = 32
# Tile assignment is salted by leader, so two leaders connect a group even if neither belongs to it.
_CLOSEST_LEADERS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Each weighting has its own ``bands``, which miss a pair of similarity s with probability
    (1 - s ** rows) ** bands: by default 3 in 100,000 at the threshold. ``tile_bytes`` is the size of the packed vectors
    verified together, which affects memory use but not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    rows: int = 4
    tile_bytes: int = 2**20


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id among its exact and near duplicates.

    Words are split on ASCII whitespace, ignoring case. Texts with the same 64-bit hash are exact duplicates regardless
    of length, and null text is treated as empty. A text shorter than a shingle produces one shingle. Duplicate rows are
    all counted and returned. Rows with a null id are still assigned a class, whose id is null only if all its members'
    ids are null.
    """
    return _assign_duplicate_classes(docs, similarity).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate by ``near_duplicate_classes``, keeping exactly one full row per class: that with the smallest id."""
    canonical_keys = (
        _assign_duplicate_classes(docs, similarity)
        .select(F.col("class_key").alias("key"))
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("doc_id"))
    )
    keyed = docs.select(F.struct("*").alias("carried"), "doc_id", _text_key())
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(canonical_keys, "key").select("carried.*")


def _text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("key")


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    with workspace(docs.sparkSession) as scratch:
        keyed = materialize(
            docs.select("doc_id", _text_key(), F.octet_length("text").alias("bytes")),
            "text-keys",
        )
        num_docs, text_bytes = keyed.agg(F.count("*"), F.sum("bytes")).first()
        vectors = build_shared_shingle_vectors(
            docs.select(_text_key(), "text"),
            num_docs,
            text_bytes or 0,
            similarity.shingle_words,
            similarity.threshold - _ROUNDING_TOLERANCE,
            scratch,
        )
        distinct_vectors = scratch.keep(vectors, "vectors").dropDuplicates(["key"])
        banded = scratch.keep(_with_bands(distinct_vectors, similarity), "bands")
        groups = _find_linked_groups(banded, similarity, scratch)
        grouped = lookup(keyed, groups, "key", "left", spread_by="doc_id", origin=keyed)
        grouped = materialize(
            grouped.select("doc_id", "key", F.coalesce("group", "key").alias("group")),
            "groups",
        )
    min_doc = F.min(
        F.struct(
            F.isnull("doc_id"),
            F.col("doc_id").alias("class_id"),
            F.col("key").alias("class_key"),
        )
    )
    classes = (
        grouped.groupBy("group")
        .agg(min_doc.alias("first"))
        .select("group", "first.class_id", "first.class_key")
    )
    return lookup(
        grouped, classes, "group", "inner", spread_by="doc_id", origin=grouped
    )


def _with_bands(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_band_hashes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unpacked = (
                unpack(vector.as_py(), ENTRY_DTYPE) for vector in batch["vector"]
            )
            bands = [
                band_hashes(
                    v["shingle"], _weights(v), similarity.bands, similarity.rows
                )
                for v in unpacked
            ]
            yield batch.append_column("bands", pa.array(bands, pa.list_(pa.int64())))

    banded = map_batches(
        vectors,
        add_band_hashes,
        "key long, share double, vector binary, bands array<long>",
    )
    # Cap the size so that a tile always fits several texts. Otherwise two long texts would span many empty tiles.
    max_bytes = similarity.tile_bytes // _MIN_TEXTS_PER_TILE
    return banded.withColumn(
        "bytes", F.least(F.length("vector") + 8 * F.size("bands"), F.lit(max_bytes))
    )


def _weights(entries: np.ndarray) -> np.ndarray:
    return np.stack([entries[weighting] for weighting in WEIGHTINGS])


def _find_linked_groups(
    banded: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the connected component (``group``) of each ``key`` that has at least one link."""
    members = scratch.keep(_build_neighbourhoods(banded, similarity), "neighbourhoods")
    closest_first = Window.partitionBy("key", F.col("tiles") > 1).orderBy(
        F.desc("buckets"), "leader"
    )
    in_first_pass = (F.col("tiles") == 1) | (
        F.row_number().over(closest_first) <= _CLOSEST_LEADERS
    )
    members = scratch.keep(
        _with_tiles(members, similarity).withColumn("attends", in_first_pass), "members"
    )
    first_pass = _with_tiles(members.filter("attends").drop("tiles"), similarity)
    first_pass = scratch.keep(
        first_pass.withColumn("tile", _tile_index("tiles")), "tiles"
    )
    leaders = (
        first_pass.select("leader", "tile")
        .distinct()
        .withColumn("key", F.col("leader"))
    )
    assignments = (
        first_pass.select(leaders.columns)
        .union(leaders)
        .withColumn("asks", F.lit(True))
    )
    groups = _group_by_component(
        _links(assignments, ["leader", "tile"], banded, similarity)
    )

    split = members.filter("tiles > 1").select("leader", "key", "share", "bytes")
    if split.isEmpty():
        return groups
    groups = scratch.keep(groups, "groups")
    leaders = banded.withColumn("leader", F.col("key")).join(
        split.select("leader").distinct(), "leader"
    )
    split = split.union(leaders.select(split.columns))
    split = scratch.keep(
        split.join(groups, "key", "left").withColumn(
            "group", F.coalesce("group", "key")
        ),
        "split",
    )
    group_sizes = split.groupBy("leader", "group").count()
    largest_groups = group_sizes.groupBy("leader").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest")
    )
    probes = scratch.keep(
        _skew_join(split, largest_groups, "leader").filter("group != largest"), "strays"
    )
    if probes.isEmpty():
        return groups
    assignments = _build_comparison_tiles(split, probes, similarity, scratch)
    merged = _group_by_component(
        _links(assignments, ["meeting", "tile", "party"], banded, similarity)
    )
    # The keys of ``merged`` are first-pass group ids, each of which is also the key of one of the group's members.
    relabelled = _skew_join(groups, merged.toDF("group", "merged"), "group", "left")
    return (
        relabelled.select("key", F.coalesce("merged", "group").alias("group"))
        .union(merged)
        .distinct()
    )


def _build_neighbourhoods(banded: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Count, per ``key`` and ``leader`` other than itself, the ``buckets`` in which the key could have a link."""
    entries = banded.select("key", "share", "bytes", F.explode("bands").alias("band"))
    leaders = entries.groupBy("band").agg(
        F.max_by("key", F.struct("share", "key")).alias("leader"),
        F.max("share").alias("best_share"),
        F.count("*").alias("size"),
    )
    candidates = _skew_join(entries, leaders.filter("size > 1"), "band").filter(
        "key != leader"
    )
    candidates = candidates.filter(_could_link(similarity))
    return candidates.groupBy("leader", "key", "share", "bytes").agg(
        F.count("*").alias("buckets")
    )


def _build_comparison_tiles(
    members: DataFrame,
    probes: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Pair each tile of a neighbourhood's probes (``party``) with each ``tile`` of the members they could link to.

    Probes are the texts outside the neighbourhood's largest group. They are binned by share (``meeting``), so that a
    few probes with many candidates don't inflate the comparisons for the rest.
    """
    probes = probes.withColumn(
        "meeting", F.xxhash64("leader", F.floor(F.col("share") * _SHARE_BINS))
    )
    tile_count = _tile_count(similarity)
    max_share = F.max("share").alias("best_share")
    share_bins = probes.groupBy("leader", "meeting").agg(
        tile_count.alias("parties"), max_share
    )
    candidates = scratch.keep(
        _skew_join(members, share_bins, "leader").filter(_could_link(similarity)),
        "hosts",
    )
    bin_sizes = scratch.keep(
        candidates.groupBy("meeting", "parties").agg(tile_count.alias("tiles")),
        "meetings",
    )

    def assign_tiles(
        df: DataFrame, tile: Column, probe_tile: Column, is_probe: bool
    ) -> DataFrame:
        tile_columns = (
            tile.alias("tile"),
            probe_tile.alias("party"),
            F.lit(is_probe).alias("asks"),
        )
        return _skew_join(df, bin_sizes, "meeting").select(
            "meeting", "key", "group", *tile_columns
        )

    all_tiles, probe_tiles = (
        F.explode(F.expr(f"sequence(0, {count} - 1)")) for count in ("tiles", "parties")
    )
    probe_rows = assign_tiles(probes, all_tiles, _tile_index("parties"), is_probe=True)
    return assign_tiles(
        candidates.drop("parties"), _tile_index("tiles"), probe_tiles, is_probe=False
    ).union(probe_rows)


def _could_link(similarity: SimilarityConfig) -> Column:
    """Check whether a text could meet the threshold against a text whose share is ``best_share``.

    If two texts share fractions a and b of their weight with any others, their similarity is at most ab / (a + b - ab).
    """
    a, b = F.col("share"), F.col("best_share")
    return a * b >= (similarity.threshold - 2 * _ROUNDING_TOLERANCE) * (a + b - a * b)


def _skew_join(
    stored: DataFrame, table: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be heavily skewed."""
    return lookup(stored, table, join_key, how, spread_by="key", origin=stored)


def _with_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _skew_join(
        members,
        members.groupBy("leader").agg(_tile_count(similarity).alias("tiles")),
        "leader",
    )


def _tile_count(similarity: SimilarityConfig) -> Column:
    return F.ceil(F.sum("bytes") / similarity.tile_bytes)


def _tile_index(count_col: str) -> Column:
    return F.pmod(F.xxhash64("leader", "key"), F.col(count_col))


def _links(
    placed: DataFrame, tile: list[str], banded: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    group = F.col("group" if "group" in placed.columns else "key").alias("group")
    vectors = placed.select(*tile, "key", "asks", group).join(
        banded.select("key", "vector", "bands"), "key"
    )
    return map_groups(
        vectors,
        tile,
        partial(_link_tile, threshold=similarity.threshold - _ROUNDING_TOLERANCE),
        "a long, b long",
    )


def _group_by_component(links: DataFrame) -> DataFrame:
    return connected_components(links).select(
        F.col("node").alias("key"), F.col("smallest").alias("group")
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe (flagged by ``asks``) with its candidates; return one link per group merged into another."""
    vectors = [unpack(vector.as_py(), ENTRY_DTYPE) for vector in tile["vector"]]
    entries = np.frombuffer(b"".join(vectors), ENTRY_DTYPE)
    sizes = np.array([len(vector) for vector in vectors])
    starts = offsets(sizes)[:-1]
    weights = _weights(entries).astype(np.float64)
    totals = np.add.reduceat(weights, starts, axis=1)
    vocabulary, columns = np.unique(entries["shingle"], return_inverse=True)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    unvisited = np.ones(len(tile), bool)
    dense = np.zeros(len(vocabulary))

    for probe in np.flatnonzero(tile["asks"].to_numpy()):
        unvisited[probe] = False
        others = np.flatnonzero(unvisited & (groups != groups[probe]))
        others = others[(bands[others] == bands[probe]).any(axis=1)]
        if not len(others):
            continue
        idx = slice(starts[probe], starts[probe] + sizes[probe])
        other_idx = concat_ranges(starts[others], sizes[others])
        other_cols = columns[other_idx]
        bounds = offsets(sizes[others])[:-1]
        is_linked = np.zeros(len(others), bool)
        for weight, total in zip(weights, totals):
            dense[columns[idx]] = weight[idx]
            intersection = np.add.reduceat(
                np.minimum(dense[other_cols], weight[other_idx]), bounds
            )
            is_linked |= intersection >= threshold * (
                total[probe] + total[others] - intersection
            )
        dense[columns[idx]] = 0
        linked_groups = groups[np.append(others[is_linked], probe)]
        groups[np.isin(groups, linked_groups)] = linked_groups.min()

    merged_groups, first_idx = np.unique(
        initial_groups[initial_groups != groups], return_index=True
    )
    return pa.table(
        {"a": merged_groups, "b": groups[initial_groups != groups][first_idx]}
    )
