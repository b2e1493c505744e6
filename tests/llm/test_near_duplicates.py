"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmart.llm import near_duplicates, queries, shingle_weights
from reelmart.llm.corpus import read_table
from reelmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from reelmart.llm.weighted_sampling import weighted_samples
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    random_text,
    split,
    table,
    random_words,
)


def brute_force_clusters(rows):
    def count_shingles(text):
        words = split((text or "").lower())
        return Counter(
            tuple(words[i : i + 5])
            for i in range(max(len(words) - 4, min(len(words), 1)))
        )

    doc_freq = Counter(
        shingle for _, text, *_ in rows for shingle in count_shingles(text)
    )
    idf = {
        shingle: 1 + math.log((1 + len(rows)) / (1 + count))
        for shingle, count in doc_freq.items()
    }
    counts = {text or "": count_shingles(text) for _, text, *_ in rows}
    tf_idf = {
        text: {key: tf * idf[key] for key, tf in vector.items()}
        for text, vector in counts.items()
    }
    shared = {
        text: {shingle for shingle in vector if doc_freq[shingle] > 1}
        for text, vector in counts.items()
    }
    clusters = {text: {text} for text in counts}
    for vectors in (tf_idf, counts):
        totals = {text: sum(vector.values()) for text, vector in vectors.items()}
        for a, b in combinations(vectors, 2):
            if clusters[a] is clusters[b]:
                continue
            intersection = sum(
                min(vectors[a][shingle], vectors[b][shingle])
                for shingle in shared[a] & shared[b]
            )
            if (
                intersection
                and intersection >= 0.8 * (totals[a] + totals[b] - intersection) - 1e-9
            ):
                merged = clusters[a] | clusters[b]
                clusters.update(dict.fromkeys(merged, merged))
    min_doc_ids = {}
    for doc_id, text, *_ in sorted(row[:2] for row in rows if row[0] is not None):
        min_doc_ids.setdefault(id(clusters[text or ""]), doc_id)
    return Counter(
        (doc_id, min_doc_ids.get(id(clusters[text or ""]))) for doc_id, text, *_ in rows
    )


def make_near_duplicate_groups():
    """Build groups of texts with up to six words replaced, so many pairs fall on each side of the threshold."""
    rng, rows = random.Random(4), []
    for group_id, size in enumerate([2, 3, 10, 120]):
        for _ in range(size):
            words = random_words(200, group_id)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(0, 200, 10)] = rng.choice(["red", "green"])
            rows.append(make_doc(len(rows), " ".join(words)))
    rows += [
        make_doc(1_000 + i, random_text(60, "licence") + " " + random_text(40, -i - 1))
        for i in range(20)
    ]
    rows += [
        make_doc(2_000, "ONE"),
        make_doc(2_001, "again and " * 50),
        make_doc(2_002, "again and " * 55),
    ]
    return (
        rows
        + [make_doc(2_003, "again and " * 500)]
        + [make_doc(3_000 + i, random_text(80, "copy")) for i in range(90)]
    )


@pytest.mark.parametrize("tile_bytes", [2**20, 20_000], ids=["one tile", "many tiles"])
def test_clusters_match_brute_force(spark, tile_bytes):
    rows = make_near_duplicate_groups() + EDGE_CASE_ROWS
    clusters_df = near_duplicate_classes(
        table(spark, rows), SimilarityConfig(tile_bytes=tile_bytes)
    )
    assert Counter(collect_tuples(clusters_df)) == brute_force_clusters(rows)


@pytest.mark.parametrize("has_original", [True, False], ids=["original", "no original"])
def test_dissimilar_variants_avoid_all_pairs_comparison(
    spark, monkeypatch, nothing_is_small, has_original
):
    template = random_words(200, "form")
    assignment_counts = []
    find_links = near_duplicates._links
    rows = [
        make_doc(
            doc_id, " ".join(template[20 * (doc_id % 2) :] + random_words(5, doc_id))
        )
        for doc_id in range(400)
    ]
    rows += [make_doc(-1, " ".join(template))] * has_original

    def spy_on_links(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return find_links(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    clusters_df = near_duplicate_classes(
        table(spark, rows), SimilarityConfig(tile_bytes=20_000)
    )
    assert Counter(collect_tuples(clusters_df)) == brute_force_clusters(rows)
    assert sum(assignment_counts) <= 3 * len(rows)


@pytest.mark.parametrize("size", [3, 600])
def test_near_duplicates_form_one_cluster_regardless_of_size(spark, size):
    body = random_words(150, "body")
    rows = [make_doc(-i, random_text(150, i)) for i in range(1, 100)]
    for i in range(size):
        position = 7 * i % len(body)
        rows.append(
            make_doc(i, " ".join([*body[:position], f"edit{i}", *body[position + 1 :]]))
        )
    clusters_df = near_duplicate_classes(
        table(spark, rows), SimilarityConfig(tile_bytes=100_000)
    )
    assert sorted(collect_tuples(clusters_df)) == [
        (doc_id, min(doc_id, 0)) for doc_id in range(-99, size)
    ]


def test_sample_corpus_matches_brute_force_with_small_batches_and_low_fan_out(
    spark, extracts, monkeypatch
):
    rows = collect_tuples(read_table(spark, extracts, "documents"), "doc_id", "text")
    monkeypatch.setattr(shingle_weights, "FAN_OUT", 3)
    large_corpus_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "70",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_corpus_conf):
        assert Counter(
            collect_tuples(queries.duplicate_classes(spark, extracts))
        ) == brute_force_clusters(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = table(
        spark,
        [
            make_doc(5, random_text(200, 1) + " more"),
            make_doc(6, random_text(200, 1)),
            make_doc(None, random_text(200, 1)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, -7, 9002, 9003, 9004, 9005, None, 2**62, 9006]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(table(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 700])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    shingles = rng.integers(0, 2**63, size).astype(np.uint64)
    weights_a, weights_b = rng.lognormal(1, 0.7, (2, size)).astype(np.float32)
    collisions = weighted_samples(shingles, weights_a, 8_000) == weighted_samples(
        shingles[::-1], weights_b[::-1], 8_000
    )
    assert collisions.mean() == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.02,
    )
