"""Tests for sequence packing: lossless round trips, padding overhead and least-squares optimality."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.packing import assemble_sequences, pack_documents, pack_pieces
from reelmart.llm.packing_plan import (
    enumerate_patterns,
    fit_repeats,
    plan_packing,
    sequence_count,
)
from reelmart.llm.queries import packed_tokens, packing_manifest
from reelmart.llm.tokens import Vocabulary
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, random_text, table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, tokenizer_name, eos_id, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def get_sequence_lengths(packed_df, capacity) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit within the capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def planned_sequence_lengths(histogram) -> np.ndarray:
    sequence_lengths = np.zeros(histogram.sum() + 1, int)
    assigned_counts = np.zeros_like(histogram)
    for run in plan_packing(histogram, classes=min(512, max(len(histogram) // 3, 1))):
        sequence_ids = run.first_sequence + np.arange(run.count) % run.width
        assert (
            run.first_rank == assigned_counts[run.length]
            and (sequence_lengths[sequence_ids] == run.offset).all()
        )
        assigned_counts[run.length] += run.count
        np.add.at(sequence_lengths, sequence_ids, run.length)
    assert (assigned_counts == histogram).all() and sequence_lengths.max() < len(
        histogram
    )
    return sequence_lengths[sequence_lengths > 0]


def test_manifest_matches_full_text_tokenization(spark):
    rows = [
        make_doc(doc_id, random_text(7 * doc_id, doc_id)) for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    rows.append(make_doc(500, "It's  a\tTEST<|endoftext|>x \u0301y 1,234\n\x1c\x85"))
    packed_df = packing_manifest(table(spark, rows))
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(rows, "word_bpe_49k.json", 1, 4096)
    ]
    assert Counter(
        collect_tuples(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == Counter(expected)
    sequence_lengths = get_sequence_lengths(packed_df, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        make_doc(doc_id, random_text(doc_id, doc_id) + "  \n") for doc_id in range(40)
    ] + EDGE_CASE_ROWS[:7]
    packed_df = pack_documents(
        table(spark, rows), Vocabulary(tokenizer_path("byte_bpe_50k.json"), 50256), 64
    )
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    unpacked_pieces = (
        (
            row.doc_id,
            row.piece,
            row.start,
            row.length,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    )
    assert Counter(unpacked_pieces) == Counter(
        expected_pieces(rows, "byte_bpe_50k.json", 50256, 64)
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(45_000).withColumn(
        "length", F.expr("if(id % 2 = 0, 7, id % 30 + 1)")
    )
    first_df, second_df = (
        pack_pieces(
            pieces_df.repartition(num_partitions).withColumn("offset", F.lit(-1)), 32
        )
        for num_partitions in (1, 5)
    )
    assert sorted(collect_tuples(first_df)) == sorted(collect_tuples(second_df))
    assert (
        sum(get_sequence_lengths(first_df, 32))
        == pieces_df.agg(F.sum("length")).first()[0]
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        packing_manifest(table(spark, [])).collect()
        == packed_tokens(table(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="not 9"):
        pack_pieces(spark.range(9, 10).toDF("length"), 8)


@settings(deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=40))
def test_plan_assigns_each_piece_once_within_capacity(counts):
    planned_sequence_lengths(np.array([0, *counts]))


@settings(deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=12, max_size=12))
def test_fit_repeats_satisfies_least_squares_optimality_conditions(demand):
    patterns = enumerate_patterns(12, 4)
    assert (patterns.sum(axis=1) == 12).all()
    repeats = fit_repeats(patterns, np.array([0, *demand], float))
    matrix = np.array(
        [np.bincount(pattern, minlength=13)[1:] for pattern in patterns]
    ).T
    gradient = matrix.T @ (matrix @ repeats - demand)
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max(initial=0) < 1e-3
    )


def test_lognormal_lengths_pack_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1.0, 200_000).clip(1, 4096).astype(int)
    )
    assert planned_sequence_lengths(np.bincount(lengths)).mean() >= 0.999 * 4096


def test_plan_size_and_padding_stay_bounded_for_trillions_of_tokens():
    histogram = 10**5 * np.bincount(
        np.random.default_rng(1).lognormal(6.4, 1.0, 200_000).clip(1, 4096).astype(int)
    )
    plan = plan_packing(histogram)
    assert len(plan) < 50_000 and sum(run.count for run in plan) == histogram.sum()
    assert sequence_count(plan) <= 1.001 * (histogram @ np.arange(4097)) / 4096
