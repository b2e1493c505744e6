"""Tests that packing keeps executor memory overhead low and that token IDs do not depend on cache state."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm import tokens
from reelmart.llm.packing import pack_pieces
from reelmart.llm.tasks import map_batches
from tests.llm.corpus import EDGE_CASE_ROWS, random_text
from tests.llm.test_packing import tokenizer_path


@pytest.fixture
def encoder():
    return tokens._Encoder(
        tokens.Vocabulary(
            tokenizer_path("word_bpe_49k.json"), end_id=1, word_by_word=True
        )
    )


def measure_retained_bytes(encoder, chunks: list[pa.Array]) -> int:
    encoder.encode(pa.array(["first use"]))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for chunk in chunks:
            encoder.encode(chunk)
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()


def test_word_cache_has_low_overhead_per_entry(encoder):
    chunks = [
        pa.array([f"w{i}" for i in range(start, 40_000, 4)]) for start in range(4)
    ]
    assert measure_retained_bytes(encoder, chunks) < 40_000 * 60


def test_word_cache_respects_byte_limit_for_long_words(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 200_000, raising=False)
    chunks = [
        pa.array(
            [random_text(100, f"{chunk} {row}").replace(" ", "/") for row in range(100)]
        )
        for chunk in range(10)
    ]
    assert measure_retained_bytes(encoder, chunks) < 300_000


@pytest.mark.parametrize("remembered", [0, 5_000, 2**20])
def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch, remembered):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", remembered)
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    chunks = [
        [random_text(60, seed % 5), random_text(60, seed % 3), random_text(60, seed)]
        for seed in range(12)
    ]
    for texts in [
        [None],
        *chunks,
        *([text] for _, text, *_ in EDGE_CASE_ROWS[:7]),
        *chunks,
    ]:
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts, pa.string()))
        assert ids.tolist() == [
            token_id for token_ids in expected for token_id in token_ids
        ]
        assert sizes.tolist() == [len(token_ids) for token_ids in expected]


def test_packing_limits_arrow_batch_size(spark):
    def emit_one_piece_per_row(batches):
        for batch in batches:
            yield pa.record_batch(
                {"length": [1] * len(batch), "batch_bytes": [batch.nbytes] * len(batch)}
            )

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_limit = spark.conf.get(conf_key)
    texts_df = spark.range(0, 2_000, numPartitions=1).select(
        F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
    )
    packed_rows = pack_pieces(
        map_batches(texts_df, emit_one_piece_per_row, "length long, batch_bytes long"),
        8,
    ).collect()
    assert (
        len(packed_rows) == 2_000
        and max(row.batch_bytes for row in packed_rows) <= tokens.CHUNK_BYTES
    )
    assert spark.conf.get(conf_key) == original_limit
