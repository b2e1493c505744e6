"""End-to-end tests that every pipeline stage is reflected in the packed output."""

import zlib

import pytest

import corpus_pipeline
from reelmart.llm.packing import assemble_sequences
from reelmart.llm.queries import packing_manifest
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, random_text, table, random_words

# Synthetic credential used only for testing.
LEAKED_SECRET = 'password = "correct-horse-battery"'


def test_every_stage_takes_effect(spark, tmp_path):
    rows = [
        make_doc(
            doc_id,
            random_text(300, doc_id),
            source="crawl" if doc_id >= 20 else "books",
        )
        for doc_id in range(200)
    ]
    rows += [
        make_doc(300, " | ".join(random_words(200, 300))),
        make_doc(301, random_text(300, 1) + " more"),
        make_doc(302, random_text(300, 2)),
    ]
    rows += [
        make_doc(303, f"{random_text(300, 303)} {LEAKED_SECRET}", source="forum"),
        *(row for row in EDGE_CASE_ROWS if row[0] != 2**62),
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    checksums_by_doc = collect_by_key(pieces_df, "doc_id", "ids_crc32")
    assert checksums_by_doc.keys() <= {*range(200), 303, 9005, None}
    assert (
        len(checksums_by_doc.keys() & range(20)) >= 18
        and 150 <= len(checksums_by_doc.keys() & range(20, 200)) <= 165
    )
    redacted_df = packing_manifest(
        table(spark, [make_doc(303, f'{random_text(300, 303)} [REDACTED]"')])
    )
    assert collect_tuples(redacted_df, "ids_crc32") == [(checksums_by_doc[303],)]

    sequences = collect_by_key(assemble_sequences(pieces_df), "sequence_id", "ids")
    for sequence_id, offset, length, checksum in collect_tuples(
        pieces_df, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_empty_input_unchanged(spark, name, stage):
    docs = table(spark, [])
    result_df = stage(spark, docs, "unused")
    assert (result_df.dtypes, result_df.collect()) == (docs.dtypes, [])
