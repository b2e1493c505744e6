"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.llm.fingerprints import (
    OrderMinHash,
    as_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, random_text, table, random_words


def test_signatures_match_reference_implementation(spark):
    texts = [
        random_text(40, 1),
        random_text(300, 2),
        "to be or not " * 30,
        "a a a a a a a a a",
        "two words",
    ]
    docs_df = table(
        spark, [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    num_entries = 16
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    occurrence = (
        F.row_number().over(Window.partitionBy("doc_id", "kmer").orderBy("pos")) - 1
    )
    rotated_hash = F.expr(
        f"pmod(hash + {2**31} - entry * {2**32 // num_entries}L, {2**32})"
    )
    expected_df = (
        docs_df.select("doc_id", F.posexplode(F.split(F.trim("text"), " ")))
        .withColumn(
            "kmer",
            F.hash(
                "col", *(F.lead("col", offset).over(doc_window) for offset in (1, 2))
            ).cast("long"),
        )
        .withColumn(
            "hash",
            F.when(occurrence > 0, F.hash("kmer", occurrence)).otherwise(F.col("kmer")),
        )
        .withColumn("entry", F.explode(F.sequence(F.lit(0), F.lit(num_entries - 1))))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("doc_id", "entry").orderBy(rotated_hash)
            ),
        )
        .filter("rank <= 2")
        .groupBy("doc_id", "entry")
        .agg(F.hash(F.sort_array(F.collect_list(F.struct("pos", "hash")))["hash"]))
    )
    actual_df = fingerprint_documents(
        docs_df, OrderMinHash(entries=num_entries)
    ).select("doc_id", F.posexplode("signature"))
    assert sorted(collect_tuples(actual_df)) == sorted(
        map(tuple, expected_df.collect())
    )


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    original = random_words(2_000, "original")
    other = random_words(2_000, "other")
    variants = {
        "same": original,
        "touched": [
            other[i] if i % 100 == 0 else word for i, word in enumerate(original)
        ],
        "edited": [
            other[i] if i % 20 == 0 else word for i, word in enumerate(original)
        ],
        "swapped": original[1_000:] + original[:1_000],
        "doubled": original * 2,
        "other": other,
    }
    minhash = OrderMinHash(entries=256)
    texts_df = spark.createDataFrame(
        [(name, " ".join(words)) for name, words in variants.items()], ["name", "text"]
    )
    similarity = signature_similarity(
        minhash.signature(F.col("text")), minhash.signature(F.lit(" ".join(original)))
    )
    scores = collect_by_key(
        texts_df.withColumn("likeness", similarity), "name", "likeness"
    )
    assert (
        1
        == scores["same"]
        > scores["touched"]
        > scores["edited"]
        > scores["other"]
        == 0
    )
    assert 0.35 < scores["swapped"] < 0.65 and 0.15 < scores["doubled"] < 0.35


def test_edge_case_rows_have_full_length_signatures(spark):
    signatures = collect_tuples(
        fingerprint_documents(table(spark, EDGE_CASE_ROWS)).select(
            as_hex(F.col("signature")).alias("digits")
        )
    )
    assert {len(hex_digits) for (hex_digits,) in signatures} == {8 * 64}
    assert [signatures.index(signature) for signature in signatures] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
    ]
    assert fingerprint_documents(table(spark, [])).collect() == []
