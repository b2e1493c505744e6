"""Tests for language identification: held-out accuracy and agreement with exact kernel ridge regression."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import queries
from reelmart.llm.corpus import read_table
from reelmart.llm.language import (
    identify_languages,
    presence_matrix,
    train_language_model,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, random_text, table

ALPHABETS = {"first": "aeioukpt", "second": "aeiouszr", "third": "абвгдеио"}


def test_identifies_language_of_held_out_documents(spark, extracts):
    predictions_df = queries.language_predictions(spark, extracts).join(
        read_table(spark, extracts, "documents"), "doc_id"
    )
    rows = predictions_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_kernel_counts_shared_ngrams():
    texts = ["The harbour lights", "other Harbours", "東京"]
    ngrams = [
        {
            f" {t.lower()} "[i : i + n]
            for n in range(1, 5)
            for i in range(len(t) + 3 - n)
        }
        for t in texts
    ]
    features = presence_matrix(pa.array(texts)).astype(int)
    assert (features @ features.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    train_docs = [
        make_doc(n, random_text(20, n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(8)
    ]
    test_docs = [
        make_doc(n, random_text(10, 99, alphabet), None)
        for n, alphabet in enumerate(ALPHABETS.values())
    ]
    model = train_language_model(
        table(
            spark,
            [*train_docs, *train_docs[:3], *test_docs, make_doc(50, "123", "digits")],
        ),
        ridge=0.1,
    )

    features = presence_matrix(
        pa.array([row[1] for row in train_docs + test_docs])
    ).astype(float)
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    kernel = features @ features[:24].T
    targets = np.repeat(np.eye(3), 8, axis=0)
    expected = kernel[24:] @ np.linalg.solve(kernel[:24] + 0.1 * np.eye(24), targets)
    predictions = sorted(
        collect_tuples(identify_languages(table(spark, test_docs), model))
    )
    assert [row[1] for row in predictions] == list(ALPHABETS) == list(model.languages)
    assert [row[2] for row in predictions] == pytest.approx(
        expected.max(axis=1), abs=1e-3
    )


def test_texts_without_letters_are_undetermined(spark):
    docs_df = table(spark, [*EDGE_CASE_ROWS, make_doc(1, "12 + 3 = 15 😀")])
    model = train_language_model(docs_df, max_per_language=2)
    predictions = collect_tuples(identify_languages(docs_df, model))
    assert [lang for _, lang, _ in predictions] == ["und"] * 3 + ["en"] * 7 + ["und"]
    assert {score for _, lang, score in predictions if lang == "und"} == {0}
    assert identify_languages(table(spark, []), model).collect() == []
    assert {
        row[1:]
        for row in collect_tuples(
            identify_languages(docs_df, train_language_model(table(spark, [])))
        )
    } == {("und", 0)}
