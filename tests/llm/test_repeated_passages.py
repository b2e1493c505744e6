"""Tests for sparse suffix array deduplication against a brute-force n-gram index."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from reelmart.llm import queries
from reelmart.llm.corpus import WORD_PATTERN, read_table
from reelmart.llm.repeated_passages import remove_repeated_passages
from reelmart.llm.sparse_suffixes import PassageConfig
from tests.helpers import settings, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    random_text,
    split,
    table,
    random_words,
)


def brute_force_deduplicate(rows, min_words):
    ngram_index = defaultdict(list)
    for row_index, (doc_id, text, *_) in enumerate(rows):
        words = split(text)
        for start in range(len(words) - min_words + 1):
            ngram_index[" ".join(words[start : start + min_words])].append(
                ((doc_id is None, doc_id, start), row_index)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        first_position = min(occurrences)[0]
        for position, row_index in occurrences:
            word_indices = range(position[2], position[2] + min_words)
            repeated[row_index].update(word_indices)
            removed[row_index].update(word_indices if position > first_position else ())

    def to_char_spans(text, word_indices):
        runs = groupby(
            enumerate(re.finditer(WORD_PATTERN, text or "")),
            lambda item: item[0] in word_indices,
        )
        runs = [[match for _, match in run] for is_covered, run in runs if is_covered]
        return tuple((run[0].start(), run[-1].end()) for run in runs)

    for row_index, (doc_id, text, *_) in enumerate(rows):
        deduplicated_text = text
        removed_spans = to_char_spans(text, removed[row_index])
        for start, end in reversed(removed_spans):
            deduplicated_text = deduplicated_text[:start] + deduplicated_text[end:]
        yield doc_id, len(repeated[row_index]), len(removed[row_index]), to_char_spans(
            text, repeated[row_index]
        ), removed_spans, deduplicated_text


def count_result_rows(df):
    return Counter(
        (*row[:3], *(tuple(map(tuple, spans)) for spans in row[3:5]), row[5])
        for row in df.collect()
    )


def test_minimum_passage_length_is_fifty_words(spark):
    rows = [
        make_doc(
            doc_id,
            f"é{doc_id}  {random_text(length, length)}\n{random_text(30, doc_id)}",
        )
        for doc_id, length in enumerate([49, 49, 50, 50, 300, 300])
    ]
    rows += [
        make_doc(10, random_text(60, "within") + " | " + random_text(60, "within")),
        make_doc(11, "la " * 5_000),
        *EDGE_CASE_ROWS,
    ]
    actual = count_result_rows(remove_repeated_passages(table(spark, rows)))
    assert actual == Counter(brute_force_deduplicate(rows, 50))
    assert {row[0]: row[2] for row in actual if row[2]} == {
        3: 50,
        5: 300,
        10: 60,
        11: 4_999,
    }


@pytest.mark.parametrize("most_suffixes", [2_048, 4], ids=["sorted", "crowded"])
def test_detects_all_overlapping_excerpts(spark, most_suffixes):
    rng = random.Random(2)
    source_words = random_words(120, "original", "ab")

    def sample_excerpt():
        start = rng.randrange(100)
        return " ".join(source_words[start : start + rng.randrange(5, 30)])

    rows = [
        make_doc(rng.randrange(10**6), " ".join(sample_excerpt() for _ in range(4)))
        for _ in range(60)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = count_result_rows(
            remove_repeated_passages(
                table(spark, rows), PassageConfig(12, 3, most_suffixes)
            )
        )
    assert actual == Counter(brute_force_deduplicate(rows, 12))


def test_sample_corpus_matches_brute_force(spark, extracts):
    rows = collect_tuples(read_table(spark, extracts, "documents"), "doc_id", "text")
    assert count_result_rows(queries.repeated_passages(spark, extracts)) == Counter(
        brute_force_deduplicate(rows, 50)
    )


def test_empty_input_returns_no_passages(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
