"""Tests for text statistics against plain Python, robust covariance against brute force, and filtering against labels."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.corpus import read_table
from reelmart.llm.quality import drop_low_quality, evaluate_quality
from reelmart.llm.robust_covariance import (
    chi_square_quantile,
    chi_square_share,
    robust_estimates,
)
from tests.helpers import collect_by_key, get_query_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_doc,
    random_text,
    split,
    table,
    random_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(doc_id, text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_detects_outliers_per_source(spark, nothing_is_small):
    def make_tabular_text(seed):
        return " | ".join(random_words(100, seed))

    rows = [make_doc(doc_id, random_text(200, doc_id)) for doc_id in range(60)]
    rows += [
        make_doc(doc_id, make_tabular_text(doc_id), source="tables")
        for doc_id in range(100, 140)
    ]
    rows += [
        make_doc(200, make_tabular_text(200)),
        make_doc(201, random_text(200, 201), source="tables"),
        make_doc(202, random_text(200, 202).upper()),
    ]
    rows += [make_doc(doc_id, make_tabular_text(200)) for doc_id in range(300, 400)]
    edge_cases = [
        "a b c a b c",
        "a a a a",
        "x\n\n \nx\nx\r\ny",
        "a b c d " * 5_000,
        random_text(49, 1),
        random_text(50, 1),
    ]
    rows += [
        make_doc(500 + i, text) for i, text in enumerate(edge_cases)
    ] + EDGE_CASE_ROWS

    quality_df = evaluate_quality(table(spark, rows))
    assert Counter(collect_tuples(quality_df, *BASE_COLUMNS)) == Counter(
        base_statistics(*row[:2]) for row in rows
    )
    retained_ids = {
        doc_id
        for doc_id, is_retained in collect_tuples(quality_df, "doc_id", "kept")
        if is_retained
    }
    assert retained_ids == {*range(60), *range(100, 140), 505, 9005, None, 2**62}
    assert not any(
        operator in get_query_plan(quality_df)
        for operator in ("Python", "Arrow", "Broadcast")
    )


def test_filter_decisions_match_quality_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    quality_df = queries.quality_verdicts(spark, input_dir).filter("NOT base_failed")
    confusion_matrix = Counter(
        collect_tuples(
            quality_df.join(read_table(spark, input_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert confusion_matrix[1, True] >= 0.99 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.90 * (
        confusion_matrix[0, True] + confusion_matrix[0, False]
    )


def test_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(3)
    std_floors = [0.05, 0.05]
    inliers = rng.normal(size=(9, 2)) @ [[1, 0.8], [0, 0.4]]
    points = np.vstack([inliers, rng.normal([12, -12], 2, (6, 2))]).round(3)

    def estimate_moments(subset, support_fraction):
        consistency_factor = support_fraction / chi_square_share(
            chi_square_quantile(support_fraction, 2), 4
        )
        return (
            subset.mean(axis=0),
            consistency_factor * np.cov(subset.T, bias=True) + np.diag(std_floors) ** 2,
        )

    subset_estimates = (
        estimate_moments(points[list(indices)], 0.5)
        for indices in combinations(range(15), 9)
    )
    centre, covariance = min(
        subset_estimates, key=lambda estimate: np.linalg.det(estimate[1])
    )
    distances = ((points - centre) @ np.linalg.inv(covariance) * (points - centre)).sum(
        axis=1
    )
    centre, covariance = estimate_moments(
        points[distances <= chi_square_quantile(0.975, 2)], 0.975
    )

    rows = [(1, point) for point in points.tolist()] + [(2, [0.0, 0.0])]
    estimates_df = robust_estimates(
        spark.createDataFrame(rows, "population long, point array<double>"),
        std_floors,
        10,
    )
    [(actual_centre, precision)] = collect_by_key(
        estimates_df, "population", "centre", "precision"
    ).values()
    assert actual_centre == pytest.approx(centre)
    assert precision == pytest.approx(np.linalg.inv(covariance).ravel())


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_input_preserves_schema(spark):
    docs = table(spark, [])
    filtered_df = drop_low_quality(docs)
    assert (filtered_df.dtypes, filtered_df.count()) == (docs.dtypes, 0)
