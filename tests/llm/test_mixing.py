"""Tests that data mixtures respect the target entropy, epoch limit and per-source token budgets."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelmart.llm.mixing import MixtureConfig, mix_documents, mixture_draws
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, random_text, split, table

DOCS_PER_SOURCE = {"crawl": 900, "books": 200, "forum": 60, None: 20}
SOURCES = [source for source, size in DOCS_PER_SOURCE.items() for _ in range(size)]
ROWS = [
    make_doc(doc_id, random_text(5 + doc_id % 30, doc_id), source=source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_PER_SOURCE = Counter(
    source for _, text, _, source, _ in ROWS for _ in range(len(split(text)) + 1)
)
MAX_DOC_TOKENS = 35


def test_weights_match_target_entropy_and_samples_match_weights(spark):
    config = MixtureConfig(budget=1.2, entropy=0.8, max_epochs=10, blocks=16)
    draws = mixture_draws(table(spark, ROWS), config).collect()
    weights, [exponent] = {draw.source: draw.weight for draw in draws}, {
        draw.exponent for draw in draws
    }
    powers = {source: tokens**exponent for source, tokens in TOKENS_PER_SOURCE.items()}
    assert weights == pytest.approx(
        {source: power / sum(powers.values()) for source, power in powers.items()}
    )
    assert -sum(
        weight * math.log(weight) for weight in weights.values()
    ) == pytest.approx(0.8 * math.log(4))

    for source, weight in weights.items():
        source_draws = [draw for draw in draws if draw.source == source]
        assert (
            abs(
                sum(draw.n_tokens for draw in source_draws)
                - 1.2 * weight * TOKENS_PER_SOURCE.total()
            )
            <= MAX_DOC_TOKENS / 2 + 1
        )
        by_epoch = defaultdict(list)
        for draw in source_draws:
            by_epoch[draw.epoch].append(draw)
        *full_epochs, last_epoch = (
            Counter(draw.block for draw in by_epoch[epoch])
            for epoch in range(len(by_epoch))
        )
        assert all(blocks.total() == DOCS_PER_SOURCE[source] for blocks in full_epochs)
        assert all(
            sum(last_epoch[block] < blocks[block] for block in last_epoch) <= 1
            for blocks in full_epochs
        ), "one block is cut"

    mixed_df = mix_documents(table(spark, ROWS[::-1]).repartition(5), config)
    assert Counter(collect_tuples(mixed_df, "doc_id")) == Counter(
        (draw.doc_id,) for draw in draws
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark, nothing_is_small):
    draws = mixture_draws(
        table(spark, ROWS), MixtureConfig(entropy=1.0, max_epochs=2)
    ).collect()
    assert max(Counter(draw.doc_id for draw in draws).values()) == 2
    assert (
        sum(draw.n_tokens for draw in draws if draw.source is None)
        == 2 * TOKENS_PER_SOURCE[None]
    )


def test_large_block_cutoff_matches_sequential_scan(spark):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id", "'' AS text", "'crawl' AS source", "id % 9 + 1 AS size"
    )
    mixed_df = mix_documents(docs, MixtureConfig(budget=0.3, blocks=1), F.col("size"))
    ordered_rows = collect_tuples(
        docs.orderBy(F.xxhash64(F.lit(0), "doc_id")), "doc_id", "size"
    )
    remaining_budget = round(0.3 * sum(size for _, size in ordered_rows))
    expected = []
    for doc_id, size in ordered_rows:
        expected += [(doc_id,)] * (2 * remaining_budget > size)
        remaining_budget -= size
    assert sorted(collect_tuples(mixed_df, "doc_id")) == sorted(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_full_budget_without_reweighting_returns_corpus_unchanged(spark, rows):
    docs = table(spark, rows)
    assert Counter(
        mix_documents(docs, MixtureConfig(entropy=0.0)).collect()
    ) == Counter(docs.collect())


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixtureConfig(budget=2, max_epochs=1)
