"""Quality filtering: reject documents whose text statistics are outliers for their language and source.

Uses only built-in DataFrame functions. The text column is read once and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import text_or_empty
from reelmart.llm.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    squared_distance,
)
from reelmart.llm.text_statistics import text_statistics
from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import materialize

# Maps each feature expression to its standard deviation floor, below which differences are treated as noise.
# Square roots stabilize the variance of ratios that are mostly near zero.
COORDINATES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.05,
    "sqrt(n_dup_lines / n_lines)": 0.10,
    "sqrt(n_repeat_words / n_words)": 0.10,
}
GRID_STEPS = 1024


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules reject documents with fewer than ``min_words`` words or over ``max_repeat_percent`` repeated words.
    The rest are rejected as outliers if their tail probability under a normal distribution is below ``tail``.
    Populations are defined by the ``group_by`` columns. One with fewer than ``min_population`` distinct documents
    falls back to the next coarser grouping: by default its language, and then the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    group_by: tuple[str, ...] = ("lang", "source")
    min_population: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, ``kept`` and Mahalanobis ``distance``.

    Null text has zero words. A null language or source forms its own group. Documents with identical statistics,
    such as duplicate rows, count once in an estimate and get the same result. If a document fails the base rules,
    has no words or has no large enough population, its distance is null and only the base rules apply.
    """
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    extra_columns = ("distance", "n_lines", "n_capitals", "n_non_letters")
    return _apply_quality_rules(docs, rules).select(
        "doc_id", *base_columns, "kept", *extra_columns
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return (
        _apply_quality_rules(docs, rules, F.struct("*").alias("carried"))
        .filter("kept")
        .select("carried.*")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, *passthrough: Column
) -> DataFrame:
    levels = range(len(rules.group_by), -1, -1)
    populations = F.array(
        *(_population_key(rules.group_by[:level]) for level in levels)
    )
    stats = docs.select(
        "doc_id",
        *passthrough,
        populations.alias("populations"),
        text_statistics(text_or_empty()).alias("counts"),
    )
    words = F.col("n_words")
    repeats = F.col("n_repeat_words")
    point = F.array(
        *(
            F.expr(f"rint({coordinate} * {GRID_STEPS}) / {GRID_STEPS}")
            for coordinate in COORDINATES
        )
    )
    features = (
        materialize(stats, "text-statistics")
        .select("*", "counts.*")
        .withColumn(
            "base_failed",
            (words < rules.min_words)
            | (100 * repeats > rules.max_repeat_percent * words),
        )
        .withColumn("point", F.when(~F.col("base_failed") & (words > 0), point))
    )
    distinct_points = (
        features.filter("point IS NOT NULL")
        .select("populations", "counts", "point")
        .distinct()
    )
    estimates = robust_estimates(
        distinct_points.withColumn("population", F.explode("populations")),
        list(COORDINATES.values()),
        rules.min_population,
    )

    scored = features.withColumn("squared", F.lit(None).cast("double"))
    for level_index in range(len(levels)):
        population = F.col("populations")[level_index].alias("population")
        origin = features.select(population)
        scored = (
            lookup(
                scored.select("*", population),
                estimates,
                "population",
                "left",
                spread_by="doc_id",
                origin=origin,
            )
            .withColumn(
                "squared", F.coalesce("squared", squared_distance(len(COORDINATES)))
            )
            .drop(*estimates.columns)
        )
    is_outlier = F.coalesce(
        F.col("squared") > chi_square_quantile(1 - rules.tail, len(COORDINATES)),
        F.lit(False),
    )
    return scored.withColumns(
        {
            "kept": ~F.col("base_failed") & ~is_outlier,
            "distance": F.sqrt(F.abs("squared")),
        }
    )


def _population_key(columns: tuple[str, ...]) -> Column:
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    return F.xxhash64(
        F.lit(len(columns)),
        *(part for name in columns for part in (F.isnull(name), F.col(name))),
    )
