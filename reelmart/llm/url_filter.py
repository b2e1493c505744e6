"""URL filtering: apply explicit rules first, then fall back to logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.corpus import let
from reelmart.storage.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
NUM_HASHED_FEATURES = 2**16

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """A trained URL model. With single-class training data, ``regression`` is None and it predicts ``constant``."""

    regression: LogisticRegressionModel | None
    constant: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_probability`` column predicted from ``host`` and ``path``."""
        if self.regression is None:
            return urls.withColumn("block_probability", F.lit(self.constant))
        scored = self.regression.transform(_with_features(urls))
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_probability")
        )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL is null or lacks ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias(
        "host"
    ), path.alias("path")


def train_url_classifier(
    labelled: DataFrame, max_examples: int = 20_000, reg_param: float = 1e-3
) -> UrlClassifier:
    """Train a classifier on rows of ``url`` and ``verdict``.

    Examples are deduplicated, and rows with a verdict other than allow or block are ignored. If more than
    ``max_examples`` remain, those with the smallest hashes are used. With no examples, the classifier allows every URL.
    """
    examples = (
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select(
            *host_and_path(F.col("url")),
            (F.col("verdict") == BLOCK).cast("double").alias("label"),
        )
        .distinct()
        .orderBy(F.xxhash64("host", "path", "label"))
        .limit(max_examples)
    )
    with Scratch(labelled.sparkSession) as scratch:
        examples = scratch.keep(examples, "url-examples")
        block_rate = examples.agg(F.avg("label")).first()[0] or 0.0
        if block_rate in (0.0, 1.0):
            return UrlClassifier(None, block_rate)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=60, tol=1e-4
        )
        return UrlClassifier(estimator.fit(_with_features(examples)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a page is blocked
    when its probability exceeds ``threshold``. A null or schemeless URL is scored with an empty host and path.
    Rows are classified independently, so duplicates are preserved and there is no shuffle.
    """
    scored = classifier.score(pages.select("page_id", *host_and_path(F.col("url"))))
    host, path = F.col("host"), F.col("path")
    rule_decisions = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            _decision(rule.host + rule.path, F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    model_decision = _decision(
        None, F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified = scored.withColumn(
        "decision", F.coalesce(*rule_decisions, model_decision)
    )
    return classified.select(
        "page_id", "host", "path", "decision.*", "block_probability"
    )


def _decision(rule: str | None, verdict: Column) -> Column:
    return F.struct(F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))


def _with_features(urls: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="grams",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(
        urls.withColumn("grams", F.concat(_ngram_hashes("host"), _ngram_hashes("path")))
    )


def _ngram_hashes(col_name: str) -> Column:
    """Hash the character n-grams of the host or path column, padded with boundary markers.

    The column name is part of the hash, so the same n-gram hashes differently in a host and in a path.
    """

    def hash_ngrams(characters: Column, length: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(characters) - length + 1, F.lit(1))
        )
        return F.transform(
            starts,
            lambda start: F.hash(F.lit(col_name), F.slice(characters, start, length)),
        )

    characters = F.split(F.concat(F.lit("^"), col_name, F.lit("$")), "")
    return let(
        characters,
        lambda chars: F.concat(
            *(hash_ngrams(chars, length) for length in NGRAM_LENGTHS)
        ),
    )
