"""Tests for the URL filter's parsing, rule precedence and held-out accuracy. All URLs are synthetic."""

import random

from reelmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlClassifier,
    UrlRule,
    classify_urls,
    train_url_classifier,
)
from tests.helpers import collect_by_key, collect_tuples
from tests.llm.corpus import random_words

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
]


def create_pages_df(spark, urls):
    rows = [(page_id, url, "taken", "taken") for page_id, url in enumerate(urls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, host string, features string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://x.net/es/": ("example.com", "", None, BLOCK),
        "x://É.net/es/\n"
        + "long" * 5_000: ("É.net", "/es/\n" + "long" * 5_000, "net/es/", BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    classified_df = classify_urls(
        create_pages_df(spark, [*expected, None]), RULES, UrlClassifier(None, 1.0)
    ).orderBy("page_id")
    assert collect_tuples(classified_df, "host", "path", "rule", "verdict") == [
        *expected.values(),
        expected[None],
    ]


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng, examples = random.Random(1), []
    for name in random_words(600, "hosts"):
        label = rng.choice([ALLOW, BLOCK])
        topic = rng.choice(
            ["casino", "pills", "prizes"]
            if label == BLOCK
            else ["library", "news", "recipes"]
        )
        url = rng.choice(
            [
                f"http://{name}{topic}.test/{rng.random()}",
                f"https://{name}.test/{topic}/page",
            ]
        )
        examples.append((url, label))
    training_rows = [
        *examples[:400],
        *examples[:50],
        (None, ALLOW),
        ("http://a.test/", None),
        ("http://a.test/", "maybe"),
    ]
    classifier = train_url_classifier(
        spark.createDataFrame(training_rows, "url string, verdict string"),
        max_examples=300,
    )

    held_out = examples[400:]
    predictions = collect_by_key(
        classify_urls(
            create_pages_df(spark, [url for url, _ in held_out]), [], classifier
        ),
        "page_id",
        "verdict",
    )
    assert sum(
        predictions[page_id] == label for page_id, (_, label) in enumerate(held_out)
    ) >= 0.98 * len(held_out)
    assert classify_urls(create_pages_df(spark, []), RULES, classifier).collect() == []


def test_empty_or_single_class_training_data_returns_constant_classifier(spark):
    for examples, constant in [([], 0.0), ([("http://a.test/", BLOCK)], 1.0)]:
        training_df = spark.createDataFrame(examples, "url string, verdict string")
        assert train_url_classifier(training_df) == UrlClassifier(None, constant)
