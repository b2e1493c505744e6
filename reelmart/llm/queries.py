"""Entry points that run the corpus operators on a directory of tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.corpus import read_table
from reelmart.llm.language import identify_languages, train_language_model
from reelmart.llm.mixing import mixture_draws
from reelmart.llm.near_duplicates import near_duplicate_classes
from reelmart.llm.packing import pack_documents, pack_pieces
from reelmart.llm.personal_data import find_personal_data
from reelmart.llm.quality import evaluate_quality
from reelmart.llm.repeated_passages import remove_repeated_passages
from reelmart.llm.secret_scan import PATTERN_KINDS, find_secrets
from reelmart.llm.tokens import Vocabulary, token_pieces

SEQUENCE_TOKENS = 4096


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    return evaluate_quality(read_table(spark, source_dir, "documents"))


def temperature_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture, weighted so that no source dominates."""
    return mixture_draws(read_table(spark, source_dir, "documents"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the ``packing_manifest`` for all documents."""
    return packing_manifest(read_table(spark, source_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = token_pieces(docs, _vocabulary(tokenizer_dir), SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``packing_manifest`` columns plus the token ``ids``, ready for ``assemble_sequences``."""
    return pack_documents(docs, _vocabulary(tokenizer_dir), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the email, IP address, card and phone spans."""
    doc_spans = find_personal_data(read_table(spark, source_dir, "documents"))
    return _span_report(doc_spans, ("email", "ip", "card", "phone"))


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of those detected by regex alone."""
    return _span_report(
        find_secrets(read_table(spark, source_dir, "documents")), PATTERN_KINDS
    )


def duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repeated passages of 50 words or more, and its text with later occurrences removed."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents"))


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _vocabulary(tokenizer_dir: str | None) -> Vocabulary:
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=1, word_by_word=True)


def _span_report(doc_spans: DataFrame, counted_kinds: tuple[str, ...]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in counted_kinds
        ),
        F.sha2(format_spans(filter_spans(*counted_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
