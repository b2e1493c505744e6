"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads a materialized table."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.llm.corpus import read_table
from reelmart.llm.mixing import MixtureConfig, mix_documents
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.quality import drop_low_quality
from reelmart.llm.queries import packed_tokens
from reelmart.llm.secret_scan import redact_secrets
from reelmart.storage.scratch import Scratch, materialize

# Upsampling would undo deduplication, so use one epoch and drop 10% of the tokens, mostly from the largest sources.
SINGLE_EPOCH_MIXTURE = MixtureConfig(budget=0.9, max_epochs=1.0)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers and documents that fail the base quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster."""
    return drop_near_duplicates(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents. Null text stays null."""
    return redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents up to each source's token budget. Null is treated as its own source."""
    return mix_documents(docs, SINGLE_EPOCH_MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each document chunk. Null text is packed as empty text."""
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("secret_scan", secret_scan),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each output, and return the last one."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
