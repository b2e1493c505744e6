"""Structured Streaming file sources for the extracts."""

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.extracts import EXTRACTS, extract_path, read_extract
from reelmart.storage import files

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, path: str, extract: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the extract's declared schema."""
    return (
        spark.readStream.schema(EXTRACTS[extract].ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_extract(
    spark: SparkSession,
    source_dir: str,
    extract: str,
    landing_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a full extract as several micro-batches to backfill a streaming job.

    An extract with enough files is streamed in place. Otherwise it is first split into files under ``landing_dir``.
    The split happens only once: a restarted job reuses those files and resumes where it stopped.
    """
    path = extract_path(source_dir, extract)
    df = read_extract(spark, source_dir, extract)
    if len(df.inputFiles()) < num_batches:
        path = _write_landing_files(df, f"{landing_dir}/{extract}", num_batches)
        df = spark.read.schema(df.schema).parquet(path)
    return read_feed(
        spark, path, extract, max(1, round(len(df.inputFiles()) / num_batches))
    )


def _write_landing_files(df: DataFrame, landing_dir: str, num_batches: int) -> str:
    spark = df.sparkSession
    marker_path = f"{landing_dir}/landed"
    if not files.exists(spark, marker_path):
        attempt_id = uuid4().hex
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(f"{landing_dir}/{attempt_id}")
        files.create_text(spark, marker_path, attempt_id)
    return f"{landing_dir}/{files.read_text(spark, marker_path)}"
