"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.storage.scratch import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config for jobs that run inside the ``with`` block."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch tables for a multi-pass job, cleaning up shuffle files after each pass is written.

    Spark would otherwise keep them until the next garbage collection, so disk usage would accumulate across passes.
    """
    with setting(spark, _SHUFFLE_CLEANUP, "true"), Scratch(spark) as scratch:
        yield scratch
