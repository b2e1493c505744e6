"""Spark session setup for the CLI. The library itself works with any session and never changes its settings."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

from reelmart.storage.tables import IDS_PER_RANGE, MAX_RANGES, RANGE_SETTING

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Parquet expands about 4x in memory, so this keeps each task's share of a table well under half a gigabyte.
STORED_BYTES_PER_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000

# Extracts take about 64 bytes per rental, so assuming one id per 16 bytes gives the id ranges 4x headroom.
STORED_BYTES_PER_ID = 16

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let AQE join a fact to a large dimension with a shuffled hash join (no sort) when every dimension partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With very many partitions, keys below a lookup's hot-key threshold can still cause skew.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs a few hundred distinct stages, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = SparkConf().setAll(list((RECOMMENDED_SETTINGS | (settings or {})).items()))
    return SparkSession.builder.appName("reelmart").config(conf=conf).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Set the number of shuffle partitions based on the job's input size, unless the user has set it.

    Adaptive query execution (AQE) coalesces small partitions, but never splits the partitions of an aggregation.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        num_partitions = min(
            stored_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def tune_id_ranges(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the id range size of new tables for a large input, unless the user has set it."""
    ids_per_range = stored_bytes // STORED_BYTES_PER_ID // MAX_RANGES
    if ids_per_range > IDS_PER_RANGE and spark.conf.get(RANGE_SETTING, None) is None:
        spark.conf.set(RANGE_SETTING, ids_per_range)
