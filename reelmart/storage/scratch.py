"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Unlike caching, writing a reused result to storage truncates its lineage, tolerates executor loss,
and gives the optimizer accurate size statistics for downstream joins.
"""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelmart.storage.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='reelmart-')}"


def create_temp_location(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory, to be deleted when the Spark application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"reelmart-{label}")
    folder.remove_on_exit()
    return folder.path


class Scratch:
    """Context manager that stores intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = ManagedFolder(
            spark, get_shared_folder(spark), "reelmart-scratch"
        )

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, rows: DataFrame, label: str = "rows") -> DataFrame:
        """Materialize a DataFrame as Parquet in the scratch directory and read it back."""
        return _materialize(
            rows, ManagedFolder(self._spark, self._folder.path, label).path
        )


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are kept until the Spark application exits."""
    return _materialize(rows, create_temp_location(rows.sparkSession, label))


def _materialize(rows: DataFrame, empty_dir: str) -> DataFrame:
    rows.write.mode("append").parquet(empty_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
