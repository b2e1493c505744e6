"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from reelmart.storage.files import create_file
from reelmart.storage.scratch import create_temp_location

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors via shared storage, once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_temp_location(spark, 'code')}/{package_dir.name}-modules.zip"
    create_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` to each partition's Arrow batches."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused across tasks, and Arrow's pool would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` to each group. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def text_chunks(
    batches: Batches, max_bytes: int, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most about ``max_bytes`` of ``text``. An oversized text gets its own chunk."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < batch.num_rows:
            rows_in_budget = (
                int(
                    np.searchsorted(
                        ends, max_bytes + (ends[start - 1] if start else 0), "right"
                    )
                )
                - start
            )
            num_rows = min(max(rows_in_budget, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows
