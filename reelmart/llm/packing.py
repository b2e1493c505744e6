"""Pack documents into fixed-capacity training sequences with little padding and no unnecessary splits."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import pack, unpack
from reelmart.llm.corpus import setting
from reelmart.llm.packing_plan import PlacementRun, plan_packing
from reelmart.llm.tasks import Batches, map_batches
from reelmart.llm.tokens import ID_TYPE, Vocabulary, token_pieces
from reelmart.storage.scratch import materialize

PIECES_PER_SHARD = 10_000
TOKENS_PER_SHARD = 2**22
MAX_BATCH_BYTES = 3 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PIECES_PER_BATCH = 256


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Return the ``token_pieces`` of all rows, each with its ``sequence_id`` and ``offset`` in that sequence.

    Texts are tokenised once. Token ids are materialized once and shuffled once, both in compressed form.
    """
    packed = pack_pieces(
        token_pieces(docs, vocabulary, capacity, as_bytes=pack), capacity
    )
    return map_batches(packed, _unpack_ids, packed.schema.toNullable().toDDL())


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    Every row, including duplicates, is assigned exactly once, and offsets are contiguous. Existing columns with those
    names are replaced. Only the length histogram is collected to the driver, and the result doesn't depend on
    partitioning.
    """
    # Tokenisation runs here. Cap the batch size, as each batch is held twice off-heap and again in the Python worker.
    with setting(pieces.sparkSession, _BATCH_BYTES_CONF, str(MAX_BATCH_BYTES)):
        pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().take(capacity + 1):
        if not length or not 0 < length <= capacity:
            raise ValueError(
                f"a piece's length must be from 1 to {capacity}, not {length}"
            )
        histogram[length] = count
    # The plan has one row per length, and a few runs per length on average.
    plan = pieces.sparkSession.createDataFrame(_plan_by_length(histogram))

    rank = F.col("rank")
    run = F.filter(
        "runs",
        lambda run: rank.between(
            run["first_rank"], run["first_rank"] + run["count"] - 1
        ),
    )[0]
    ranked = _rank_within_length(pieces, plan.select("length", "shards"))
    assigned = ranked.join(
        F.broadcast(plan.select("length", "runs")), "length"
    ).withColumn("run", run)
    return assigned.selectExpr(
        "carried.*",
        "run.first_sequence + (rank - run.first_rank) % run.width AS sequence_id",
        "run.offset + (rank - run.first_rank) div run.width * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its token ``ids`` in order and its documents' start ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces)
    return grouped.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
    )


def _unpack_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _PIECES_PER_BATCH):
            chunk = batch.slice(start, _PIECES_PER_BATCH)
            decompressed = [
                unpack(ids, ID_TYPE).tobytes() for ids in chunk["ids"].to_pylist()
            ]
            yield chunk.set_column(
                chunk.schema.get_field_index("ids"),
                "ids",
                pa.array(decompressed, pa.binary()),
            )


def _plan_by_length(histogram: np.ndarray) -> pa.Table:
    runs = defaultdict(list)
    for run in plan_packing(histogram):
        runs[run.length].append(run)
    lengths = np.array(list(runs), np.int64)
    run_col = pa.array(
        list(runs.values()),
        pa.list_(pa.struct([(name, pa.int64()) for name in PlacementRun._fields])),
    )
    shard_counts = (
        histogram[lengths] // np.clip(TOKENS_PER_SHARD // lengths, 1, PIECES_PER_SHARD)
        + 1
    )
    return pa.table({"length": lengths, "shards": shard_counts, "runs": run_col})


def _rank_within_length(pieces: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Assign consecutive zero-based ranks to the pieces of each length, sharding frequent lengths to avoid skew."""
    sharded = (
        pieces.select(F.struct("*").alias("carried"), F.col("length").cast("long"))
        .join(F.broadcast(shard_counts), "length")
        .withColumn("lot", F.xxhash64("carried"))
        .withColumn("shard", F.pmod("lot", "shards"))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("first"))
    )
    rank = F.row_number().over(Window.partitionBy("length", "shard").orderBy("lot")) - 1
    return sharded.join(offsets, ["length", "shard"]).select(
        "carried", "length", (F.col("first") + rank).alias("rank")
    )
