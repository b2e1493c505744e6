"""Dense surrogate keys without a global sort.

An unpartitioned ``row_number`` runs in a single task. Instead, ids are partitioned into fixed ranges (blocks),
numbered within each block, and offset by the total size of the preceding blocks. Block size is bounded regardless
of the id distribution, and no step uses sampling, so a retried task produces the same keys.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.quoting import identifier
from reelmart.storage.scratch import materialize

BLOCK_BITS = 12
MAX_LITERAL_BLOCKS = 256


class DenseKeys:
    """Assigns consecutive surrogate keys to unique integer ids in ascending order, starting at ``after + 1``.

    Block sizes are computed eagerly from the id column alone, and can be reused for any DataFrame with the same ids.
    """

    def __init__(self, ids: DataFrame, natural_key: str, after: int = 0):
        self._id = identifier(natural_key)
        self._after = after
        self._block = f"shiftright({self._id}, {BLOCK_BITS}) AS _block"
        self._add_offset = _make_offset_transform(
            ids.selectExpr(self._block)
            .groupBy("_block")
            .agg(F.expr("count(*) AS _size"))
        )

    def assign(self, df: DataFrame, surrogate_key: str) -> DataFrame:
        """Add the surrogate key as the first column."""
        key_expr = f"{self._after} + _offset + row_number() OVER (PARTITION BY _block ORDER BY {self._id})"
        with_offsets = self._add_offset(df.selectExpr("*", self._block))
        return with_offsets.selectExpr(
            f"{key_expr} AS {identifier(surrogate_key)}", *map(identifier, df.columns)
        )


def _make_offset_transform(block_sizes: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds ``_offset``, the total ``_size`` of all blocks preceding a row's ``_block``."""
    blocks = block_sizes.dropna().take(MAX_LITERAL_BLOCKS + 1)
    if len(blocks) <= MAX_LITERAL_BLOCKS:
        blocks.sort()
        starts = accumulate((size for _, size in blocks), initial=0)
        map_entries = ", ".join(
            f"{block}L, {start}L" for (block, _), start in zip(blocks, starts)
        )
        return lambda df: df.withColumn(
            "_offset", F.expr(f"map({map_entries or '0L, 0L'})[_block]")
        )

    # Too many blocks to inline in the query plan: group them into parent blocks and compute offsets recursively.
    children = materialize(block_sizes, "key-blocks").select(
        F.col("_block").alias("_child"),
        F.shiftright("_block", BLOCK_BITS).alias("_block"),
        "_size",
    )
    with_offsets = _make_offset_transform(
        children.groupBy("_block").agg(F.sum("_size").alias("_size"))
    )(children)
    prefix_sum = F.sum("_size").over(
        Window.partitionBy("_block").orderBy("_child")
    ) - F.col("_size")
    offsets = with_offsets.select(
        "_child", (F.col("_offset") + prefix_sum).alias("_offset")
    ).toDF("_block", "_offset")
    return lambda df: df.join(offsets, "_block", "left")
