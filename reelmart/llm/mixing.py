"""Temperature mixing: drawing from each source in proportion to a power of its share of the tokens.

A source's documents are dealt into blocks by hash. Each epoch reads the blocks in a new permutation, and reading
stops where the source's token budget ends. That place is found from the totals of blocks, and then of ever finer parts
of one block, so no task sorts more than a fixed number of rows for a source, however large. A source is described by
one short row, and texts are selected where they lie. Built-in functions only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.corpus import WORD_PATTERN, text_or_empty
from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import Scratch, materialize

HALVINGS_PER_PASS = 6
BISECTION_PASSES = 4
SOURCES_PER_FILE = 100_000
RANK_BITS_PER_PASS = 16


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should be like.

    It has ``budget`` times the corpus's tokens. The exponent falls from 1 until the weights have ``entropy`` times the
    entropy of equal weights, but no further than lets every source be read ``max_epochs`` times at most.
    """

    budget: float = 1.0
    entropy: float = 0.95
    max_epochs: float = 4.0
    blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and no more than max_epochs readings of the corpus"
            )


def mixture_draws(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row for each time that a document is drawn.

    It has ``doc_id``, ``source``, ``n_tokens``, the ``epoch`` from 0, the ``block``, the source's ``weight`` and the
    ``exponent``. Ordering by ``position``, about 0 to 1, interleaves the sources' blocks in proportion to the weights.

    ``tokens`` sizes a document, as 1 at least; by default it counts the words, none for a null, and an end mark.
    A source misses its budget by half a document at most. Null is a source like any other. Rows with one id, or
    without an id and with one text, all count and are drawn together.
    """
    size = _token_count(tokens)
    drawn = _sample_documents(
        docs, F.struct("doc_id", "source", size.alias("n_tokens")), size, mixture
    )
    within_epoch = _block_order(F.col("epoch"), mixture) / 2.0**64 + 0.5
    position = (F.col("epoch") + within_epoch) / F.col("epochs")
    return drawn.select(
        "carried.*", "epoch", "block", position.alias("position"), "weight", "exponent"
    )


def mix_documents(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Each row with all its columns, as often as ``mixture_draws`` draws it."""
    return _sample_documents(docs, F.struct("*"), _token_count(tokens), mixture).select(
        "carried.*"
    )


def _token_count(tokens: Column | None) -> Column:
    counted = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)) + 1
        if tokens is None
        else tokens
    )
    return F.greatest(counted, F.lit(1)).cast("long")


def _sample_documents(
    docs: DataFrame, carried: Column, size: Column, mixture: MixtureConfig
) -> DataFrame:
    rank = F.xxhash64(
        F.lit(mixture.seed), "doc_id", F.when(F.isnull("doc_id"), F.col("text"))
    )
    placed = docs.select(
        carried.alias("carried"),
        F.xxhash64("source").alias("source_key"),
        F.pmod(rank, F.lit(mixture.blocks)).cast("int").alias("block"),
        rank.alias("rank"),
        size.alias("tokens"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sizes = scratch.keep(placed.drop("carried"), "sizes")
        blocks = scratch.keep(
            sizes.groupBy("source_key", "block").agg(F.sum("tokens").alias("tokens")),
            "blocks",
        )
        sources = scratch.keep(
            blocks.groupBy("source_key").agg(F.sum("tokens").alias("total")), "sources"
        )
        count, total = sources.agg(
            F.count("*"), F.coalesce(F.sum("total"), F.lit(1))
        ).first()
        budgets = _allocate_budgets(
            sources.withColumn("share", F.col("total") / total), count, total, mixture
        )
        ordered = blocks.join(budgets, "source_key").withColumn(
            "order", _block_order(F.col("whole_epochs"), mixture)
        )
        stops = _find_cutoffs(
            sizes,
            scratch.keep(_find_budget_boundary(ordered, "order"), "last-blocks"),
            scratch,
        )
        stops = materialize(stops.repartition(count // SOURCES_PER_FILE + 1), "mixture")
        planned = lookup(
            placed, stops, "source_key", "inner", spread_by="rank", origin=placed
        )

    place = F.struct(
        _block_order(F.col("whole_epochs"), mixture).alias("order"), "rank"
    )
    is_reached = F.when(F.col("takes_stop"), place <= F.col("stop")).otherwise(
        place < F.col("stop")
    )
    copies = F.col("whole_epochs") + is_reached.cast("int")
    return planned.withColumn(
        "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    )


def _block_order(epoch: Column, mixture: MixtureConfig) -> Column:
    return F.xxhash64(F.lit(mixture.seed), "source_key", epoch, "block")


def _allocate_budgets(
    sources: DataFrame, count: int, total: int, mixture: MixtureConfig
) -> DataFrame:
    """Each source's weight, and its budget as ``whole_epochs`` and the tokens that are ``left`` after them."""
    exponent, normaliser = (
        _bisect_exponent(sources, count, mixture) if count else (1.0, 1.0)
    )
    weight = F.pow("share", exponent) / normaliser
    budget = F.least(
        F.round(weight * total * mixture.budget), F.col("total") * mixture.max_epochs
    ).cast("long")
    return sources.select(
        "source_key",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        (budget / F.col("total")).alias("epochs"),
        F.floor(budget / F.col("total")).cast("int").alias("whole_epochs"),
        (budget % F.col("total")).alias("left"),
    )


def _bisect_exponent(
    sources: DataFrame, count: int, mixture: MixtureConfig
) -> tuple[float, float]:
    """The least exponent that is not too flat, and the sum of the shares raised to it.

    Entropy and repetition both fall as the exponent rises. One aggregation tries all the midpoints that several
    halvings could need.
    """
    low, high, steps = 0.0, 1.0, 2**HALVINGS_PER_PASS
    power = F.pow("share", "exponent")
    entropy = F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)
    epochs = mixture.budget * F.max(power / F.col("share")) / F.sum(power)
    too_flat = (entropy > mixture.entropy * math.log(count)) | (
        epochs > mixture.max_epochs
    )
    for _ in range(BISECTION_PASSES):
        width = (high - low) / steps
        tried = sources.withColumn(
            "exponent",
            F.explode(F.lit([low + width * (step + 1) for step in range(steps)])),
        )
        trials = sorted(
            tried.groupBy("exponent")
            .agg(F.sum(power), too_flat.alias("too_flat"))
            .collect()
        )
        high, normaliser, _ = next(
            (trial for trial in trials if not trial.too_flat), trials[-1]
        )
        low = high - width
    return high, normaliser


def _find_budget_boundary(parts: DataFrame, order: str) -> DataFrame:
    """Of each source's parts in this order, the one in which the tokens ``left`` run out, with those that it gets."""
    earlier = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy(order)
    ) - F.col("tokens")
    reached = parts.withColumn("left", F.col("left") - earlier)
    return reached.filter((F.col("left") >= 0) & (F.col("left") < F.col("tokens")))


def _find_cutoffs(
    sizes: DataFrame, last_blocks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Each source's ``stop``, the place of the document in which its budget ends, and whether it ``takes_stop``.

    That document's rank is found a few bits at a time. It is taken if it lies more than half within the budget.
    """
    members = scratch.keep(
        sizes.join(last_blocks, ["source_key", "block"], "semi"), "last-members"
    )
    ends = last_blocks.withColumn("prefix", F.lit(0))
    for shift in reversed(range(0, 64, RANK_BITS_PER_PASS)):
        known = (
            F.shiftright("rank", shift + RANK_BITS_PER_PASS)
            if shift + RANK_BITS_PER_PASS < 64
            else F.lit(0)
        )
        parts = members.withColumns(
            {"known": known, "prefix": F.shiftright("rank", shift)}
        )
        parts = parts.groupBy("source_key", "known", "prefix").agg(
            F.sum("tokens").alias("tokens")
        )
        within = ends.select("source_key", F.col("prefix").alias("known"), "left")
        ends = _find_budget_boundary(
            parts.join(within, ["source_key", "known"]), "prefix"
        )
    last = ends.selectExpr(
        "source_key", "prefix AS rank", "2 * left > tokens AS takes_stop"
    )
    stops = last_blocks.join(last, "source_key").withColumn(
        "stop", F.struct("order", "rank")
    )
    return stops.select(
        "source_key",
        "exponent",
        "weight",
        "epochs",
        "whole_epochs",
        "stop",
        "takes_stop",
    )
