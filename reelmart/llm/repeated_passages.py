"""Deduplicate repeated passages across a corpus using a sparse suffix array.

1. Sample suffixes at minimiser positions, about one word in eighteen, and shuffle their anchor hashes without the text.
   Most anchors are unique, so their suffixes are filtered out here.
2. Fetch the surrounding words for the remaining suffixes. Partition by anchor, sort, compare adjacent suffixes, and
   extend matches in both directions.
3. Salt skewed anchors, those with too many suffixes for one task, into separately sorted slices. Only a window's first
   occurrence in each slice can remain unresolved; these are resolved across slices by aggregating on the window hash.

The result is exact except for hash collisions: a word is reported if and only if it is in a repeated window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.arrays import hash_words, runs, mix64
from reelmart.llm.corpus import workspace
from reelmart.llm.sparse_suffixes import (
    PassageConfig,
    extend_matches,
    select_suffixes,
    context_hashes,
    window_hashes,
)
from reelmart.llm.tasks import Batches, map_batches, text_chunks
from reelmart.operators.lookup import lookup
from reelmart.storage.scratch import materialize

CHUNK_BYTES = 2**20

_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_SPANS_DDL = "array<struct<start: long, end: long>>"
_SUFFIX_DDL = """slice long, is_split boolean, anchor long, doc_id long, row long, position long,
    least_lead long, most_lead long, around binary"""
# A word range that is either a confirmed repeat or an unresolved candidate (``window`` hash set, ``is_later`` null).
_MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["row", "start", "end", "window", "doc_id"], pa.int64())
    | {"is_later": pa.bool_()}
)
_MATCH_DDL = (
    "row long, start long, end long, window long, doc_id long, is_later boolean"
)


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its repeated passages, and its ``text`` with previously seen passages removed.

    ``repeated_words`` and ``repeated_spans`` cover every sequence of ``min_words`` words that occurs at least twice,
    within or across documents. ``removed_words`` and ``removed_spans`` exclude the first occurrence, by id and then
    position. Spans are end-exclusive code point offsets. Words are split on ASCII whitespace and are case-sensitive.

    Null text stays null. Null and short texts have no passages. Rows with a null id sort last. Rows with the same
    id and text count as repeats of each other, but neither is earlier, so they get the same result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text"
    )
    with workspace(docs.sparkSession) as scratch:
        anchors = map_batches(
            texts,
            partial(_extract_anchors, passages=passages),
            "anchor long, row long, position long",
        )
        anchors = scratch.keep(anchors, "anchors")
        anchor_counts = anchors.groupBy("anchor").count().filter("count > 1")
        candidates = lookup(
            anchors, anchor_counts, "anchor", "inner", spread_by="row", origin=anchors
        )
        candidate = F.struct(
            "position", F.ceil(F.col("count") / passages.most_suffixes).alias("slices")
        )
        candidates = scratch.keep(
            candidates.groupBy("row").agg(
                F.sort_array(F.collect_set(candidate)).alias("wanted")
            ),
            "wanted",
        )
        slice_matches = materialize(
            _sort_and_compare(texts, candidates, passages), "findings"
        )
        resolved = materialize(
            _resolve_cross_slice_matches(slice_matches.filter("window IS NOT NULL")),
            "settled",
        )

    matches = slice_matches.filter("window IS NULL").unionByName(resolved)
    row_matches = matches.groupBy("row").agg(
        F.collect_set(F.struct("start", "end", "is_later")).alias("matches")
    )
    stats_ddl = f"repeated_words long, removed_words long, repeated_spans {_SPANS_DDL}, removed_spans {_SPANS_DDL}"
    return map_batches(
        texts.join(row_matches, "row", "left"),
        _remove_passages_from_batches,
        f"doc_id long, {stats_ddl}, text string",
    )


def _sort_and_compare(
    texts: DataFrame, candidates: DataFrame, passages: PassageConfig
) -> DataFrame:
    # Two copies of a duplicate row are enough to detect the repeat.
    copy_number = F.row_number().over(Window.partitionBy("row").orderBy("doc_id"))
    texts = (
        texts.fillna({"doc_id": 2**63 - 1})
        .withColumn("copy", copy_number)
        .filter("copy <= 2")
        .join(candidates, "row")
    )
    suffixes = map_batches(
        texts, partial(_extract_suffixes, passages=passages), _SUFFIX_DDL
    )
    sorted_suffixes = suffixes.repartition("slice").sortWithinPartitions("slice")
    return map_batches(
        sorted_suffixes, partial(_compare_suffixes, passages=passages), _MATCH_DDL
    )


def _resolve_cross_slice_matches(unresolved: DataFrame) -> DataFrame:
    """Return the unresolved windows that also occur in another slice, with ``is_later`` populated."""
    sort_key = F.struct("doc_id", "row", "start")
    counts = unresolved.groupBy("window").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("copies")
    )
    repeats = lookup(
        unresolved,
        counts.filter("copies > 1"),
        "window",
        "inner",
        spread_by="row",
        origin=unresolved,
    )
    return repeats.withColumn("is_later", sort_key > F.col("first")).select(
        unresolved.columns
    )


def _extract_anchors(
    batches: Batches, passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        suffixes = select_suffixes(*hash_words(chunk["text"]), passages)
        rows = chunk["row"].take(suffixes.text)
        yield pa.record_batch(
            {"anchor": suffixes.anchor, "row": rows, "position": suffixes.position}
        )


def _extract_suffixes(
    batches: Batches, passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        words, counts = hash_words(chunk["text"])
        suffixes = select_suffixes(words, counts, passages)
        text_indices = np.repeat(
            np.arange(len(counts)), pc.list_value_length(chunk["wanted"]).to_numpy()
        )
        positions, slice_counts = (
            column.to_numpy() for column in chunk["wanted"].flatten().flatten()
        )
        suffixes = suffixes.take(
            np.searchsorted(
                suffixes.text << 32 | suffixes.position, text_indices << 32 | positions
            )
        )
        rows = chunk["row"].to_numpy()[text_indices]
        contexts = np.hstack(context_hashes(words, suffixes, passages))
        yield pa.record_batch(
            {
                "slice": suffixes.anchor
                + mix64((rows + positions).view(np.uint64)).view(np.int64)
                % slice_counts,
                "is_split": slice_counts > 1,
                "anchor": suffixes.anchor,
                "doc_id": chunk["doc_id"].take(text_indices),
                "row": rows,
                "position": positions,
                "least_lead": suffixes.least_lead,
                "most_lead": suffixes.most_lead,
                "around": pa.array(
                    [context.tobytes() for context in contexts], pa.binary()
                ),
            }
        )


def _rebatch_by_slice(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by slice so that no slice spans two batches."""
    pending = []
    for batch in filter(len, batches):
        slices = batch["slice"].to_numpy()
        if last_slice_start := int(slices.searchsorted(slices[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_slice_start)])
            pending = []
        pending.append(batch.slice(last_slice_start))
    if pending:
        yield pa.concat_batches(pending)


def _compare_suffixes(
    batches: Batches, passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    leads = np.arange(passages.reach + 1)
    for batch in _rebatch_by_slice(batches):
        columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        (
            slices,
            is_split,
            anchor,
            doc_id,
            row,
            position,
            min_lead,
            max_lead,
            contexts,
        ) = columns
        before, after = np.hsplit(
            np.frombuffer(b"".join(contexts), np.uint32).reshape(len(batch), -1), 2
        )
        is_window = (leads >= min_lead[:, None]) & (leads <= max_lead[:, None])
        order = np.lexsort((position, row, doc_id))
        occurrence_rank = np.repeat(*runs(row[order], position[order]))[
            np.argsort(order)
        ]
        repeated, later = extend_matches(
            slices, before, after, is_window, occurrence_rank
        )

        # All windows of a suffix overlap at its anchor, so the outermost two bound a single contiguous span.
        for is_later, matched in ((False, repeated & ~later), (True, later)):
            start = position - passages.reach + matched[:, ::-1].argmax(axis=1)
            end = position - matched.argmax(axis=1) + passages.min_words
            yield _build_match_batch(
                row, start, end, None, None, np.full(len(batch), is_later)
            ).filter(matched.any(axis=1))

        split = np.flatnonzero(is_split)
        unresolved, lead = np.nonzero((is_window & ~later)[split])
        windows = window_hashes(anchor[split], before[split], after[split])[
            unresolved, lead
        ]
        start = position[split[unresolved]] - lead
        yield _build_match_batch(
            row[split[unresolved]],
            start,
            start + passages.min_words,
            windows,
            doc_id[split[unresolved]],
            None,
        )


def _build_match_batch(*columns: np.ndarray | None) -> pa.RecordBatch:
    arrays = [
        pa.nulls(len(columns[0])) if column is None else pa.array(column)
        for column in columns
    ]
    return pa.record_batch(arrays, _MATCH_ARROW_SCHEMA.names).cast(_MATCH_ARROW_SCHEMA)


def _remove_passages_from_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        results = list(
            zip(
                *map(
                    _remove_passages_from_text,
                    chunk["text"].to_pylist(),
                    chunk["matches"],
                )
            )
        )
        column_types = {"repeated_words": pa.int64(), "removed_words": pa.int64()}
        column_types |= {
            "repeated_spans": _SPANS_ARROW_TYPE,
            "removed_spans": _SPANS_ARROW_TYPE,
            "text": pa.string(),
        }
        columns = {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(column_types.items(), results)
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"]} | columns)


def _remove_passages_from_text(text: str | None, matches: pa.ListScalar) -> tuple:
    if not matches.is_valid:
        return 0, 0, [], [], text
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    word_spans = _find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )
    starts, ends, is_later = (
        column.to_numpy(zero_copy_only=False) for column in matches.values.flatten()
    )

    def merge_spans(
        starts: np.ndarray, ends: np.ndarray
    ) -> tuple[int, list[tuple[int, int]]]:
        opened, closed = (
            np.bincount(bounds, minlength=len(word_spans) + 1).cumsum()
            for bounds in (starts, ends)
        )
        spans = [
            (word_spans[start, 0], word_spans[end - 1, 1])
            for start, end in _find_true_runs(opened > closed)
        ]
        return np.count_nonzero(opened > closed), spans

    repeated_words, repeated_spans = merge_spans(starts, ends)
    removed_words, removed_spans = merge_spans(starts[is_later], ends[is_later])
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    deduplicated_text = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        repeated_words,
        removed_words,
        repeated_spans,
        removed_spans,
        deduplicated_text,
    )


def _find_true_runs(flags: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end index of each run of true values."""
    return np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
