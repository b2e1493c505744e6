"""Compute counts and TF-IDF weights of word shingles from exact corpus-wide document frequencies.

Nearly all shingles in a corpus occur once. These match nothing, so only their weight matters, and it is the same for
all of them. A text's vector therefore lists only its shared shingles and aggregates the unique ones into a single
entry. This preserves every weighted Jaccard similarity and avoids shuffling the texts:

1. Each chunk of texts sends one partial count per distinct shingle, about 8 bytes, to the shingle's hash bucket.
2. Each bucket sums its partial counts and returns document frequencies only for shingles in multiple documents.
3. Each chunk builds its texts' vectors from those frequencies and its own forwarded text and posting records.

A shingle's bucket receives one partial count per chunk, no matter how many documents contain it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelmart.llm.arrays import (
    hash_windows,
    hash_words,
    offsets,
    pack,
    concat_ranges,
    runs,
    mix64,
)
from reelmart.llm.parcels import PARCEL_SCHEMA, BucketRouter
from reelmart.llm.tasks import Batches, map_batches, text_chunks
from reelmart.storage.scratch import Scratch

WEIGHTINGS = ("tf_idf", "count")
ENTRY_DTYPE = np.dtype(
    [("shingle", "<u8"), *((weighting, "<f4") for weighting in WEIGHTINGS)]
)
CHUNK_BYTES = 4 * 2**20
FAN_OUT = 1024

# In a partial count, ``holder`` is the text's index among its chunk's keys. If the shingle occurs more than once in
# the chunk, it is the negated document count instead, and the chunk forwards the shingle's postings to itself.
_COUNT_DTYPE = np.dtype([("chunk", "<u8"), ("shingle", "<u8"), ("holder", "<i2")])
_DOC_FREQUENCY_DTYPE = np.dtype([*_COUNT_DTYPE.descr, ("documents", "<i8")])
_POSTING_DTYPE = np.dtype([*_COUNT_DTYPE.descr, ("times", "<i4")])
_TEXT_DTYPE = np.dtype([("chunk", "<u8"), ("key", "<i8"), ("shingles", "<i8")])


def build_shared_shingle_vectors(
    texts: DataFrame,
    documents: int,
    text_bytes: int,
    width: int,
    least_share: float,
    scratch: Scratch,
) -> DataFrame:
    """Return each candidate text's ``key``, shared shingle fraction ``share`` and packed ``ENTRY_DTYPE`` ``vector``.

    ``texts`` has ``documents`` rows totalling ``text_bytes``, each with a ``text`` and its hash ``key``. A shingle's
    ``tf_idf`` is its ``count`` in the text times 1 + ln((1 + documents) / (1 + document frequency)). Unique shingles
    have the highest IDF, so a text's shared fraction by weight never exceeds ``share``. Texts with ``share`` below
    ``least_share`` are dropped, as they cannot reach that similarity. Identical texts may appear more than once.
    """
    num_buckets = (
        text_bytes // CHUNK_BYTES + texts.sparkSession.sparkContext.defaultParallelism
    )
    count_router = BucketRouter(
        (_COUNT_DTYPE, _TEXT_DTYPE, _POSTING_DTYPE), _routing_hash, num_buckets, FAN_OUT
    )
    freq_router = BucketRouter(
        (_DOC_FREQUENCY_DTYPE, _TEXT_DTYPE, _POSTING_DTYPE),
        _routing_hash,
        2 * num_buckets,
        FAN_OUT,
    )
    # Sorting groups a partition's duplicates into one chunk and keeps chunking deterministic across task retries.
    sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
    counts = map_batches(
        sorted_texts,
        partial(_count_shingles, width=width, route=count_router),
        PARCEL_SCHEMA,
    )
    # Once the frequencies are materialized, the partial counts (by far the largest shuffle) are no longer needed.
    doc_freqs = scratch.keep(
        count_router.deliver(
            counts, partial(_compute_doc_frequencies, route=freq_router), PARCEL_SCHEMA
        ),
        "answers",
    )
    build_vectors = partial(
        _build_weighted_vectors, documents=documents, least_share=least_share
    )
    return freq_router.deliver(
        doc_freqs, build_vectors, "key long, share double, vector binary"
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of the lowercased texts and the shingle count per text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words, lengths = hash_words(pc.utf8_lower(texts))
    starts = offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return hash_windows(padded, width)[concat_ranges(starts[:-1], counts)], counts


def _routing_hash(records: np.ndarray) -> np.ndarray:
    return (
        records["shingle"] if records.dtype == _COUNT_DTYPE else mix64(records["chunk"])
    )


def _build_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(np.broadcast_arrays(*columns), dtype))


def _count_shingles(
    batches: Batches, width: int, route: BucketRouter
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(
        text_chunks(batches, CHUNK_BYTES), start=TaskContext.get().partitionId() << 32
    ):
        keys, first_indices, key_counts = np.unique(
            chunk["key"].to_numpy(), return_index=True, return_counts=True
        )
        shingles, counts = shingle_hashes(chunk["text"].take(first_indices), width)
        order = np.argsort(shingles)
        shingles = shingles[order]
        text_indices = np.repeat(np.arange(len(keys)), counts)[order]
        starts, occurrences = runs(shingles)
        is_repeated = (occurrences > 1) | (key_counts[text_indices[starts]] > 1)
        pairs = (
            np.repeat(np.arange(len(starts)), occurrences) * len(keys) + text_indices
        )
        pairs, term_freqs = np.unique(
            pairs[np.repeat(is_repeated, occurrences)], return_counts=True
        )
        posting_shingle_indices, posting_text_indices = np.divmod(pairs, len(keys))
        doc_freqs = np.bincount(
            posting_shingle_indices, key_counts[posting_text_indices], len(starts)
        )
        yield route.send(
            mix64(np.array([chunk_id], np.uint64)).item(),
            _build_records(
                _COUNT_DTYPE,
                chunk_id,
                shingles[starts],
                np.where(is_repeated, -doc_freqs, text_indices[starts]),
            ),
            _build_records(_TEXT_DTYPE, chunk_id, keys, counts),
            _build_records(
                _POSTING_DTYPE,
                chunk_id,
                shingles[starts[posting_shingle_indices]],
                posting_text_indices,
                term_freqs,
            ),
        )


def _compute_doc_frequencies(
    bucket: int, tallies: np.ndarray, *sent_ahead: np.ndarray, route: BucketRouter
) -> pa.Table:
    _, shingle_indices = np.unique(tallies["shingle"], return_inverse=True)
    doc_freqs = np.bincount(shingle_indices, np.maximum(-tallies["holder"], 1))[
        shingle_indices
    ]
    shared = np.flatnonzero(doc_freqs > 1)
    records = _build_records(
        _DOC_FREQUENCY_DTYPE,
        *(tallies[field][shared] for field in _COUNT_DTYPE.names),
        doc_freqs[shared]
    )
    return pa.table(route.send(bucket, records, *sent_ahead))


def _build_weighted_vectors(
    _bucket: int,
    answers: np.ndarray,
    texts: np.ndarray,
    listed: np.ndarray,
    documents: int,
    least_share: float,
) -> pa.Table:
    texts = np.sort(texts)
    singletons = answers[answers["holder"] >= 0]
    postings = np.concatenate(
        [
            listed,
            _build_records(
                _POSTING_DTYPE, *(singletons[field] for field in _COUNT_DTYPE.names), 1
            ),
        ]
    )
    distinct, shingle_indices = np.unique(
        np.append(postings["shingle"], answers["shingle"]), return_inverse=True
    )
    doc_freqs = np.ones(len(distinct))
    doc_freqs[shingle_indices[len(postings) :]] = answers["documents"]
    doc_freqs = doc_freqs[shingle_indices[: len(postings)]]
    postings = postings[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]

    text_indices = texts["chunk"].searchsorted(postings["chunk"]) + postings["holder"]
    term_freqs = postings["times"]
    weights = term_freqs * (1 + np.log((1 + documents) / (1 + doc_freqs)))
    n_shared = np.bincount(text_indices, term_freqs, len(texts))
    n_unique = texts["shingles"] - n_shared
    shared_fraction = n_shared / np.maximum(n_shared + n_unique, 1)
    candidates = np.flatnonzero(shared_fraction >= least_share)

    entries = _build_records(
        ENTRY_DTYPE, postings["shingle"], weights, term_freqs
    ).take(np.argsort(text_indices, kind="stable"))
    bounds = offsets(np.bincount(text_indices, minlength=len(texts)))
    unique_totals = _build_records(
        ENTRY_DTYPE,
        texts["key"].astype(np.uint64),
        n_unique * (1 + np.log((1 + documents) / 2)),
        n_unique,
    )
    vectors = (
        np.append(entries[bounds[i] : bounds[i + 1]], unique_totals[i])
        for i in candidates
    )
    packed = pa.array(
        [pack(vector[vector["count"] > 0]) for vector in vectors], pa.binary()
    )
    return pa.table(
        {
            "key": texts["key"][candidates],
            "share": shared_fraction[candidates].round(9),
            "vector": packed,
        }
    )
