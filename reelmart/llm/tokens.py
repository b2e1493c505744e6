"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.arrays import offsets, concat_ranges, split_words
from reelmart.llm.tasks import Batches, map_batches, text_chunks

ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 4 * 2**20
# The word cache persists across tasks on a reused worker. Bound it in bytes, since a word can be as long as a text.
REMEMBERED_BYTES = 20 * 2**20

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.large_binary()})
_OFFSET_BYTES = 4 + 8
_TEXTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file readable by every executor, and the end-of-document token id.

    Set ``word_by_word`` for a tokenizer that drops whitespace and never merges across it. Each distinct word is then
    encoded once and cached, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def token_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    seq_len: int,
    as_bytes: Callable[[np.ndarray], bytes] = np.ndarray.tobytes,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``seq_len`` tokens. Only the last may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` token offset within the document, ``length``, and
    ``ids`` as little-endian uint32 values serialized by ``as_bytes``. Null or empty text yields only ``end_id``.
    Duplicate rows yield duplicate pieces.
    """

    def tokenize_and_split(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            ids, sizes = _get_encoder(vocabulary).encode(chunk["text"])
            counts = -(-sizes // seq_len)
            doc_idx = np.repeat(np.arange(len(sizes)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * seq_len, seq_len)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * seq_len,
                    "length": lengths,
                    "ids": [
                        as_bytes(piece)
                        for piece in np.split(ids, offsets(lengths)[1:-1])
                    ],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task, so disable the tokenizer's parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._known = pa.RecordBatch.from_pylist([], _WORD_CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts, both including each text's final ``end_id``."""
        if self._vocabulary.word_by_word:
            words, counts = split_words(texts)
            encoded = self._recall(words.dictionary.cast(pa.string())).take(
                words.indices
            )
        else:
            encoded = self._encode(texts.fill_null(""))
            counts = np.ones(len(texts), np.int64)
        _, offset_buffer, data_buffer = encoded.buffers()
        ends = (
            np.frombuffer(offset_buffer, np.int64, len(encoded) + 1)[offsets(counts)]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(data_buffer or b"", ID_TYPE, ends[-1])
        return np.insert(ids, ends[1:], self._vocabulary.end_id), np.diff(ends) + 1

    def _recall(self, words: pa.Array) -> pa.Array:
        """Encode distinct ``words`` through the cache, evicting the least recently used entries to make room."""
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        ids = pa.concat_arrays(
            [
                self._known["ids"].filter(indices.is_valid()),
                self._encode(words.filter(is_miss)),
            ]
        )
        ids = ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_miss))))

        recent = _truncate_word_cache(
            pa.record_batch([words, ids], _WORD_CACHE_SCHEMA), REMEMBERED_BYTES
        )
        self._known = _truncate_word_cache(
            self._known.filter(indices.is_null()), REMEMBERED_BYTES - recent.nbytes
        )
        self._known = pa.concat_batches([recent, self._known])
        return ids

    def _encode(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for start in range(0, len(texts), _TEXTS_PER_BATCH):
            batch = (
                texts.slice(start, _TEXTS_PER_BATCH)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded.append(
                pa.array(
                    [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings],
                    pa.large_binary(),
                )
            )
        return pa.chunked_array(encoded, pa.large_binary()).combine_chunks()


def _truncate_word_cache(known: pa.RecordBatch, max_bytes: int) -> pa.RecordBatch:
    sizes = (
        pc.binary_length(known["word"]).to_numpy()
        + pc.binary_length(known["ids"]).to_numpy()
        + _OFFSET_BYTES
    )
    return known.slice(0, sizes.cumsum(out=sizes).searchsorted(max_bytes, "right"))


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
