"""Vectorised helpers for the steps that run inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of neighbouring rows that are equal in all columns."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts in a row, and how many each text has."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    counts = np.diff(offsets(is_word)[split.offsets.to_numpy()])
    return pieces.dictionary_encode().filter(is_word), counts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, with a 64-bit hash in the place of each word."""
    words, counts = split_words(texts)
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[words.indices.to_numpy()], counts


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every ``width`` neighbouring hashes, by the position of the first."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def pack(records: np.ndarray) -> bytes:
    """Fixed-width records as one value to shuffle. Like bytes are stored together, which compresses far better."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """The records that ``pack`` was given."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.frombuffer(planes.T.tobytes(), dtype)
