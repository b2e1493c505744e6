"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts share,
normalised so that self-similarity is 1. N-grams are hashed to a fixed number of features, so the kernel between
two batches of texts is one matrix product. The one-vs-rest regression is restricted to the span of a few landmark
texts (Nyström approximation), so its normal equations have a fixed size and can be summed across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.tasks import Batches, map_batches, text_chunks
from reelmart.storage.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_NGRAM_LENGTH = 4
FEATURE_HASH_BITS = 15

_BATCH_ROWS, _BATCH_BYTES = 64, 2**18
# The 32-bit Fibonacci hashing multiplier.
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with one ``weights`` column per language: landmark features times their coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    max_per_language: int = 2_000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, using at most ``max_per_language`` distinct texts per language.

    The sample and landmarks are selected by text hash, with at least one landmark per language. Rows with a null
    language or no letters are ignored, and duplicate texts count once.
    """
    valid_df = (
        labelled_df.select("lang", _text_with_letters())
        .dropna()
        .withColumn("lot", F.xxhash64("text"))
    )
    with Scratch(labelled_df.sparkSession) as scratch:
        sample_df = scratch.keep(
            _sample_per_language(valid_df, max_per_language), "language-sample"
        )
        languages = tuple(
            sorted(row.lang for row in sample_df.select("lang").distinct().collect())
        )
        if not languages:
            return LanguageModel(
                (UNDETERMINED,), np.zeros((2**FEATURE_HASH_BITS, 1), np.float32)
            )
        landmarks_df = (
            sample_df.orderBy("place", "lang")
            .limit(max(landmarks, len(languages)))
            .select("text")
        )
        packed_basis = np.array(
            [
                list(row.bits)
                for row in map_batches(
                    landmarks_df, _pack_features, "bits binary"
                ).collect()
            ],
            np.uint8,
        )
        gram, targets = _normal_equations(sample_df, packed_basis, languages)
    basis = _unpack_features(packed_basis)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score`` (the highest regression output, clipped to [0, 1]).

    Predictions use the full text and no other columns. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if the model had no training data. Ties are broken alphabetically. Duplicate rows are preserved.
    """
    labels = np.array(model.languages)
    weights = model.weights

    def predict(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            chunks = text_chunks([batch], _BATCH_BYTES, _BATCH_ROWS)
            raw_scores = np.concatenate(
                [_kernel_product(chunk["text"], weights) for chunk in chunks]
            )
            has_letters = batch["text"].is_valid().to_numpy(zero_copy_only=False)
            predictions = np.where(
                has_letters, labels[raw_scores.argmax(axis=1)], UNDETERMINED
            )
            scores = np.where(has_letters, raw_scores.max(axis=1).clip(0, 1), 0).astype(
                np.float64
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts_df = docs.select(F.col("doc_id").cast("long"), _text_with_letters())
    return map_batches(texts_df, predict, "doc_id long, lang_pred string, score double")


def _text_with_letters() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")


def _sample_per_language(df: DataFrame, limit: int) -> DataFrame:
    """Sample the lowest-hash texts per language, ranked in ``place``. Pre-filtering keeps the shuffle small."""
    counts = (
        df.groupBy("lang").agg(F.approx_count_distinct("lot")).take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, (1.5 * limit + 50) / count)
        )
    )
    candidates_df = (
        df.filter(F.col("lot") / 2.0**64 + 0.5 <= rates[F.col("lang")])
        if counts
        else df
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        candidates_df.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= limit)
    )


def _normal_equations(
    sample_df: DataFrame, packed_basis: np.ndarray, languages: tuple[str, ...]
) -> list[np.ndarray]:
    """Compute KᵀK and KᵀY, where K is the sample-to-landmark kernel and Y holds the one-hot language labels."""
    num_landmarks = len(packed_basis)

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        basis = _unpack_features(packed_basis)
        sums = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for chunk in text_chunks(batches, _BATCH_BYTES, _BATCH_ROWS):
            kernel = _kernel_product(chunk["text"], basis.T).astype(np.float64)
            one_hot_labels = np.array(chunk["lang"].to_pylist())[:, None] == np.array(
                languages
            )
            sums += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = map_batches(
        sample_df.select("lang", "text"),
        compute_partial_sums,
        "cell long, value double",
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return np.hsplit(
        totals["value"].to_numpy().reshape(num_landmarks, -1), [num_landmarks]
    )


def presence_matrix(texts: pa.Array) -> np.ndarray:
    """Build a boolean matrix of hashed n-grams, one row per text, after lowercasing and space-padding each text."""
    features = np.zeros((len(texts), 2**FEATURE_HASH_BITS), bool)
    for row, text in zip(features, pc.utf8_lower(texts).to_pylist()):
        code_points = np.frombuffer(f" {text or ''} ".encode("utf-32-le"), np.uint32)
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[offset:]) * _MULTIPLIER
            row[hashes >> (32 - FEATURE_HASH_BITS)] = True
    return features


def _kernel_product(texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """Multiply the texts' L2-normalised presence vectors by ``matrix``."""
    features = presence_matrix(texts).astype(np.float32)
    return features @ matrix / np.sqrt(features.sum(axis=1, keepdims=True))


def _pack_features(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _BATCH_BYTES, _BATCH_ROWS):
        yield pa.record_batch(
            {
                "bits": [
                    row.tobytes()
                    for row in np.packbits(presence_matrix(chunk["text"]), axis=1)
                ]
            }
        )


def _unpack_features(packed_basis: np.ndarray) -> np.ndarray:
    basis = np.unpackbits(packed_basis, axis=1).astype(np.float32)
    basis /= np.sqrt(basis.sum(axis=1, keepdims=True))
    return basis
