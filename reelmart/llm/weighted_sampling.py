"""Improved consistent weighted sampling (Ioffe, 2010).

Two vectors produce the same sample with probability equal to their weighted Jaccard similarity. Random variates are
derived from shingle hashes, so they are identical across tasks without a shared lookup table.
"""

import numpy as np

from reelmart.llm.arrays import GOLDEN_GAMMA, hash_windows, mix64

_ENTRIES_PER_BATCH = 256
_UNIFORM_BITS = 21


def weighted_samples(
    shingles: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` independent samples from a vector with positive weights, each a hash of a shingle and a level.

    If ``weights`` has multiple rows, each produces one row of samples using the same random variates.
    """
    seeds = np.arange(1, count + 1, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
    shape = (*weights.shape[:-1], count)
    min_log_a = np.full(shape, np.inf)
    samples = np.zeros(shape, np.uint64)
    for start in range(0, len(shingles), _ENTRIES_PER_BATCH):
        batch = slice(start, start + _ENTRIES_PER_BATCH)
        first_hash = mix64(shingles[batch] + seeds)
        second_hash = mix64(first_hash)
        # Two Gamma(2, 1) variates and a uniform one, named as in the paper.
        r = -np.log(_uniform(first_hash, 0) * _uniform(first_hash, 1))
        c = -np.log(_uniform(second_hash, 0) * _uniform(second_hash, 1))
        beta = _uniform(first_hash, 2)
        level = np.floor(np.log(weights[..., None, batch]) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)

        min_indices = log_a.argmin(axis=-1)
        level, log_a = (
            np.take_along_axis(values, min_indices[..., None], -1)[..., 0]
            for values in (level, log_a)
        )
        candidates = mix64(
            shingles[batch][min_indices] + level.astype(np.int64).astype(np.uint64)
        )
        samples = np.where(log_a < min_log_a, candidates, samples)
        min_log_a = np.minimum(log_a, min_log_a)
    return samples


def band_hashes(
    shingles: np.ndarray, weights: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return ``num_bands`` LSH band hashes per row of ``weights``, each combining ``band_size`` samples.

    Each hash is offset by its index so that equal samples in different bands do not collide.
    """
    hashes = hash_windows(
        weighted_samples(shingles, weights, num_bands * band_size).ravel(), band_size
    )[::band_size]
    return (hashes + np.arange(len(hashes), dtype=np.uint64)).view(np.int64)


def _uniform(hashes: np.ndarray, field_index: int) -> np.ndarray:
    bits = (hashes >> (field_index * _UNIFORM_BITS)).astype(np.int32) & (
        2**_UNIFORM_BITS - 1
    )
    return (bits.astype(np.float32) + 0.5) / 2**_UNIFORM_BITS
