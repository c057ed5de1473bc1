"""Vectorised improved consistent weighted sampling (Ioffe, 2010) for weighted MinHash.

The collision probability of two sets' samples equals their weighted Jaccard similarity. Random
values are hashed from the feature and the sample index, so sampling is consistent across tasks.
"""

import numpy as np

from txrisk.llm.ragged import (
    slice_by_budget,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from txrisk.llm.texts import splitmix64_mix, hash_windows

_UNIFORM_BITS = 21
# Small enough for the working arrays to stay in the CPU cache across all samples.
_FEATURES_PER_BATCH = 1 << 15
# A set's minimum key times its total weight is exponentially distributed and rarely exceeds this.
_KEY_PRUNING_THRESHOLD = 7


def consistent_weighted_samples(
    features: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    n_samples: int,
    seed: int,
) -> np.ndarray:
    """Return ``n_samples`` hashes of (sampled feature, quantised weight) per non-empty set.

    ``weights`` may be a matrix with one row per weighting scheme. All schemes share the same
    random values, and their samples are concatenated for each set.
    """
    offsets = lengths_to_offsets(lengths)
    weights = np.atleast_2d(weights)
    samples = np.empty((len(lengths), len(weights) * n_samples), dtype=np.uint64)
    for batch in slice_by_budget(lengths, _FEATURES_PER_BATCH):
        span = slice(offsets[batch.start], offsets[batch.stop])
        samples[batch] = _draw_samples(
            features[span], weights[:, span], lengths[batch], n_samples, seed
        )
    return samples


def band_hashes(samples: np.ndarray, band_size: int) -> np.ndarray:
    """Return a signed hash per set and LSH band, salted by band index to keep buckets separate."""
    n_sets = len(samples)
    n_bands = samples.shape[1] // band_size
    hashes = hash_windows(
        samples.ravel(), np.arange(n_sets * n_bands) * band_size, band_size
    )
    return splitmix64_mix(
        hashes.reshape(n_sets, n_bands) + np.arange(n_bands, dtype=np.uint64)
    ).view(np.int64)


def _draw_samples(
    features: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    n_samples: int,
    seed: int,
) -> np.ndarray:
    """Sample the minimum-key feature of each set, pruning candidates with a cheap lower bound."""
    set_ids = lengths_to_segment_ids(lengths)
    starts = lengths_to_offsets(lengths)[:-1]
    log_weights = np.log(weights, dtype=np.float32)
    key_thresholds = _KEY_PRUNING_THRESHOLD / np.add.reduceat(
        weights, starts, axis=1, dtype=np.float64
    )
    # The 1% margin covers rounding error. Never prune a set's first feature, so that every set
    # has at least one candidate.
    cutoffs = 1.01 * (weights * key_thresholds[:, set_ids]).max(axis=0).astype(
        np.float32
    )
    cutoffs[starts] = np.inf
    sample_seeds = splitmix64_mix(
        np.arange(n_samples, dtype=np.uint64) + np.uint64(seed << 32)
    )
    selected, levels = np.empty(
        (2, n_samples, len(weights), len(lengths)), dtype=np.int64
    )
    for i, sample_seed in enumerate(sample_seeds):
        bits = splitmix64_mix(features ^ sample_seed)
        extra_bits = splitmix64_mix(bits)
        # In the paper's notation, r and c follow Gamma(2, 1) and beta is uniform. The lower bound
        # follows from the key a >= c * exp(-r) / weight and c >= 1 - exp(-c).
        exp_neg_r = _uniform_from_bits(bits, 0) * _uniform_from_bits(bits, 1)
        exp_neg_c = _uniform_from_bits(extra_bits, 0) * _uniform_from_bits(
            extra_bits, 1
        )
        is_candidate = (1 - exp_neg_c) * exp_neg_r <= cutoffs
        for _ in range(2):
            candidates = np.flatnonzero(is_candidate)
            r = -np.log(exp_neg_r[candidates])
            beta = _uniform_from_bits(bits[candidates], 2)
            level = np.floor(log_weights.take(candidates, axis=1) / r + beta)
            log_a = np.log(-np.log(exp_neg_c[candidates])) - r * (level - beta + 1)
            min_indices = _segment_argmin(log_a, np.searchsorted(candidates, starts))
            needs_full_scan = (np.exp(log_a.take(min_indices)) > key_thresholds).any(
                axis=0
            )
            if not needs_full_scan.any():
                break
            is_candidate |= needs_full_scan[set_ids]
        selected[i], levels[i] = candidates[min_indices % len(candidates)], level.take(
            min_indices
        )
    samples = features[selected] ^ splitmix64_mix(levels.view(np.uint64))
    return samples.T.reshape(len(lengths), -1)


def _segment_argmin(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the flat index of the first minimum in each column segment of each row."""
    flat = values.ravel()
    flat_starts = (starts + values.shape[1] * np.arange(len(values))[:, None]).ravel()
    minima = np.repeat(
        np.minimum.reduceat(flat, flat_starts), np.diff(flat_starts, append=len(flat))
    )
    min_indices = np.flatnonzero(flat == minima)
    return min_indices[np.searchsorted(min_indices, flat_starts)].reshape(
        len(values), -1
    )


def _uniform_from_bits(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Extract one of three independent uniform values in (0, 1) from 64 random bits."""
    n_steps = 2**_UNIFORM_BITS
    field_values = (bits >> np.uint64(field_index * _UNIFORM_BITS)).astype(np.int32) & (
        n_steps - 1
    )
    return (field_values.astype(np.float32) + 0.5) / n_steps
