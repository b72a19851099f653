"""Per-task kernels for the Jaccard join: shingling, MinHash signatures, Bayesian pruning and exact similarity."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallybook.llm.batches import (
    lengths_to_offsets,
    hash_strings,
    concat_ranges,
    split_words,
)

# Two texts are a candidate pair if any LSH band matches. At similarity 0.8, about 3 pairs per million are missed.
NUM_HASHES = 160
MAX_FALSE_NEGATIVE_RATE = 1e-5
HASHES_PER_ROUND = 32

# Store only the low bits of each MinHash value. Collisions can cause false positives, but never false negatives.
SIGNATURE_DTYPE = np.dtype("<u2")

_HASH_MIX_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(0).integers(
    0, 1 << 32, NUM_HASHES, np.uint32
) | np.uint32(1)
_SHINGLES_PER_PASS = 1 << 12
_PAIRS_PER_PASS = 1 << 14


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes in text order, and each text's offsets into it.

    A text with fewer than `shingle_size` words, including an empty text, produces a single shingle.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        words.distinct
    )[words.codes]

    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        hashes = (
            hashes ^ (hashes >> 29) ^ padded[i : i + len(hashes)]
        ) * _HASH_MIX_CONSTANT
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return hashes[
        concat_ranges(padded_offsets[:-1], shingle_counts)
    ], lengths_to_offsets(shingle_counts)


def compute_minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one signature row per text: its minimum shingle hash under each of `NUM_HASHES` permutations."""
    high = (hashes >> 32).astype(np.uint32)
    low = hashes.astype(np.uint32)
    permuted = np.empty_like(high)
    min_hashes = np.empty((NUM_HASHES, len(offsets) - 1), np.uint32)
    for multiplier, min_hash_row in zip(_MULTIPLIERS, min_hashes):
        np.multiply(high, multiplier, out=permuted)
        permuted += low
        np.minimum.reduceat(permuted, offsets[:-1], out=min_hash_row)
    return min_hashes.T.astype(SIGNATURE_DTYPE, order="C")


def band_width(threshold: float) -> int:
    """Return the largest LSH band width that meets `MAX_FALSE_NEGATIVE_RATE` at `threshold`, or 1 if none does."""
    widths = (
        width
        for width in range(1, NUM_HASHES + 1)
        if (1 - threshold**width) ** (NUM_HASHES // width) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(widths, default=1)


def required_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching hashes a pair needs to pass each BayesLSH pruning round.

    Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the similarity. Its mass
    above `threshold` equals the binomial CDF at m for n + 1 trials with success probability `threshold`.
    """

    def min_matches(num_compared: int) -> int:
        trials = num_compared + 1
        pmf = (
            math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
            for m in range(trials)
        )
        return next(
            (
                m
                for m, posterior in enumerate(accumulate(pmf))
                if posterior >= tolerance
            ),
            num_compared,
        )

    return [
        min_matches(num_compared)
        for num_compared in range(HASHES_PER_ROUND, NUM_HASHES + 1, HASHES_PER_ROUND)
    ]


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_thresholds: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that pass every pruning round. Pruned pairs are skipped in later rounds."""
    match_counts = np.zeros(len(left), np.uint8)
    for round_hashes, min_matches in zip(
        np.hsplit(signatures, len(match_thresholds)), match_thresholds
    ):
        round_hashes = np.ascontiguousarray(round_hashes)
        for start in range(0, len(left), _PAIRS_PER_PASS):
            pair_slice = slice(start, start + _PAIRS_PER_PASS)
            is_match = round_hashes.take(left[pair_slice], axis=0) == round_hashes.take(
                right[pair_slice], axis=0
            )
            match_counts[pair_slice] += is_match.sum(axis=1, dtype=np.uint8)
        is_candidate = match_counts >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        match_counts = match_counts[is_candidate]
    return left, right


def jaccard(
    hashes: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's exact Jaccard similarity using bitsets over the shingles shared by at least two texts."""
    num_texts = len(offsets) - 1
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_ids = np.repeat(np.arange(num_texts, dtype=np.int32), np.diff(offsets))[order]
    is_new_hash = np.append(True, hashes[1:] != hashes[:-1])
    is_distinct = is_new_hash | np.append(True, text_ids[1:] != text_ids[:-1])
    is_new_hash = is_new_hash[is_distinct]
    text_ids = text_ids[is_distinct]
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    is_shared = ~(is_new_hash & np.append(is_new_hash[1:], True))
    columns = np.cumsum(is_new_hash[is_shared]) - 1
    text_ids = text_ids[is_shared]
    intersection_sizes = np.zeros(len(left), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PASS):
        shingle_slice = slice(
            *np.searchsorted(columns, [first_column, first_column + _SHINGLES_PER_PASS])
        )
        has_shingle = np.zeros(
            (num_texts, (columns[shingle_slice][-1] - first_column) // 64 * 64 + 64),
            bool,
        )
        has_shingle[text_ids[shingle_slice], columns[shingle_slice] - first_column] = (
            True
        )
        bitsets = np.packbits(has_shingle, axis=1).view(np.uint64)
        for start in range(0, len(left), _PAIRS_PER_PASS):
            pair_slice = slice(start, start + _PAIRS_PER_PASS)
            intersection = bitsets.take(left[pair_slice], axis=0) & bitsets.take(
                right[pair_slice], axis=0
            )
            intersection_sizes[pair_slice] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
