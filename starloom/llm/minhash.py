"""Shingling, MinHash signatures, and a sequential test for pruning candidate pairs.

Signatures follow Broder, "On the resemblance and containment of documents" (1997). The test follows
Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search" (2012).
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from starloom.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    find_run_starts,
    struct_array,
)
from starloom.llm.words import NON_SPACE, find_words

_BAND_ROWS = 5
_BATCH_HASHES = 32

# Number of shingle-multiplier products that fit in the CPU cache.
_CACHED_PRODUCTS = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHash:
    """Finds pairs of texts whose word shingle sets have a Jaccard similarity of at least `threshold`.

    The false negative rate for a pair exactly at the threshold is at most `miss_probability`, split
    evenly between LSH banding and the sequential test. It drops steeply for more similar pairs.
    """

    def __init__(self, threshold: float, shingle_words: int, miss_probability: float):
        if not (0 < threshold < 1 and 0 < miss_probability < 1):
            raise ValueError(
                "the threshold and the miss probability must lie between 0 and 1"
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.band_count = math.ceil(
            math.log(miss_probability / 2, 1 - threshold**_BAND_ROWS)
        )
        hash_count = self.band_count * _BAND_ROWS
        seeds = [
            xxhash.xxh32_intdigest(b"minhash", seed) | 1 for seed in range(hash_count)
        ]
        self._multipliers = np.array(seeds, np.uint32)

        batch_ends = [*range(_BATCH_HASHES, hash_count, _BATCH_HASHES), hash_count]
        # The probability of pruning a true pair is at most 1 / (1 - threshold) times its posterior.
        min_posterior = miss_probability / 2 / len(batch_ends) * (1 - threshold)
        self.min_matches = {
            end: _min_matches(end, threshold, min_posterior) for end in batch_ends
        }

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than `shingle_words` words yields a single shingle.
        """
        return [
            shingles
            for chunk in iter_chunk_slices(texts)
            for shingles in self._shingle_sets(texts[chunk])
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set, holding its minimum hash under each permutation."""
        signatures = np.full(
            (len(shingle_sets), len(self._multipliers)), 0xFFFFFFFF, np.uint32
        )
        chunk_size = max(_CACHED_PRODUCTS // len(self._multipliers), 1)
        for signature, shingles in zip(signatures, shingle_sets):
            hashes = (shingles >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(
                1
            )
            for start in range(0, len(hashes), chunk_size):
                permuted = hashes[start : start + chunk_size] * self._multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row per signature, holding the LSH bucket of each band."""
        buckets = np.arange(self.band_count, dtype=np.uint64)
        for row in range(_BAND_ROWS):
            buckets = _mix_hashes(buckets) + signatures[:, row::_BAND_ROWS]
        return buckets.view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, shingle set digest and LSH buckets."""
        shingle_sets = self.shingle_sets(texts)
        buckets = self.bands(self.signatures(shingle_sets)).ravel()
        return struct_array(
            n_shingles=pa.array(map(len, shingle_sets), pa.int64()),
            digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            buckets=pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * self.band_count, buckets
            ),
        )

    def survivors(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of `candidates` that pass the sequential test, most matches first."""
        indices = np.arange(len(candidates))
        matches = np.zeros(len(candidates), int)
        start = 0
        for end, min_matches in self.min_matches.items():
            if not len(indices):
                break
            matches += np.count_nonzero(
                candidates[indices, start:end] == signature[start:end], axis=1
            )
            indices = indices[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return indices[np.argsort(-matches, kind="stable")]

    def merge(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the components of similar texts, labelling each with its smallest label.

        Texts with the same label are already connected. Texts that share a bucket are candidates,
        which are pruned by the sequential test and then verified by exact Jaccard similarity. A
        text needs only one edge to each component of earlier texts.
        """
        shingle_sets = self.shingle_sets(texts)
        signatures = self.signatures(shingle_sets)
        buckets = self.bands(signatures)
        labels = labels.copy()
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        for i in range(1, len(shingle_sets)):
            min_sizes, max_sizes = (
                op(sizes[:i], sizes[i]) for op in (np.minimum, np.maximum)
            )
            candidates = np.flatnonzero(
                (labels[:i] != labels[i]) & self.reaches(min_sizes, max_sizes)
            )
            candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
            candidates = candidates[
                self.survivors(signatures[i], signatures[candidates])
            ]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = _intersection_size(shingle_sets[i], shingle_sets[candidate])
                if self.reaches(overlap, sizes[i] + sizes[candidate] - overlap):
                    min_label, max_label = sorted((labels[i], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def reaches(self, count, total):
        """Check whether `count / total` meets the threshold, using exact arithmetic."""
        return count * self.threshold.denominator >= total * self.threshold.numerator

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = find_words(texts, NON_SPACE)
        encoded = words.values.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )

        # Zero-pad each text so that a short text still yields one full shingle.
        padding = self.shingle_words - 1
        word_counts = np.diff(words.offsets)
        padded = np.insert(
            hashes[encoded.indices.to_numpy()], words.offsets[1:].repeat(padding), 0
        )
        shingles = padded
        for shift in range(1, self.shingle_words):
            shingles = _mix_hashes(shingles[:-1]) + padded[shift:]
        starts = lengths_to_offsets(word_counts + padding)[:-1]
        ends = starts + np.maximum(word_counts - padding, word_counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:end]) for start, end in zip(starts, ends)
        )
        return [values[find_run_starts(values)] for values in sorted_shingles]


def _min_matches(hash_count: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest matching hashes for which P(similarity >= threshold) >= `min_posterior`.

    Under a uniform prior, m matches in n hashes give a Beta(m + 1, n - m + 1) posterior for the
    similarity. Its probability of exceeding the threshold t equals P(Binomial(n + 1, t) <= m).
    """
    trials = hash_count + 1

    def binomial_pmf(successes: int) -> float:
        log_prob = successes * math.log(threshold) + (trials - successes) * math.log1p(
            -threshold
        )
        return math.exp(math.log(math.comb(trials, successes)) + log_prob)

    return sum(
        posterior < min_posterior
        for posterior in accumulate(map(binomial_pmf, range(hash_count)))
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER
