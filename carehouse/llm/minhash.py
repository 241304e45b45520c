"""Shingling, circulant MinHash signatures (Li and Li, 2021) and exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

# Both permutations cover 2**SLOT_BITS slots, far more than the number of shingles in a document.
SLOT_BITS = 22
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Shingles processed per chunk, which bounds the working memory for texts of any length.
CHUNK_SIZE = 4096


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and MinHash LSH parameters for finding candidate pairs.

    A pair of Jaccard similarity `s` shares no band with probability `(1 - s**rows) ** bands`. With
    the defaults, this false negative rate is 3e-6 at the threshold and 7e-9 at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    seed: int = 1

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold within (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so pairs exactly at the threshold always match."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of all word n-grams of size `shingle_words`.

        The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
        `shingle_words` words has one shingle, and a text without words has none.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        if not width:
            return word_hashes
        hashes = word_hashes[: len(word_hashes) - width + 1].copy()
        for offset in range(1, width):
            hashes *= ODD_MULTIPLIER
            hashes += word_hashes[offset : offset + len(hashes)]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the circulant MinHash signature of a shingle set.

        Element `k` is the minimum of `second_perm[first_perm[slot] - k]`, for k = 1, 2, ...
        All shifts of a slot are adjacent in memory, so each shingle costs one contiguous read.
        """
        first_perm, shifts = circulant_tables(self.seed, self.bands * self.rows)
        slots = first_perm[shingles >> np.uint64(64 - SLOT_BITS)]
        chunk_mins = [
            shifts[slots[i : i + CHUNK_SIZE]].min(axis=0)
            for i in range(0, len(slots), CHUNK_SIZE)
        ]
        return np.minimum.reduce(chunk_mins)[::-1]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH key per band for each signature, using a separate hash per band."""
        shape = (self.bands, self.rows)
        weights = np.random.RandomState(self.seed).randint(0, 2**64, shape, np.uint64)
        return (
            (signatures.reshape(-1, *shape) * (weights | np.uint64(1)))
            .sum(2)
            .view(np.int64)
        )

    def similar(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of the pairs whose exact Jaccard similarity meets the threshold.

        Expects a bounded number of complete shingle sets.
        """
        numerator, denominator = self.ratio
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets, sizes)
        return denominator * intersections >= numerator * (
            sizes[:, None] + sizes - intersections
        )


@lru_cache(maxsize=1)
def circulant_tables(seed: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and, per slot, the `length` preceding values of the second."""
    rng = np.random.RandomState(seed)
    first_perm, second_perm = (
        rng.permutation(np.arange(2**SLOT_BITS, dtype=np.uint32)) for _ in range(2)
    )
    return first_perm, sliding_window_view(
        np.concatenate([second_perm[-length:], second_perm]), length
    )


def _intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over shingles in multiple sets."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_run_start = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    column_indices = np.cumsum(is_run_start[is_shared]) - 1
    num_columns = column_indices[-1] + 1 if len(column_indices) else 0

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, num_columns, CHUNK_SIZE):
        chunk = slice(*np.searchsorted(column_indices, [start, start + CHUNK_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), min(CHUNK_SIZE, num_columns - start)), np.float32
        )
        incidence[row_indices[chunk], column_indices[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
