"""Word shingles, b-bit MinHash signatures, and index keys for Hamming distance search."""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa

from tillcast.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    group_sums,
    mix64,
    sizes_to_offsets,
    group_indices,
    positions_in_group,
    random_constants,
)


def shingle_sets(column: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets.

    ASCII letters are lowercased first. A text with fewer than ``shingle_size`` words has one shingle, or none
    if it has no words.
    """
    texts = Texts.of(column).ascii_lower()
    words = texts.words()
    n_words = np.diff(words.offsets)

    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(words.starts) + shingle_size * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.starts)) + shingle_size * group_indices(words.offsets)
    ] = texts.hashes(words.starts, words.ends)
    rolling_hashes = reduce(
        lambda acc, i: acc * GOLDEN_GAMMA + padded[i : i - shingle_size],
        range(1, shingle_size),
        padded[:-shingle_size],
    )
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    offsets = sizes_to_offsets(counts)
    hashes = mix64(
        rolling_hashes[
            positions_in_group(offsets)
            + np.repeat(
                words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
            )
        ]
    )

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return hashes[is_new[:-1]], sizes_to_offsets(group_sums(is_new[:-1], offsets))


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing for signatures of ``chunks * chunk_size`` MinHash values, each of ``bits`` bits.

    The Hamming distance between two signatures is the number of values that differ. If it is at most
    ``radius``, then by the pigeonhole principle some chunk has at most ``chunk_errors`` mismatches (Norouzi,
    Punjani and Fleet 2012). A signature has one key per chunk and combination of that many mismatch positions,
    built from the chunk's remaining values, so any two signatures within the radius share a key.
    """

    chunks: int = 32
    chunk_size: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (
            self.chunks > 0
            and 0 <= self.chunk_errors < self.chunk_size
            and 0 < self.bits <= 16
        ):
            raise ValueError(
                "A chunk must have more minima than errors, and a minimum 1 to 16 bits"
            )

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def slots(self) -> np.ndarray:
        """The signature positions that make up each index key."""
        chunk_positions = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [
                chunk_positions + chunk_start
                for chunk_start in range(0, self.size, self.chunk_size)
            ]
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures beyond the radius."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        missed_distances = range(self.radius + 1, self.size + 1)
        return sum(
            comb(self.size, k) * p_mismatch**k * (1 - p_mismatch) ** (self.size - k)
            for k in missed_distances
        )

    def sign(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute the packed MinHash signature of each set."""
        is_non_empty = np.diff(offsets) > 0
        values = hashes.astype(np.uint32) | 1
        starts = offsets[:-1][is_non_empty]
        min_hashes = np.zeros((self.size, len(is_non_empty)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            min_hashes, random_constants(self.size).astype(np.uint32) | 1
        ):
            row[is_non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        signatures = (mix64(min_hashes) >> (64 - self.bits)).astype("<u2").T
        return pa.array([signature.tobytes() for signature in signatures], pa.binary())

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return Texts.of(signatures).data.view("<u2").reshape(-1, self.size)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a non-negative key per signature and slot. The key modulo the slot count is its slot."""
        slots = self.slots
        keys = np.zeros((len(signatures), len(slots)), np.uint64)
        for positions in slots.T:
            keys = mix64(keys + GOLDEN_GAMMA + signatures[:, positions])
        return (keys >> 2).astype(np.int64) // len(slots) * len(slots) + np.arange(
            len(slots)
        )
