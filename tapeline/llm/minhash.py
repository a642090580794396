"""Shingle sets, b-bit MinHash signatures and multi-index hashing keys."""

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    sizes_to_offsets,
    find_equal_runs,
    mix64,
    ragged_indices,
)

# Signatures store only the low 16 bits of each MinHash value.
SYMBOL_DTYPE = np.dtype("<u2")


def shingle_sets(texts: list[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A shorter text has one shingle, or none if it has no words.
    """
    block = TextBlock([text.lower() for text in texts])
    starts, ends, word_bounds = block.words()
    word_hashes = block.hashes(starts, ends)
    n_words = np.diff(word_bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    text_indices, positions = ragged_indices(n_shingles)
    shingle_starts = word_bounds[text_indices] + positions
    word_counts = n_words[text_indices]
    shingles = np.ones(len(text_indices), np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * GOLDEN_GAMMA + word_hashes.take(
            shingle_starts + offset, mode="clip"
        ) * (offset < word_counts)
    for text_shingles in np.split(shingles, sizes_to_offsets(n_shingles)[1:-1]):
        text_shingles.sort()
    unique_indices, _ = find_equal_runs(text_indices, shingles)
    return np.split(
        shingles[unique_indices],
        np.searchsorted(text_indices[unique_indices], np.arange(1, len(texts))),
    )


class HammingIndex(NamedTuple):
    """A multi-index over signatures of ``chunks * symbols`` MinHash values, compared by symbol-wise Hamming distance.

    By the pigeonhole principle, two signatures within :attr:`radius` have a chunk with at most ``errors`` differences.
    A signature has one key for each chunk and each way to mask that many of its symbols, so any two within the
    radius share a key. See Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012.
    """

    chunks: int = 20
    symbols: int = 5
    errors: int = 1

    @property
    def length(self) -> int:
        return self.chunks * self.symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the false negative probability: that two sets of this Jaccard similarity fall outside the radius."""
        distances = range(self.radius + 1, self.length + 1)
        return sum(
            comb(self.length, n)
            * (1 - similarity) ** n
            * similarity ** (self.length - n)
            for n in distances
        )

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        hashes = mix64(np.concatenate(sets)).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[non_empty]
        # Multiplying by an odd number permutes the 32-bit values.
        factors = mix64(np.arange(1, self.length + 1)).astype(np.uint32) | 1
        signatures = np.zeros((len(sets), self.length), SYMBOL_DTYPE)
        signatures[non_empty] = np.array(
            [np.minimum.reduceat(hashes * factor, starts) for factor in factors]
        ).T
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of 64-bit index keys per signature."""
        indexed_symbols = signatures + (
            np.arange(1, self.length + 1) << 8 * SYMBOL_DTYPE.itemsize
        )
        hashes = mix64(indexed_symbols).reshape(
            len(signatures), self.chunks, self.symbols
        )
        unmasked_subsets = combinations(range(self.symbols), self.symbols - self.errors)
        return np.hstack(
            [
                hashes[:, :, list(positions)].sum(axis=2)
                for positions in unmasked_subsets
            ]
        ).view(np.int64)

    def within_radius(
        self, signatures: np.ndarray, signature: np.ndarray
    ) -> np.ndarray:
        return np.count_nonzero(signatures != signature, axis=1) <= self.radius
