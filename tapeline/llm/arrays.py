"""NumPy helpers for working on many texts at once, inside a task."""

from collections.abc import Sequence

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """A table that tells, for each byte value, whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


IS_WORD_BYTE = ~byte_lookup_table(WHITE_SPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers one-to-one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of lists with these sizes: the number of its list, and its place there."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) - sizes_to_offsets(sizes)[owners]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of true values."""
    changes = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return changes[::2], changes[1::2]


def find_equal_runs(*labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the maximal runs over which none of the equally long arrays changes."""
    fresh = np.ones(len(labels[0]), bool)
    fresh[1:] = np.logical_or.reduce([label[1:] != label[:-1] for label in labels])
    starts = np.flatnonzero(fresh)
    return starts, np.diff(starts, append=len(fresh))


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def character_offsets(utf8: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Turn offsets into UTF-8 bytes into offsets in code points."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(utf8 & 0xC0 == 0x80), byte_offsets
    )


class TextBlock:
    """Texts in one buffer, ``data``. Text ``i`` starts at ``bounds[i]`` and is followed by a line break."""

    def __init__(self, texts: Sequence[bytes], padding: int = 0):
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.data = np.frombuffer(b"\n".join([*texts, b" " * (padding + 8)]), np.uint8)

    def octets(self) -> np.ndarray:
        """For every position, the eight bytes from there on as one little-endian number."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The starts and ends of all runs without white space, and the bounds of each text among them."""
        starts, ends = find_true_runs(IS_WORD_BYTE.take(self.data))
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span. Spans may have any length but zero."""
        sizes = (ends - starts + 7) // 8
        spans, places = ragged_indices(sizes)
        positions = starts[spans] + 8 * places
        remaining = (ends[spans] - positions).astype(np.uint64)
        own_bytes = self.octets()[positions] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(own_bytes + remaining * GOLDEN_GAMMA), sizes_to_offsets(sizes)[:-1]
        )
