"""Multikey quicksort (Bentley and Sedgewick, 1997) on NumPy arrays.

Rows are three-way partitioned on one word of their key, and only those equal to the pivot advance to the next word, so
a common prefix is read once. All unsorted partitions are split in the same vectorised step.
"""

import numpy as np


def as_uint64_words(rows: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to rows of 64-bit words, preserving sort order. The width must be a multiple of eight."""
    return np.ascontiguousarray(rows).view(">u8").astype(np.uint64)


def multikey_ranks(words: np.ndarray, within: np.ndarray | None = None) -> np.ndarray:
    """Return each row's lexicographic rank: the number of rows that sort before it. Equal rows have equal ranks.

    ``within`` holds the ranks of an earlier sort that this one refines.
    """
    n_rows, width = words.shape
    flat_words = words.ravel()
    ranks = np.zeros(n_rows, np.intp)
    # Each partition uses its last row as the pivot, so permuting the rows randomises the pivots.
    rows = np.random.default_rng(0).permutation(n_rows)
    cursors = rows * width
    partition_ids = np.zeros(n_rows, np.intp) if within is None else within[rows]
    sizes = np.bincount(partition_ids)
    starts = np.cumsum(sizes) - sizes
    depths = np.zeros(len(sizes), np.intp)
    while len(cursors):
        current_words = flat_words.take(cursors)
        pivots = np.empty(len(starts), words.dtype)
        pivots[partition_ids] = current_words
        row_pivots = pivots.take(partition_ids)
        equals_pivot = current_words == row_pivots
        subpartition_ids = 3 * partition_ids + (
            2 * (current_words > row_pivots).view(np.int8) + equals_pivot
        )

        sizes = np.bincount(subpartition_ids, minlength=3 * len(starts))
        starts = np.repeat(starts, 3)
        depths = np.repeat(depths, 3)
        starts[1::3] += sizes[::3]
        starts[2::3] += sizes[::3] + sizes[1::3]
        depths[1::3] += 1

        unsorted = np.flatnonzero((sizes > 1) & (depths < width))
        new_partition_ids = np.full(len(sizes), -1)
        new_partition_ids[unsorted] = np.arange(len(unsorted))
        partition_ids = new_partition_ids.take(subpartition_ids)
        finished = np.flatnonzero(partition_ids < 0)
        ranks[cursors[finished] // width] = starts[subpartition_ids[finished]]
        cursors = cursors + equals_pivot
        starts = starts[unsorted]
        depths = depths[unsorted]
        if len(finished):
            active = np.flatnonzero(partition_ids >= 0)
            cursors = cursors.take(active)
            partition_ids = partition_ids.take(active)
    return ranks
