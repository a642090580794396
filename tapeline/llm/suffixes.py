"""Task-level steps of the distributed suffix sort: partition suffixes into buckets, and sort one bucket.

Only a suffix's first ``length`` bytes, its *head*, are compared. Shuffling every head would move ``length`` times the
corpus size. Instead each head is keyed by a *token*, its minimizer: the substring of about half its length with the
smallest hash. Equal heads have the same token at the same offset, so they are adjacent when sorted by

    token, offset of the token in the head, head, document, position.

Consecutive suffixes of a text usually share a token, and therefore a bucket. They are shuffled as a single *bundle*
that stores their overlapping bytes once. The result is exact: no suffix is skipped, and heads are compared bytewise.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tapeline.llm.arrays import GOLDEN_GAMMA, TextBlock, find_equal_runs, ragged_indices
from tapeline.llm.multikey import as_uint64_words, multikey_ranks

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class SuffixLayout(NamedTuple):
    """Record sizes and dtypes derived from the head length."""

    length: int

    @property
    def token(self) -> int:
        return 8 * max(1, self.length // 16)

    @property
    def offsets(self) -> int:
        """The number of possible token offsets in a head, which is also the maximum number of suffixes per bundle."""
        return self.length - self.token + 1

    @property
    def width(self) -> int:
        """The byte length of a full bundle's text, rounded up to whole 64-bit words."""
        return _align_to_word_size(self.length + self.offsets - 1)

    @property
    def key(self) -> np.dtype:
        """The dtype of a suffix's sort key, laid out so that bytewise comparison gives the sort order."""
        token = ("token", "u1", self.token)
        head = ("head", "u1", self.length)
        return np.dtype(
            [token, ("offset", ">u2"), head, ("doc_id", ">i8"), ("start", ">u4")]
        )

    @property
    def extremes(self) -> tuple[bytes, bytes]:
        """Sentinel keys that sort before and after all other keys."""
        return bytes(self.key.itemsize), b"\xff" * self.key.itemsize

    @property
    def bundle(self) -> np.dtype:
        """The bundle dtype: ``count`` suffixes from ``start``, with the token at ``offset`` in zero-padded ``text``."""
        header_fields = [
            ("doc_id", "<i8"),
            ("start", "<i4"),
            ("count", "<i2"),
            ("offset", "<i2"),
        ]
        return np.dtype([*header_fields, ("text", "u1", self.width)])


def make_bundles(
    layout: SuffixLayout,
    doc_ids: list[int],
    starts: list[int],
    texts: list[bytes],
    key_range: Sequence[bytes],
) -> np.ndarray:
    """Bundle the suffixes that are long enough for a head. Text ``i`` begins at byte ``starts[i]`` of its document.

    Bundles whose first eight key bytes fall outside ``key_range`` are filtered out.
    """
    block = TextBlock(texts, layout.width)
    token_starts = _token_positions(layout, block)
    run_starts, counts = find_equal_runs(token_starts)
    low, high = np.array(key_range, "S8").view(">u8")
    key_prefixes = block.octets()[token_starts[run_starts]].byteswap()
    in_range = (
        (token_starts[run_starts] >= 0) & (key_prefixes >= low) & (key_prefixes <= high)
    )
    run_starts = run_starts[in_range]
    counts = counts[in_range]

    text_ids = np.searchsorted(block.bounds, run_starts, "right") - 1
    bundles = np.empty(len(run_starts), layout.bundle)
    bundles["doc_id"] = np.take(doc_ids, text_ids)
    bundles["start"] = np.take(starts, text_ids) + run_starts - block.bounds[text_ids]
    bundles["count"], bundles["offset"] = counts, token_starts[run_starts] - run_starts
    bundles["text"] = _zero_pad_texts(
        layout, sliding_window_view(block.data, layout.width)[run_starts], counts
    )
    return bundles


def suffix_keys(layout: SuffixLayout, bundles: np.ndarray) -> np.ndarray:
    """Return the sort keys of all suffixes in the bundles, as byte strings."""
    bundle_ids, suffix_offsets = ragged_indices(bundles["count"])
    keys = np.empty(len(bundle_ids), layout.key)
    offsets = bundles["offset"][bundle_ids]
    keys["token"], keys["offset"] = (
        _extract_windows(bundles["text"], bundle_ids, offsets, layout.token),
        offsets - suffix_offsets,
    )
    keys["head"] = _extract_windows(
        bundles["text"], bundle_ids, suffix_offsets, layout.length
    )
    keys["doc_id"], keys["start"] = (
        bundles["doc_id"][bundle_ids],
        bundles["start"][bundle_ids] + suffix_offsets,
    )
    return keys.view(f"S{keys.itemsize}")


class SuffixPartitioner:
    """Range-partitions suffixes by sorted splitters. Partition ``i`` runs from splitter ``i`` up to the next."""

    def __init__(self, layout: SuffixLayout, splitters: np.ndarray):
        self.layout, self.splitters = layout, splitters
        self._tokens = splitters.astype(f"S{layout.token}")

    def route(self, bundles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending partition ids and the matching bundles as bytes. Out-of-range suffixes are dropped."""
        tokens = _tokens(self.layout, bundles).view(self._tokens.dtype).ravel()
        partitions = np.searchsorted(self._tokens, tokens, "right") - 1
        # A bundle with the same token as a splitter may span partitions. Splitting it avoids skew from hot tokens.
        needs_split = self._tokens[partitions] == tokens
        fragments, fragment_partitions = self._tear(bundles[needs_split])
        partitions = np.concatenate(
            [np.where(needs_split, -1, partitions), fragment_partitions]
        )
        in_range = np.flatnonzero(
            (partitions >= 0) & (partitions < len(self.splitters) - 1)
        )
        order = in_range[np.argsort(partitions[in_range], kind="stable")]
        records = np.concatenate(
            [bundles.view(np.uint8), fragments.view(np.uint8)]
        ).reshape(-1, bundles.itemsize)
        return partitions[order], records.take(order, axis=0)

    def _tear(self, bundles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bundle_ids, suffix_offsets = ragged_indices(bundles["count"])
        partitions = (
            np.searchsorted(self.splitters, suffix_keys(self.layout, bundles), "right")
            - 1
        )
        run_starts, counts = find_equal_runs(bundle_ids, partitions)
        fragments = bundles[bundle_ids[run_starts]]
        shifts = suffix_offsets[run_starts]
        texts = np.pad(fragments["text"], [(0, 0), (0, self.layout.offsets)])
        fragments["text"] = _zero_pad_texts(
            self.layout,
            _extract_windows(
                texts, np.arange(len(fragments)), shifts, self.layout.width
            ),
            counts,
        )
        fragments["start"] += shifts
        fragments["offset"] -= shifts
        fragments["count"] = counts
        return fragments, partitions[run_starts]


def sort_bucket(
    layout: SuffixLayout, bundles: np.ndarray
) -> Iterator[tuple[bytes | None, Spans]]:
    """Sort a bucket and find the heads that also occur in a document with a lower id.

    First yields the spans of those duplicates, keyed by None. Then yields the spans of the bucket's first and last head
    in the lowest-id document that has them here, keyed by the head's bytes, since they may continue in adjacent buckets.
    """
    # Most tokens occur in only one document, so their bundles can be pruned early.
    ranks = multikey_ranks(as_uint64_words(_tokens(layout, bundles)))
    unresolved = _find_unresolved_rows(ranks, bundles["doc_id"])
    bundles = bundles[unresolved]
    ranks = ranks[unresolved]

    # Duplicated text produces identical bundles, so only those with the lowest doc_id need to be expanded.
    contents = np.column_stack(
        [bundles["count"].astype(np.uint64), as_uint64_words(bundles["text"])]
    )
    is_dup_bundle = _shares_rank_with_lower_id(
        multikey_ranks(contents, ranks), bundles["doc_id"]
    )
    duplicates = bundles[is_dup_bundle]
    bundles = bundles[~is_dup_bundle]
    ranks = ranks[~is_dup_bundle]
    unresolved = _find_unresolved_rows(ranks, bundles["doc_id"])
    bundles = bundles[unresolved]
    ranks = ranks[unresolved]

    bundle_ids, suffix_offsets = ragged_indices(bundles["count"])
    doc_ids = bundles["doc_id"][bundle_ids]
    starts = bundles["start"][bundle_ids] + suffix_offsets
    keys = np.zeros((len(bundle_ids), _align_to_word_size(2 + layout.length)), np.uint8)
    keys[:, 0], keys[:, 1] = np.divmod(
        bundles["offset"][bundle_ids] - suffix_offsets, 256
    )
    heads = keys[:, 2 : 2 + layout.length]
    heads[:] = _extract_windows(
        bundles["text"], bundle_ids, suffix_offsets, layout.length
    )
    ranks = multikey_ranks(as_uint64_words(keys), ranks[bundle_ids])
    is_dup_head = _shares_rank_with_lower_id(ranks, doc_ids)

    bundle_spans = (
        duplicates["doc_id"],
        duplicates["start"],
        duplicates["start"] + duplicates["count"] + (layout.length - 1),
    )
    head_spans = (
        doc_ids[is_dup_head],
        starts[is_dup_head],
        starts[is_dup_head] + layout.length,
    )
    yield None, merge_spans(*map(np.concatenate, zip(bundle_spans, head_spans)))
    for boundary_rank in {0, int(ranks.max())}:
        rows = np.flatnonzero((ranks == boundary_rank) & ~is_dup_head)
        yield heads[rows[0]].tobytes(), merge_spans(
            doc_ids[rows], starts[rows], starts[rows] + layout.length
        )


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans within each document. The result is sorted by document and start."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order].astype(np.int64)
    ends = ends[order].astype(np.int64)
    doc_offsets = ragged_indices(find_equal_runs(doc_ids)[1])[0] << 32
    is_run_start = np.ones(len(order), bool)
    is_run_start[1:] = (starts + doc_offsets)[1:] > np.maximum.accumulate(
        ends + doc_offsets
    )[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return (
        doc_ids[run_starts],
        starts[run_starts],
        np.maximum.reduceat(ends, run_starts),
    )


def _token_positions(layout: SuffixLayout, block: TextBlock) -> np.ndarray:
    """Return the token start for the head at each position, or -1 if the head would run past the end of its text."""
    octets = block.octets().copy()
    count = block.bounds[-1] + layout.offsets - 1
    hashes = np.zeros(count, np.uint64)
    for offset in range(0, layout.token, 8):
        hashes += octets[offset : offset + count]
        hashes *= GOLDEN_GAMMA
    # Pack the position into the low bits, so the minimum also gives the argmin and ties go to the first position.
    hashes &= np.uint64(0xFFFFFFFF00000000)
    hashes |= np.arange(count, dtype=np.uint64)
    window_size = 1
    while window_size < layout.offsets:
        step = min(window_size, layout.offsets - window_size)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size = window_size + step
    positions = hashes.astype(np.int32)
    text_ids, offsets_from_end = ragged_indices(
        np.minimum(np.diff(block.bounds), layout.length)
    )
    positions[block.bounds[text_ids + 1] - 1 - offsets_from_end] = -1
    return positions


def _tokens(layout: SuffixLayout, bundles: np.ndarray) -> np.ndarray:
    return _extract_windows(
        bundles["text"], np.arange(len(bundles)), bundles["offset"], layout.token
    )


def _zero_pad_texts(
    layout: SuffixLayout, texts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the bundle texts with all bytes after the last head set to zero."""
    masks = (
        np.arange(layout.width)
        < np.arange(layout.offsets + 1)[:, None] + layout.length - 1
    )
    return texts * masks.view(np.uint8).take(counts, axis=0)


def _align_to_word_size(size: int) -> int:
    return -(-size // 8) * 8


def _extract_windows(
    texts: np.ndarray, rows: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    return sliding_window_view(texts, size, axis=1)[rows, offsets]


def _shares_rank_with_lower_id(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that share their rank with a row that has a lower document id."""
    min_doc_ids = np.full(ranks.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[ranks]


def _find_unresolved_rows(ranks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of rows whose rank is shared by multiple documents, or is the first or last rank."""
    is_unresolved = np.zeros(ranks.max() + 1, bool)
    is_unresolved[ranks[_shares_rank_with_lower_id(ranks, doc_ids)]] = is_unresolved[
        0
    ] = is_unresolved[-1] = True
    return np.flatnonzero(is_unresolved[ranks])
