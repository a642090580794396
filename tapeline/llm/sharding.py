"""Sharding: split an ordered corpus into contiguous shards, minimizing the size of the largest.

Documents are ordered by the SHA-256 of their group, which randomizes the order and keeps each group together. The
minimum shard capacity is found by binary search, using greedy packing as the feasibility check.

The full list of groups is never collected. The search runs on *prefix buckets*, which aggregate all groups that share a
hash prefix, and expands only the buckets at shard boundaries. Once packing at one byte below the capacity is blocked
only by single-group buckets, no further refinement can make it fit, so the capacity is minimal.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from tapeline.llm.arrays import sizes_to_offsets, spans_to_mask
from tapeline.llm.frames import to_utf8_bytes
from tapeline.operators.running import with_row_number
from tapeline.storage.scratch import materialize

KEY_DIGITS = 64
# A bucket with at most this many rows expands into its individual groups; a larger one expands into 256 sub-buckets.
SMALL_CELL_ROWS = 2048
# Boundaries shift slightly as the search is refined, so buckets within this many rows are expanded too.
MARGIN_ROWS = 64


class PrefixBucket(NamedTuple):
    """Aggregate statistics for all groups whose key starts with a prefix."""

    prefix: str
    size: int
    rows: int
    atomic: bool


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: str = "text",
    carry: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns, ``size``, zero-based ``shard`` and zero-based ``slot`` within the shard.

    A row's size is the UTF-8 byte length of its text plus one. Rows with the same ``group`` value go to the same shard,
    consecutively in ``doc_id`` order; null is treated as empty. Duplicate rows each get a slot. Subject to the minimum
    capacity, shards are as balanced as the collected buckets allow, and a shard is empty only if there are too few
    groups. Any ``carry`` columns named ``size``, ``shard`` or ``slot`` are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize(
        docs.select(
            struct(*carry).alias("carried"),
            "doc_id",
            (length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
            sha2(to_utf8_bytes(col(group).cast("string")), 256).alias("key"),
            # Unique tiebreaker, so that even many identical rows can be spread across tasks.
            monotonically_increasing_id().alias("tag"),
        )
    )
    sharded = rows.withColumn(
        "shard", _bisect_right(_find_minimax_boundaries(rows, num_shards), col("key"))
    )
    numbered = with_row_number(
        sharded, "number", keys=["shard"], order=["key", "doc_id", "tag"]
    )
    result = (
        col("carried").withField("size", col("size")).withField("shard", col("shard"))
    )
    return numbered.select(
        result.withField("slot", col("number") - 1).alias("result")
    ).select("result.*")


def write_shards(
    docs: DataFrame, num_shards: int, path: str, *, group: str = "text"
) -> None:
    """Write the documents as Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    assigned = assign_shards(docs, num_shards, group=group, carry=["*"])
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def greedy_shard_ends(bounds: np.ndarray, capacity: int, num_shards: int) -> list[int]:
    """Greedily pack the items delimited by ``bounds`` into shards and return each shard's exclusive end index."""
    ends = [0]
    for _ in range(num_shards):
        ends.append(
            int(np.searchsorted(bounds, bounds[ends[-1]] + capacity, "right")) - 1
        )
    return ends[1:]


def find_min_capacity(bounds: np.ndarray, num_shards: int) -> int:
    """Return the minimum shard capacity at which greedy packing fits all items."""
    low, high = 0, int(bounds[-1])
    while low < high:
        mid = (low + high) // 2
        low, high = (
            (low, mid)
            if greedy_shard_ends(bounds, mid, num_shards)[-1] == len(bounds) - 1
            else (mid + 1, high)
        )
    return low


def balanced_boundaries(
    bounds: np.ndarray, capacity: int, num_shards: int
) -> list[int]:
    """Return the start index of each shard after the first, splitting the remainder as evenly as capacity allows."""
    num_items = len(bounds) - 1
    total_size = bounds[-1]
    reverse_ends = greedy_shard_ends(total_size - bounds[::-1], capacity, num_shards)
    splits = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = bounds[splits[-1]]
        target = start + (total_size - start) // (remaining_shards + 1)
        upper = int(np.searchsorted(bounds, target))
        nearest = (
            upper - 1
            if upper and target - bounds[upper - 1] < bounds[upper] - target
            else upper
        )
        min_split = max(num_items - reverse_ends[remaining_shards - 1], splits[-1] + 1)
        max_split = int(np.searchsorted(bounds, start + capacity, "right")) - 1
        splits.append(
            min(max(min(nearest, num_items - remaining_shards), min_split), max_split)
        )
    return splits[1:]


def _find_minimax_boundaries(rows: DataFrame, num_shards: int) -> list[str]:
    """Return the start key of each shard after the first. Each pass collects a bounded number of buckets per shard."""
    buckets = _collect_prefix_buckets(rows, lit(2))
    while buckets:
        bounds, row_bounds = sizes_to_offsets(
            [bucket.size for bucket in buckets]
        ), sizes_to_offsets([bucket.rows for bucket in buckets])
        capacity = find_min_capacity(bounds, num_shards)
        even_splits = (
            np.searchsorted(
                bounds, np.arange(1, num_shards) * (bounds[-1] / num_shards), "right"
            )
            - 1
        )
        candidate_splits = np.array(
            [*greedy_shard_ends(bounds, capacity - 1, num_shards), *even_splits]
        )
        starts = np.searchsorted(
            row_bounds[1:], row_bounds[candidate_splits] - MARGIN_ROWS, "right"
        )
        ends = np.searchsorted(
            row_bounds[:-1], row_bounds[candidate_splits + 1] + MARGIN_ROWS
        )
        to_expand = {
            bucket
            for bucket, near_split in zip(
                buckets, spans_to_mask(starts, ends, len(buckets))
            )
            if near_split and not bucket.atomic
        }
        if not to_expand:
            return [
                buckets[split].prefix
                for split in balanced_boundaries(bounds, capacity, num_shards)
                if split < len(buckets)
            ]
        buckets = sorted(
            [
                *(set(buckets) - to_expand),
                *_collect_prefix_buckets(rows, _expanded_prefix_length(to_expand)),
            ]
        )
    return []


def _expanded_prefix_length(buckets: set[PrefixBucket]) -> Column:
    """Return the prefix length after expansion for rows in the given buckets, and null for other rows."""
    prefixes: dict[tuple[int, int], list[str]] = {}
    for bucket in buckets:
        prefix_length = (
            KEY_DIGITS if bucket.rows <= SMALL_CELL_ROWS else len(bucket.prefix) + 2
        )
        prefixes.setdefault((len(bucket.prefix), prefix_length), []).append(
            bucket.prefix
        )
    cases = [
        when(substring("key", 1, old_len).isin(sorted(values)), new_len)
        for (old_len, new_len), values in prefixes.items()
    ]
    return coalesce(*cases)


def _collect_prefix_buckets(
    rows: DataFrame, prefix_length: Column
) -> list[PrefixBucket]:
    by_prefix = rows.filter(prefix_length.isNotNull()).groupBy(
        left("key", prefix_length)
    )
    stats = by_prefix.agg(
        F.sum("size"), count("*"), F.min(xxhash64("key")) == F.max(xxhash64("key"))
    )
    return sorted(PrefixBucket(*row) for row in stats.collect())


def _bisect_right(boundaries: Sequence[str], key: Column, before: int = 0) -> Column:
    """Build a binary search expression that counts the sorted boundaries less than or equal to ``key``."""
    if not boundaries:
        return lit(before)
    mid = len(boundaries) // 2
    right_branch = _bisect_right(boundaries[mid + 1 :], key, before + mid + 1)
    return when(key >= boundaries[mid], right_branch).otherwise(
        _bisect_right(boundaries[:mid], key, before)
    )
