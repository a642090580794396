import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import sharding
from tapeline.llm.arrays import sizes_to_offsets
from tapeline.llm.queries import balanced_shards
from tapeline.llm.sharding import (
    assign_shards,
    balanced_boundaries,
    find_min_capacity,
    write_shards,
)
from tests.llm.brute_force import min_max_partition_sum
from tests.llm.samples import collect_by_id, documents, collect_texts_by_id


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12), st.integers(1, 6))
def test_boundaries_minimize_capacity_and_use_all_shards(sizes, num_shards):
    offsets = sizes_to_offsets(sizes)
    capacity = find_min_capacity(offsets, num_shards)
    shard_sizes = np.diff(
        offsets[[0, *balanced_boundaries(offsets, capacity, num_shards), len(sizes)]]
    )
    assert shard_sizes.max() == capacity == min_max_partition_sum(sizes, num_shards)
    assert shard_sizes.min() >= 0 and np.count_nonzero(shard_sizes) == min(
        num_shards, len(sizes)
    )


def assert_optimal_sharding(assignments_df, texts, num_shards):
    bytes_by_id = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    rows = sorted(assignments_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.doc_id for row in rows] == sorted(
        bytes_by_id, key=lambda doc_id: (sha256(bytes_by_id[doc_id]).digest(), doc_id)
    )
    shard_sizes = Counter()
    row_counts = Counter()
    group_sizes = Counter()
    shard_by_text = {}
    for row in rows:
        text_bytes = bytes_by_id[row.doc_id]
        assert (row.size, row.slot, row.shard) == (
            len(text_bytes) + 1,
            row_counts[row.shard],
            shard_by_text.setdefault(text_bytes, row.shard),
        )
        shard_sizes[row.shard] += row.size
        group_sizes[text_bytes] += row.size
        row_counts[row.shard] += 1
    assert set(shard_sizes) == set(range(min(num_shards, len(group_sizes))))
    assert max(shard_sizes.values()) == find_min_capacity(
        sizes_to_offsets(list(group_sizes.values())), num_shards
    )


def test_report_sharding_is_optimal(spark, corpus_dir, corpus_texts):
    report = balanced_shards(spark, corpus_dir)
    assert_optimal_sharding(report, corpus_texts, 16)
    expected = {
        doc_id: (zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in corpus_texts.items()
    }
    assert collect_by_id(report, "text_crc32", "law", "grown_shard") == expected


@pytest.mark.parametrize("copies", [0, 2_500])
def test_sharding_is_optimal_when_most_cells_are_not_expanded(
    spark, monkeypatch, copies
):
    monkeypatch.setattr(sharding, "SMALL_CELL_ROWS", 4)
    monkeypatch.setattr(sharding, "MARGIN_ROWS", 1)
    rng = random.Random(1)
    docs = documents(
        spark,
        [f"{n} " * rng.randint(1, 30) for n in range(5_000)] + ["hot " * 15] * copies,
    )
    assert_optimal_sharding(assign_shards(docs, 7), collect_texts_by_id(docs), 7)


@pytest.mark.parametrize("shards", [1, 40])
def test_handles_edge_case_texts_and_empty_input(awkward, no_documents, shards):
    assert_optimal_sharding(
        assign_shards(awkward, shards), collect_texts_by_id(awkward), shards
    )
    assert assign_shards(no_documents, shards).collect() == []


def test_write_shards_preserves_all_rows(spark, tmp_path):
    docs = documents(spark, ["a", "a", "b", None, "c"], [1, 1, None, 2, 3])
    write_shards(docs, 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(written_df.select("doc_id", "text", "key").collect()) == Counter(
        docs.select("doc_id", "text", "key").collect()
    )
    assert len(set(written_df.select("shard", "slot").collect())) == 5
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
