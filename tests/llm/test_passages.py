import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tapeline.llm import passages
from tapeline.llm.frames import to_utf8_bytes
from tapeline.llm.multikey import multikey_ranks
from tapeline.llm.passages import strip_duplicate_spans, remove_duplicate_passages
from tapeline.llm.queries import repeated_passages
from tapeline.llm.suffixes import SuffixLayout
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    collect_texts_by_id,
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3), min_size=1, max_size=60
    )
)
def test_multikey_quicksort_ranks_match_builtin_sort(rows):
    sort_keys = np.array(rows, np.uint64)
    expected = [sorted(rows).index(row) for row in rows]
    assert multikey_ranks(sort_keys).tolist() == expected
    assert (
        multikey_ranks(
            sort_keys[:, 1:], within=multikey_ranks(sort_keys[:, :1])
        ).tolist()
        == expected
    )


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = {}
    for doc_id, (spans, remaining_bytes) in brute_force.remove_repeated_spans(
        corpus_texts
    ).items():
        n_bytes = len(corpus_texts[doc_id].encode())
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
    assert (
        collect_by_id(
            repeated_passages(spark, corpus_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def assert_equal_to_brute_force(docs, min_length=50, **options):
    result_df = strip_duplicate_spans(docs, min_length=min_length, **options).select(
        "doc.doc_id", "spans", "kept_bytes"
    )
    assert collect_by_id(
        result_df, "spans", "kept_bytes"
    ) == brute_force.remove_repeated_spans(collect_texts_by_id(docs), min_length)


def test_edge_cases_match_brute_force(awkward):
    assert_equal_to_brute_force(awkward, bucket_suffixes=2**15)


@pytest.mark.parametrize("min_length", [8, 50])
def test_substrings_spanning_multiple_buckets_match_brute_force(spark, min_length):
    rng = random.Random(5)
    passage = generate_text(5, 12)
    texts = [
        *(
            f"{generate_text(seed, 2)} {apply_random_edits(passage, seed, seed % 7 == 0)}"
            for seed in range(200)
        ),
        *("".join(rng.choices(["ab", "a" * 20, "b"], k=15)) for _ in range(20)),
        *("z" * size for size in (400, 49, 50, 300)),
        *(
            generate_text(6, 30).encode()[:size].decode(errors="ignore")
            for size in (49, 50, 51)
        ),
    ]
    assert_equal_to_brute_force(
        documents(spark, texts), min_length, bucket_suffixes=64, waves=2
    )


def test_duplicate_texts_do_not_skew_buckets(spark):
    texts_df = documents(spark, [generate_text(1, 9)] * 3_000 + ["a" * 20_000]).select(
        "doc_id", to_utf8_bytes("text").alias("text")
    )
    layout = SuffixLayout(50)
    splitters_df = passages._sample_splitters(texts_df, layout, 1_024)
    suffixes_df = passages._partition_suffixes(
        texts_df, splitters_df, layout, range(0, splitters_df.count(), 4)
    )
    bucket_sizes = suffixes_df.groupBy("part").agg(F.sum(length("content"))).collect()
    assert max(size for _, size in bucket_sizes) < 2 * 1_024 * layout.bundle.itemsize


def test_removal_produces_valid_utf8_and_preserves_other_columns(spark, no_documents):
    shared = "0123456789" * 6
    rows = [
        (1, f"{shared}é"),
        (1, f"{shared}é"),
        (2, f"new {shared}è end"),
        (3, shared),
        (4, None),
        (None, shared),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    cleaned_df = remove_duplicate_passages(docs)
    assert (
        cleaned_df.columns == docs.columns
        and cleaned_df.filter("spans = 'mine' and doc = 'mine'").count() == 4
    )
    assert collect_texts_by_id(cleaned_df) == {
        1: f"{shared}é",
        2: "new  end",
        4: None,
        None: shared,
    }
    assert remove_duplicate_passages(no_documents).collect() == []
