from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import near_duplicates as operator
from tapeline.llm.minhash import SYMBOL_DTYPE, HammingIndex, shingle_sets
from tapeline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_components,
)
from tapeline.llm.queries import near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_texts,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    collect_texts_by_id,
)

RESULT_COLUMNS = ["n_shingles", "component_id", "kept"]


@settings(deadline=None)
@given(
    st.sampled_from([HammingIndex(), HammingIndex(4, 6, 2), HammingIndex(7, 3, 0)]),
    st.integers(0, 2**32),
)
def test_signatures_within_hamming_radius_share_a_key(index, seed):
    rng = np.random.default_rng(seed)
    # Worst case: all chunks except one have one more mismatch than the index enumerates.
    error_mask = rng.permuted(
        np.tile(np.arange(index.symbols) <= index.errors, (index.chunks, 1)), axis=1
    ).ravel()
    signature = rng.integers(0, 2**16, index.length, SYMBOL_DTYPE)
    far_signature = signature ^ error_mask
    error_mask[rng.choice(np.flatnonzero(error_mask))] = False
    assert error_mask.sum() == index.radius
    base_keys, near_keys, far_keys = map(
        set, index.keys(np.array([signature, signature ^ error_mask, far_signature]))
    )
    assert base_keys & near_keys and not base_keys & far_keys


def test_signatures_estimate_similarity():
    texts = [
        text
        for seed in range(200)
        for text in (
            generate_text(seed, 94),
            generate_text(seed, 84) + " " + generate_text(-seed - 1, 10),
        )
    ]
    signatures = HammingIndex().signatures(
        shingle_sets([text.encode() for text in texts], 5)
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(
        20, abs=1
    ) and distances.std() == pytest.approx(4, abs=0.7)
    assert HammingIndex().miss_chance(0.8) < 4e-6


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert collect_by_id(
        near_duplicates(spark, corpus_dir), *RESULT_COLUMNS
    ) == brute_force.find_connected_components(corpus_texts, 4)


@pytest.mark.parametrize("slice_shingles", [2**17, 1_000])
def test_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, slice_shingles
):
    monkeypatch.setattr(operator, "WIDENING", 8)
    base_text = generate_text(10, 120)
    boilerplate = generate_text(11, 70)
    chain_words = generate_text(12, 400).split()
    texts = [
        *make_edge_case_texts(),
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(150)),
        *(
            f"{boilerplate} {generate_text(100 + seed // 2, 6 + seed % 40)}"
            for seed in range(80)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(generate_text(13, num_words) for num_words in (84, 104, 130)),
    ]
    docs = documents(spark, texts)
    components_df = near_duplicate_components(docs, slice_shingles=slice_shingles)
    assert collect_by_id(
        components_df, *RESULT_COLUMNS
    ) == brute_force.find_connected_components(collect_texts_by_id(docs), 5)


def test_large_clusters_and_shared_boilerplate_require_few_probes(spark, monkeypatch):
    original_link = operator._link
    probe_counts = Counter()

    def count_probes(residents, similarity, visitors=None):
        probe_counts.update(
            []
            if visitors is None
            else [row.doc_id for row in visitors.select("doc_id").collect()]
        )
        return original_link(residents, similarity, visitors)

    monkeypatch.setattr(operator, "_link", count_probes)
    base_text = generate_text(20, 100)
    boilerplate = generate_text(21, 70)
    cluster_texts = [
        base_text,
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(600)),
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(1_000 + seed, 10 + seed % 30)}"
        for seed in range(400)
    ]
    docs = documents(spark, cluster_texts + boilerplate_texts, range(1_001))
    components_df = near_duplicate_components(docs, slice_shingles=5_000)
    assert collect_by_id(
        components_df, *RESULT_COLUMNS
    ) == brute_force.find_connected_components(collect_texts_by_id(docs), 5)
    assert probe_counts.total() < 0.1 * docs.count()


def test_filter_keeps_one_row_per_component_and_rows_with_null_ids(spark):
    text = generate_text(1, 200)
    docs = documents(
        spark,
        [text, text, text, apply_random_edits(text, 1, 1), "a", "b", None],
        [None, 1, 1, 2, 3, 3, 4],
    )
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        [docs.collect()[i] for i in (0, 1, 5, 6)], key=str
    )


def test_empty_input(no_documents):
    assert near_duplicate_components(no_documents).collect() == []


def test_rejects_index_with_insufficient_radius(no_documents):
    with pytest.raises(ValueError, match="radius"):
        near_duplicate_components(no_documents, SimilarityConfig(percent=60))
