import random

from tapeline.llm.queries import repetition_quality
from tapeline.llm.repetition import drop_repetitive, measure_repetition
from tests.llm import brute_force
from tests.llm.samples import (
    make_edge_case_texts,
    collect_by_id,
    documents,
    generate_text,
    collect_texts_by_id,
)


def assert_equal_to_brute_force(metrics_df, texts):
    rows = metrics_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force.compute_repetition_metrics(texts[row.doc_id])
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert_equal_to_brute_force(repetition_quality(spark, corpus_dir), corpus_texts)


def test_edge_case_and_random_texts_match_brute_force(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "bé ",
        "a\n",
        "<#> ",
        "\n",
        "longer-than-eight-bytes\t",
    ]
    docs = documents(
        spark,
        make_edge_case_texts()
        + ["".join(rng.choices(fragments, k=size)) for size in range(150)],
    )
    assert_equal_to_brute_force(measure_repetition(docs), collect_texts_by_id(docs))


def test_coverage_filter_drops_documents_that_pass_word_count_checks(
    spark, no_documents
):
    footer = "\nall-rights-reserved-by-the-made-up-publisher\n"
    texts = [
        generate_text(1, 80),
        footer.join(generate_text(seed, 8) for seed in range(6)),
        "too short",
    ]
    docs = documents(spark, texts, [None, 1, 2])
    flags_by_id = collect_by_id(measure_repetition(docs), "base_failed", "kept")
    assert flags_by_id == {None: (False, True), 1: (False, False), 2: (True, False)}
    assert drop_repetitive(docs.union(docs)).collect() == docs.collect()[:1] * 2
    assert measure_repetition(no_documents).collect() == []
