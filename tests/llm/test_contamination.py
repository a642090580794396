from hashlib import sha256

import pytest

from tapeline.llm.contamination import drop_contaminated, find_contamination
from tapeline.llm.queries import benchmark_contamination, read_corpus_table
from tests.llm import brute_force
from tests.llm.samples import (
    collect_by_id,
    documents,
    generate_text,
    collect_texts_by_id,
)

BENCHMARK_ITEMS = [
    (10, generate_text(1, 25).upper()),
    (9, generate_text(1, 14)),
    (2, "one, two"),
    (3, None),
    (4, "?!"),
    (5, "la " * 20),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    items = read_corpus_table(spark, corpus_dir, "benchmark").collect()
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, item_ids) in brute_force.compute_contamination(
            corpus_texts, items
        ).items()
    }
    report_df = benchmark_contamination(spark, corpus_dir)
    assert (
        collect_by_id(
            report_df, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
        )
        == expected
    )
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("automaton_bytes", [2**22, 700])
def test_edge_cases_match_brute_force_with_single_or_multiple_automata(
    spark, awkward, automaton_bytes
):
    result_df = find_contamination(
        awkward, make_benchmark_df(spark), automaton_bytes=automaton_bytes
    ).select("doc.doc_id", "*")
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.compute_contamination(
        collect_texts_by_id(awkward), BENCHMARK_ITEMS
    )


def test_span_offsets_refer_to_original_text(spark):
    text = "Café — naïve:  WHAT is\n2+2?   Four!! And so on, what is 2 2 four"
    benchmark_df = spark.createDataFrame(
        [(None, "What is 2 + 2?", "four")],
        "item_id long, question string, answer string",
    )
    result = find_contamination(
        documents(spark, [text]), benchmark_df, fields=["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "WHAT is\n2+2?   Four",
        "what is 2 2 four",
    ]
    assert result.item_ids == []


def test_filter_drops_at_five_percent_threshold_and_preserves_other_rows(
    spark, no_documents
):
    texts = [
        f"one two {generate_text(7, 39)}",
        "none twofold",
        "none twofold",
        None,
        f"one two {generate_text(7, 38)}",
    ]
    docs = documents(spark, texts, [None, 1, 1, 2, 3])
    assert (
        drop_contaminated(docs, make_benchmark_df(spark)).collect()
        == docs.collect()[:4]
    )
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 5
    assert drop_contaminated(no_documents, make_benchmark_df(spark)).collect() == []
