"""The insults and obfuscated spellings in this file are synthetic test data."""

from collections import Counter

import pytest

from tapeline.llm.queries import read_corpus_table, toxicity
from tapeline.llm.toxicity import (
    SEED_LEXICON,
    Lexicon,
    fit_lexicon,
    normalize_words,
    score_toxicity,
)
from tests.llm.samples import collect_by_id, documents, generate_text


@pytest.mark.parametrize(
    "text, words",
    [
        ("You 1D10T!", ["you", "idiot"]),
        ("m\u043er\u03bfn ＳＣＵＭ", ["moron", "scum"]),
        ("stu\u200bpid $cum tr@sh$$$", ["stupid", "scum", "trash"]),
        ("año 1455, $5", ["año", "1455", "5"]),
    ],
)
def test_normalizes_obfuscated_words(text, words):
    assert normalize_words(text) == words


def test_scoring_matches_whole_words_skips_exceptions_and_normalizes_by_length(spark):
    texts = [
        "You 1di0ts",
        "Empty the trash can.",
        "a trash can, you trash",
        "trashy scumble",
        "idiot " + generate_text(1, 900),
    ]
    predictions = collect_by_id(
        score_toxicity(documents(spark, texts, range(5))), "predicted", "terms"
    )
    assert predictions == {
        0: (1, ["idiot*"]),
        1: (0, []),
        2: (1, ["trash"]),
        3: (0, []),
        4: (0, ["idiot*"]),
    }


def test_detects_toxicity_at_end_of_long_text(spark):
    assert (
        score_toxicity(documents(spark, [generate_text(1, 50_000) + " moron" * 1_000]))
        .first()
        .predicted
        == 1
    )


@pytest.mark.parametrize("lexicon", [SEED_LEXICON, Lexicon({})])
def test_edge_case_texts_score_as_non_toxic(awkward, no_documents, lexicon):
    scores = score_toxicity(awkward.union(awkward), lexicon).select("score").collect()
    assert len(scores) == 2 * awkward.count() and all(
        0 < score < 0.01 for (score,) in scores
    )
    assert score_toxicity(no_documents, lexicon).collect() == []


def test_fit_lexicon_learns_toxic_terms_but_not_cooccurring_words(spark):
    texts = [
        f"{generate_text(seed, 60)} {'zorgle' if seed % 4 == 0 else ''}"
        for seed in range(80)
    ]
    docs = documents(spark, [*texts, texts[0], texts[0], None], range(83))
    label_rows = [(seed, int(seed % 4 == 0)) for seed in range(81)] + [
        (81, 1),
        (81, 0),
        (82, 1),
        (None, 1),
        (5, None),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    learned_weights = {
        term: w
        for term, w in fit_lexicon(docs, labels).weights.items()
        if term not in SEED_LEXICON.weights
    }
    assert {term for term, weight in learned_weights.items() if weight > 0.2} == {
        "zorgle",
        "zorgl*",
    }
    assert fit_lexicon(docs, labels.filter("toxic = 0")) == SEED_LEXICON


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        toxicity(spark, data_dir)
        .filter("held_out")
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, held_out_df.select("toxic", "predicted").collect())
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
