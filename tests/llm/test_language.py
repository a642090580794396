import numpy as np
import pytest
from pyspark.sql.functions import col

from tapeline.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tapeline.llm.queries import language_id, read_corpus_table
from tests.llm.samples import collect_by_id, documents, collect_texts_by_id

# Synthetic training sentences.
EXAMPLES = [
    (
        "en",
        "The weather was cold, and they walked through the town with their brother.",
    ),
    (
        "en",
        "What should we think of these things? Nothing that would change the world.",
    ),
    ("de", "Das Wetter war schlecht, und sie gingen mit ihrem Bruder durch die Stadt."),
    ("ru", "Погода была холодной, и они шли через город со своим братом."),
    ("ru", None),
    ("xx", "123"),
    (None, "Unlabelled words teach nothing."),
]


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(EXAMPLES, "lang string, text string")


@pytest.fixture(scope="module")
def model(examples):
    return fit_language_model(examples)


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = language_id(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out")
        .select(col("lang") == col("lang_pred"), "score")
        .collect()
    )
    assert 250 < len(held_out) < 420
    assert np.mean([is_correct for is_correct, _ in held_out]) > 0.99
    assert all(0.25 <= score <= 1 for _, score in held_out)


def test_model_is_independent_of_partitioning(examples, model):
    assert model.languages == ["de", "en", "ru"]
    assert np.array_equal(
        fit_language_model(examples.coalesce(1)).log_probabilities,
        model.log_probabilities,
    )


def test_prediction_uses_full_text(spark, model):
    texts = [
        "the weather " * 2_000 + "через город " * 40_000,
        "THROUGH THE TOWN",
        "durch die Stadt",
    ]
    predictions_df = identify_languages(documents(spark, texts, range(3)), model)
    assert collect_by_id(predictions_df, "lang_pred") == {
        0: ("ru",),
        1: ("en",),
        2: ("de",),
    }


def test_only_texts_without_letters_are_undetermined(awkward, model):
    for row in identify_languages(awkward, model).collect():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letters == (row.score > 0)


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = documents(
        spark,
        ["the town", "the town", "через город", "42", None, "日本語のテキスト"],
        [1, 1, None, 3, 4, 5],
    )
    assert filter_by_language(docs, model).collect() == docs.collect()[:3]
    assert (
        filter_by_language(docs, model, languages=["ru"]).collect()
        == docs.collect()[2:3]
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(
    spark, examples, no_documents
):
    empty_model = fit_language_model(examples.limit(0))
    docs = documents(spark, ["words", "42"], [1, 2])
    assert set(
        collect_by_id(
            identify_languages(docs, empty_model), "lang_pred", "score"
        ).values()
    ) == {("und", 0.0)}
    assert collect_texts_by_id(filter_by_language(docs, empty_model)) == {1: "words"}
    assert identify_languages(no_documents, empty_model).collect() == []


def test_rejects_too_many_labels(examples):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(examples, max_languages=2)
