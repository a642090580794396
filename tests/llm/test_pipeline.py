import pytest

import corpus_pipeline
from tapeline.llm.queries import build_token_chunks
from tapeline.storage.scratch import materialize
from tests.llm.samples import (
    documents,
    apply_random_edits,
    generate_text,
    collect_texts_by_id,
)

PASSAGE = generate_text(50, 60)
QUESTION = generate_text(51, 30)
ROWS = [
    (1, generate_text(1, 300)),
    (1, generate_text(1, 300)),
    (2, generate_text(1, 300)),
    (3, apply_random_edits(generate_text(1, 300), 1, 2)),
    (4, f"{generate_text(4, 200)}:{PASSAGE}"),
    (5, f"{generate_text(5, 200)};{PASSAGE}"),
    (6, f"{generate_text(6, 100)} {QUESTION}"),
    (7, None),
    (8, ""),
    (9, "1234 5678"),
    (10, generate_text(10, 45_000)),
    (None, generate_text(11, 40)),
]


def make_corpus_df(spark, rows):
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    return docs.selectExpr(
        "*", "if(doc_id % 2 = 0, 'xx', null) as lang", "bigint(length(text)) as n_chars"
    )


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content(spark, folder):
    original_docs = docs = make_corpus_df(spark, ROWS)
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6, 10],
        [1, 4, 5, 6, 10],
        [1, 4, 5, 6, 10],
        [1, 4, 5, 10],
    ]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == original_docs.dtypes
        assert [
            row.doc_id for row in docs.select("doc_id").orderBy("doc_id").collect()
        ] == [None, *expected_ids]
    expected_texts = {doc_id: dict(ROWS)[doc_id] for doc_id in (None, 1, 4, 10)} | {
        5: f"{generate_text(5, 200)};"
    }
    assert collect_texts_by_id(docs) == expected_texts
    assert (
        docs.filter(
            "n_chars = length(text) and kept = 'mine' and score = 'mine' and spans = 'mine'"
        ).count()
        == 5
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    columns = ["doc_id", "start", "ids"]
    assert set(packed_df.select(columns).collect()) == set(
        build_token_chunks(docs).select(columns).collect()
    )


@pytest.mark.parametrize("rows, kept", [(ROWS[:10], {1, 4, 5}), ([], set())])
def test_pipeline_end_to_end(spark, folder, rows, kept):
    make_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == kept
