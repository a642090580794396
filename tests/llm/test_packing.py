import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeline.llm.packing import power_of_two_lengths, bucket_chunks, tokenize_and_chunk
from tapeline.llm.queries import TOKENIZER_FILE, packed_sequences
from tapeline.llm.tokens import Encoder, is_wordwise, pack_ids
from tests.llm.samples import documents, collect_texts_by_id

EDGE_CASE_FRAGMENTS = [
    *"aJjİΣß's.,!<=19 \t\n\v\x1c\x85\x00é日😀\u00a0\u0301\u030c\u0338",
    "'ll",
    "n't",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def encoders(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / TOKENIZER_FILE).read_text()
    assert is_wordwise(tokenizer_json)
    return Encoder(tokenizer_json, wordwise=True), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_power_of_two_lengths():
    assert power_of_two_lengths(1, 2048) == [1]
    assert power_of_two_lengths(2048, 2048) == [2048]
    assert power_of_two_lengths(4096 + 1024 + 5, 2048) == [2048, 2048, 1024, 4, 1]


def test_report_covers_each_token_exactly_once(
    spark, corpus_dir, corpus_texts, encoders
):
    rows = sorted(packed_sequences(spark, corpus_dir).collect())
    expected = []
    for doc_id, text in sorted(corpus_texts.items()):
        token_ids = encoders[1].encode(text, add_special_tokens=False).ids + [1]
        start = 0
        for length in power_of_two_lengths(len(token_ids), 2048):
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(pack_ids(token_ids[start : start + length])),
                    len(token_ids),
                )
            )
            start += length
    assert [row[:5] for row in rows] == expected
    rows.sort(key=lambda row: row.sequence_id)
    assert [(row.sequence_id, row.offset) for row in rows] == [
        (i, 0) for i in range(len(rows))
    ]
    assert [row.length for row in rows] == sorted(row.length for row in rows)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_cases_round_trip_in_full_batches(awkward, tokenizer_dir, name):
    path = str(tokenizer_dir / name)
    token_ids_by_doc = defaultdict(bytes)
    batch_sizes = Counter()
    for row in sorted(
        bucket_chunks(
            tokenize_and_chunk(awkward, path, end_id=7, max_length=64), batch_tokens=128
        ).collect()
    ):
        token_ids_by_doc[row.doc_id] += row.ids
        batch_sizes[row.length, row.batch] += row.length
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in collect_texts_by_id(awkward).items():
        assert token_ids_by_doc[doc_id] == pack_ids(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        )
    assert all(
        num_tokens == 128 or (length, batch + 1) not in batch_sizes
        for (length, batch), num_tokens in batch_sizes.items()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(
    spark, no_documents, tokenizer_dir
):
    path = str(tokenizer_dir / TOKENIZER_FILE)
    packed_df = bucket_chunks(
        tokenize_and_chunk(
            documents(spark, ["a", "a", None], [1, 1, None]), path, end_id=1
        )
    )
    assert sorted(packed_df.select("sequence_id", "doc_id", "length").collect()) == [
        (0, None, 1),
        (1, 1, 2),
        (2, 1, 2),
    ]
    assert (
        bucket_chunks(tokenize_and_chunk(no_documents, path, end_id=1)).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_chunk(no_documents, path, end_id=1, max_length=2000)
