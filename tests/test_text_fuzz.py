"""Fuzz the text parsers against Python's standard library using thousands of randomly mutated synthetic inputs."""

import csv
import io
import json
import math
import random
import re
from datetime import datetime

from tapeline.functions.feed_text import parse_price, parse_timestamp
from tapeline.functions.records import (
    parse_csv_fields,
    struct_type_ddl,
    with_json_object,
)
from tests.support import make_df

NUM_FUZZ_CASES = 5000


def mutate_texts(seed_texts, alphabet):
    """Return distinct variants of the seed texts, each with up to three characters inserted, replaced or removed."""
    rng, texts = random.Random(0), set()
    for _ in range(NUM_FUZZ_CASES):
        text = rng.choice(seed_texts)
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        texts.add(text)
    return sorted(texts)


def make_texts_df(spark, texts):
    return make_df(spark, [(text,) for text in texts], "text string")


def assert_matches_reference(actual_df, reference_parser):
    def parse_or_none(text):
        try:
            return reference_parser(text)
        except ValueError:
            return None

    rows = actual_df.collect()
    assert [(text, value) for text, value in rows if value != parse_or_none(text)] == []
    assert sum(value is not None for _, value in rows) > 100


def test_price_parsing_matches_reference(spark):
    def parse_reference_price(text):
        return float(text) if "_" not in text and math.isfinite(float(text)) else None

    texts = mutate_texts(
        ["12.34", "-1e-3", "+.5E+30", " 7 ", "nan", "Infinity"],
        "0123456789.+-eEdfx_, \t\n",
    )
    assert_matches_reference(
        make_texts_df(spark, texts).select("text", parse_price("text")),
        parse_reference_price,
    )


def test_timestamp_parsing_matches_reference(spark):
    def parse_reference_timestamp(text):
        date, time = re.split(" +", text.strip(" "))
        parsed = datetime.strptime(f"{date} {time}", "%d-%m-%Y %H:%M:%S.%f")
        return parsed.replace(microsecond=parsed.microsecond // 1000 * 1000)

    texts = mutate_texts(
        [
            "29-02-2024 23:59:59.999999",
            "1-2-1969 3:4:5.6789",
            "30-10-2021 09:00:00.000",
        ],
        "0123456789-:. +",
    )
    assert_matches_reference(
        make_texts_df(spark, texts).select("text", parse_timestamp("text")),
        parse_reference_timestamp,
    )


def test_json_object_detection_matches_reference(spark):
    def is_json_object(text):
        return isinstance(json.loads(text), dict) or None

    seed_texts = [
        '{"a": "x\\n", "b": -1.5e3, "c": [1, {"d": null}], "e": true}',
        '{"z": "y", "a": 0}',
        "{}",
    ]
    texts_df = make_texts_df(spark, mutate_texts(seed_texts, "{}[]:,\"'\\ \t\n0a.-/"))
    for data_type in (
        struct_type_ddl("ab", "string"),
        struct_type_ddl("ab", "variant"),
        "map<string, string>",
    ):
        parsed_df = with_json_object(texts_df, "object", data_type, "text")
        assert_matches_reference(
            parsed_df.selectExpr("text", "nullif(object IS NOT NULL, false)"),
            is_json_object,
        )


def test_csv_parsing_matches_reference(spark):
    rng, csv_buffer = random.Random(0), io.StringIO()
    for _ in range(NUM_FUZZ_CASES):
        fields = [
            "".join(rng.choices('a,"\\ é', k=rng.randrange(4)))
            for _ in range(rng.randrange(1, 5))
        ]
        csv.writer(
            csv_buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
    lines_df = make_texts_df(spark, csv_buffer.getvalue().splitlines())
    assert_matches_reference(
        lines_df.select("text", parse_csv_fields("text")),
        lambda line: next(csv.reader([line])),
    )
