"""Tests for message decoding and field parsing. The corrupted payloads are synthetic test data."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tapeline.functions.times import ingestion_time
from tapeline.operators.advisories import actionable_advisories, check_advisories
from tapeline.operators.charts import price_series
from tapeline.operators.ticks import parse_tick_messages
from tests.support import (
    MARKET_OPEN,
    time_after_open,
    make_df,
    make_messages_df,
    payload,
    collect_sorted_rows,
)

VALID_PAYLOAD = payload()
# Suffixes that attempt to break out of any JSON wrapper the parser adds around the payload.
JSON_INJECTION_SUFFIXES = [
    ",null]} junk",
    ',{}],"x":[1',
    ",{}]}",
    '],"items":[{}',
    "]}",
    ',{"ID":"x"}],"damaged":null,"x":[{}',
]
INVALID_PAYLOADS_BY_REASON = {
    "bad_json": [
        None,
        "",
        "{bad",
        "[1]",
        "null",
        "7",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} x",
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        *(VALID_PAYLOAD + suffix for suffix in JSON_INJECTION_SUFFIXES),
    ],
    "missing_id": [
        "{}",
        payload(""),
        payload(None),
        payload(without=["ID"]),
        VALID_PAYLOAD.replace('"ID"', '"id"'),
        payload("", price=""),
    ],
    "missing_sec_type": [
        payload(changes={"SecType": ""}),
        payload(without=["SecType", "Last"]),
    ],
    "missing_price": [
        payload(price=""),
        payload(price=None),
        payload(without=["Last", "Trading time"]),
    ],
    "bad_price": [
        payload(price=text)
        for text in (
            "abc",
            "1,5",
            " ",
            "nan",
            "inf",
            "1.5d",
            "1_0",
            "1e999",
            "0x10",
            ".",
            True,
        )
    ],
    "bad_time": [
        *(
            payload(changes={"Trading time": t})
            for t in ("", "09:00:01", "09:00:01.1234567", "24:00:00.000", "9:60:0.0")
        ),
        *(
            payload(changes={"Trading date": d})
            for d in (" ", "31-02-2021", "12-02-24", "01-01-0000", "12-02-2024\n")
        ),
        payload(without=["Trading time"]),
        payload(
            changes={"Trading date": "12-02-2024 09:00:00.000", "Trading time": " "}
        ),
    ],
}


def decode(spark, payloads, column):
    return [
        row[column]
        for row in parse_tick_messages(make_messages_df(spark, payloads))
        .orderBy("msg_offset")
        .collect()
    ]


@pytest.mark.parametrize("reason", INVALID_PAYLOADS_BY_REASON)
def test_rejects_message_with_first_matching_reason(spark, reason):
    assert decode(spark, INVALID_PAYLOADS_BY_REASON[reason], "reason") == [
        reason
    ] * len(INVALID_PAYLOADS_BY_REASON[reason])


def test_parses_supported_price_formats(spark):
    prices = {
        "0": 0.0,
        0: 0.0,
        "-1.5": -1.5,
        " 1.5\t": 1.5,
        "1e2": 100.0,
        ".5": 0.5,
        "+5.": 5.0,
        12.25: 12.25,
    }
    assert decode(
        spark, [payload(price=text) for text in prices], "last_price"
    ) == list(prices.values())


def test_truncates_event_time_to_milliseconds(spark):
    times = {"09:00:01.5": 1.5, "9:0:1.123999": 1.123, " 09:00:02.000 ": 2}
    decoded = decode(
        spark, [payload(changes={"Trading time": text}) for text in times], "event_time"
    )
    assert decoded == [time_after_open(seconds=seconds) for seconds in times.values()]


def test_trading_date_falls_back_to_message_date(spark):
    date_override = {"Date": "1-3-2024"}
    payloads = [
        payload(changes={**date_override, "Trading date": ""}),
        payload(changes=date_override, without=["Trading date"]),
        payload(changes=date_override),
    ]
    assert decode(spark, payloads, "timestamp_str") == ["1-3-2024 09:00:00.000"] * 2 + [
        "12-02-2024 09:00:00.000"
    ]
    assert decode(spark, payloads, "event_time") == [datetime(2024, 3, 1, 9)] * 2 + [
        MARKET_OPEN
    ]


def test_price_series_matches_unicode_escaped_symbol(spark):
    messages = make_messages_df(
        spark,
        [
            VALID_PAYLOAD,
            VALID_PAYLOAD.replace("AAA", "\\u0041AA"),
            payload("BAAA.FR"),
            payload("aaa.fr"),
        ],
    )
    assert collect_sorted_rows(price_series(messages, "AAA.FR"), "seq") == [(1,), (2,)]


def test_advisory_parsing_coerces_string_fields_but_not_numeric_fields(spark):
    mistyped_advisory = {
        "symbol": 5,
        "window_start": [1],
        "advice": "Buy",
        "ema_38": "1.5",
        "ema_100": 2,
        "advice_timestamp": 1.5,
    }
    messages = make_messages_df(spark, [json.dumps(mistyped_advisory)])
    assert collect_sorted_rows(check_advisories(messages), *mistyped_advisory) == [
        ("5", "[1]", "Buy", None, 2.0, None)
    ]
    assert actionable_advisories(messages).isEmpty()


def test_ingestion_time_falls_back_to_clock(spark):
    arrivals = make_df(
        spark,
        [(1, "2024-02-12T09:00:01.5"), (2, "soon"), (3, None)],
        "n int, arrival string",
    )
    result_df = arrivals.select(
        "n", ingestion_time("arrival", clock=lit(time_after_open(7)))
    )
    assert collect_sorted_rows(result_df) == [
        (1, time_after_open(seconds=1.5)),
        (2, time_after_open(7)),
        (3, time_after_open(7)),
    ]
