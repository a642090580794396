"""Tests for price bars, exponential moving averages (EMAs) and trading signals."""

import time
from datetime import timedelta
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tapeline.operators.bars import (
    FIVE_MINUTES_SLIDING,
    Windows,
    build_bars,
    build_close_bars,
    trade_order,
)
from tapeline.operators.ema import scan_averages
from tapeline.operators.trend import (
    Spans,
    to_advice_records,
    compute_breakout_trend,
    continue_trend,
    get_final_state,
    drop_state_rows,
    compute_tick_trend,
)
from tests.support import (
    time_after_open,
    collect_sorted_rows,
    make_ticks_from_closes,
    make_ticks_df,
)

CLOSES = [100.0, 110.0, 80.0, 80.0, 150.0, 150.0]
EXPECTED_TREND = [
    (100.0, 100.0, None),
    (100.5128205128205, 100.19801980198021, "Buy"),
    (99.46088099934252, 99.79805901382218, "Sell"),
    (98.46288710194034, 99.40601824127125, None),
    (101.1058159685075, 100.40787926619659, "Buy"),
    (103.61321002140456, 101.38990145894518, None),
]


def collect_ordered_trend(trend):
    return [
        row[1:]
        for row in collect_sorted_rows(
            trend, "window_start", "ema_38", "ema_100", "advice"
        )
    ]


def test_emas_and_advice_match_known_values(spark):
    assert (
        collect_ordered_trend(
            compute_tick_trend(make_ticks_from_closes(spark, {"A.FR": CLOSES}))
        )
        == EXPECTED_TREND
    )


def test_trend_is_unaffected_by_time_gaps_and_other_symbols(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    trades = [
        (symbol, time_after_open(1440 * n * n), close + price_offset)
        for n, close in enumerate(CLOSES)
        for symbol, price_offset in [("A", 5), ("B", 0), ("C", 9)]
    ]
    assert (
        collect_ordered_trend(
            compute_tick_trend(make_ticks_df(spark, trades).repartition(5)).filter(
                "symbol = 'B'"
            )
        )
        == EXPECTED_TREND
    )


def test_floating_point_rounding_can_trigger_signal_on_flat_price(spark):
    assert collect_ordered_trend(
        compute_tick_trend(make_ticks_from_closes(spark, {"A.FR": [0.03, 0.03]}))
    )[1] == (0.029999999999999995, 0.03, "Sell")


def test_ema_spans_are_configurable(spark):
    trend = compute_tick_trend(
        make_ticks_from_closes(spark, {"A.FR": [8.0, 16.0]}), spans=Spans(1, 3)
    )
    assert collect_sorted_rows(trend, "ema_1", "ema_3", "advice") == [
        (8.0, 8.0, None),
        (16.0, 12.0, "Buy"),
    ]


def test_close_price_uses_arrival_order_unless_trade_order_is_specified(spark):
    ticks = make_ticks_df(
        spark,
        [
            ("A", time_after_open(2), 1.0),
            ("A", time_after_open(5), 9.0),
            ("A", time_after_open(4, 59.999), 2.0),
            ("A", time_after_open(0), 3.0),
        ],
    )
    columns = ["window_start", "first_price", "close_price"]
    assert collect_sorted_rows(build_bars(ticks), *columns) == [
        (time_after_open(0), 1.0, 3.0),
        (time_after_open(5), 9.0, 9.0),
    ]
    assert collect_sorted_rows(build_bars(ticks, order=trade_order()), *columns)[0] == (
        time_after_open(0),
        3.0,
        2.0,
    )


def test_tick_is_assigned_to_five_sliding_windows(spark):
    bars = build_close_bars(
        make_ticks_df(spark, [("A", time_after_open(0, 30), 1.0)]), FIVE_MINUTES_SLIDING
    )
    assert collect_sorted_rows(bars, "window_start", "window_end") == [
        (time_after_open(start), time_after_open(start + 5)) for start in range(-4, 1)
    ]


@pytest.mark.parametrize("size, slide", [(0, None), (5, 2), (5, 0), (5, 10)])
def test_window_config_rejects_invalid_size_or_slide(size, slide):
    with pytest.raises(ValueError):
        Windows(
            timedelta(minutes=size), None if slide is None else timedelta(minutes=slide)
        )


def test_breakout_emas_are_seeded_with_first_price(spark):
    ticks = make_ticks_df(
        spark,
        [
            ("A", time_after_open(0), 90.0),
            ("A", time_after_open(0, 1), 100.0),
            ("A", time_after_open(1), 95.0),
        ],
    ).withColumn("exchange", lit("FR"))
    first_bar, second_bar = (
        compute_breakout_trend(ticks).orderBy("window_start").collect()
    )
    assert (first_bar.ema_38, first_bar.ema_100, first_bar.breakout_type) == (
        90.0,
        90.0,
        None,
    )
    assert (
        second_bar.window_end - second_bar.window_start,
        second_bar.breakout_type,
    ) == (60_000, "Bullish Breakout")


def test_advice_records_timestamp_signals_and_use_sentinels_otherwise(spark):
    trend = compute_tick_trend(make_ticks_from_closes(spark, {"A.FR": CLOSES[:2]}))
    start_time = time.time()
    no_signal_row, signal_row = collect_sorted_rows(
        to_advice_records(trend),
        "window_start",
        "window_end",
        "advice",
        "advice_timestamp",
    )
    assert no_signal_row == ("2024-02-12 09:00:00", "2024-02-12 09:05:00", "", -1)
    assert int(start_time * 1000) <= signal_row[3] <= time.time() * 1000
    assert collect_sorted_rows(
        to_advice_records(trend, clock=lit(42)), "advice_timestamp"
    ) == [(-1,), (42,)]


def test_resuming_from_state_matches_uninterrupted_run(spark):
    ticks = make_ticks_from_closes(spark, {"A.FR": CLOSES, "IDLE.FR": [1.0]})
    state_df = get_final_state(
        compute_tick_trend(ticks.filter(col("event_time") < time_after_open(10)))
    )
    resumed_df = continue_trend(
        build_close_bars(ticks.filter(col("event_time") >= time_after_open(10))),
        state_df,
    )
    assert collect_ordered_trend(drop_state_rows(resumed_df)) == EXPECTED_TREND[2:]
    assert collect_sorted_rows(get_final_state(resumed_df)) == collect_sorted_rows(
        get_final_state(compute_tick_trend(ticks))
    )


@settings(deadline=None, database=None)
@given(
    bars=st.lists(
        st.tuples(st.sampled_from("ABC"), st.floats(-1e12, 1e12)), min_size=1
    ),
    batch_size=st.integers(1, 7),
    span=st.integers(1, 200),
)
def test_ema_scan_matches_formula_regardless_of_batch_boundaries(
    bars, batch_size, span
):
    bars.sort(key=lambda bar: bar[0])
    expected, alpha = [], 2 / (span + 1)
    for _, symbol_bars in groupby(bars, key=lambda bar: bar[0]):
        ema = prev_close = None
        for bar_no, (_, close) in enumerate(symbol_bars, 1):
            prev_ema = ema
            ema = close if ema is None else alpha * close + (1 - alpha) * ema
            expected.append((bar_no, prev_close, ema, prev_ema))
            prev_close = close

    input_table = pa.table(
        {
            "close_price": [bar[1] for bar in bars],
            "bar_no": [row[0] for row in expected],
        }
    )
    result_table = pa.Table.from_batches(
        scan_averages(input_table.to_batches(batch_size), {span: "close_price"})
    )
    assert [tuple(row.values())[1:] for row in result_table.to_pylist()] == expected
