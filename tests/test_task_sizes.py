"""Test that sliding windows scale to more symbols by adding tasks of bounded size. Uses synthetic ticks."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tapeline.operators import bars
from tapeline.operators.bars import FIVE_MINUTES_SLIDING
from tapeline.operators.trend import compute_tick_trend
from tapeline.streaming.closing import BarAggregator, TrendRule, TrendTracker
from tests.support import time_after_open, collect_sorted_rows, make_ticks_df

PARTS_PER_TASK = 1000


def make_market_data(spark, num_symbols):
    """Generate two ticks (seven sliding bars) per symbol, plus a final tick that closes all their windows."""
    trades = [
        (f"S{n}.FR", time_after_open(minute), float(n + minute))
        for minute in (0, 2)
        for n in range(num_symbols)
    ]
    return make_ticks_df(spark, [*trades, ("LAST.FR", time_after_open(60), 1.0)])


def archive_trend(ticks, state_dir):
    return compute_tick_trend(ticks, FIVE_MINUTES_SLIDING)


def live_bars(ticks, state_dir):
    return BarAggregator(
        ticks.sparkSession, state_dir, FIVE_MINUTES_SLIDING, timedelta(0)
    ).advance(ticks, "first")


@pytest.mark.parametrize("slide", [archive_trend, live_bars])
def test_sliding_bar_partition_size_is_bounded_without_changing_results(
    spark, monkeypatch, tmp_path, slide
):
    num_symbols = 400 * max(spark.sparkContext.defaultParallelism, 8)
    ticks = make_market_data(spark, num_symbols)
    expected = collect_sorted_rows(slide(ticks, f"{tmp_path}/few"))
    assert sum(row[0] != "LAST.FR" for row in expected) == 7 * num_symbols

    monkeypatch.setattr(bars, "PARTS_PER_TASK", PARTS_PER_TASK, raising=False)
    repartitioned_df = slide(ticks, f"{tmp_path}/many")
    max_partition_rows = (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows <= 1.5 * PARTS_PER_TASK
    assert collect_sorted_rows(repartitioned_df) == expected


def test_tick_density_does_not_increase_partition_count(spark, monkeypatch):
    monkeypatch.setattr(bars, "PARTS_PER_TASK", PARTS_PER_TASK, raising=False)
    ticks = make_ticks_df(
        spark,
        [("A.FR", time_after_open(n % 10), 1.0) for n in range(5 * PARTS_PER_TASK)],
    )
    assert compute_tick_trend(ticks, FIVE_MINUTES_SLIDING).rdd.getNumPartitions() == 1


@pytest.mark.parametrize("extra_partitions", [0, 1])
def test_repartitioned_bars_resume_from_saved_ema_state(
    spark, monkeypatch, set_conf, tmp_path, extra_partitions
):
    """Spark unions bars and state without a shuffle if their partition counts match, and shuffles otherwise."""
    set_conf(
        "spark.sql.shuffle.partitions",
        str(spark.sparkContext.defaultParallelism + extra_partitions),
    )
    ticks = make_market_data(spark, 50)
    columns = ["symbol", "window_start", "ema_38", "ema_100", "advice"]
    expected = collect_sorted_rows(
        compute_tick_trend(ticks, FIVE_MINUTES_SLIDING).filter("symbol != 'LAST.FR'"),
        *columns,
    )

    monkeypatch.setattr(bars, "PARTS_PER_TASK", 400, raising=False)
    tracker = TrendTracker(spark, str(tmp_path), TrendRule(FIVE_MINUTES_SLIDING))
    first_batch = collect_sorted_rows(
        tracker.advance(ticks.filter("symbol != 'LAST.FR'"), "first"), *columns
    )
    second_batch = collect_sorted_rows(
        tracker.advance(ticks.filter("symbol = 'LAST.FR'"), "second"), *columns
    )
    assert (
        first_batch and second_batch and sorted(first_batch + second_batch) == expected
    )
