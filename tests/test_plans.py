"""Test physical plans for performance regressions that small datasets would not reveal."""

import re

import pytest

from tapeline.plans import archive, charts, files, market, trend
from tapeline.storage.tables import Table


@pytest.fixture
def plan_of(spark, data_root, capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")

    def explain(query):
        query(spark, f"{data_root}/sf0.001").explain()
        return capsys.readouterr().out

    return explain


def test_advice_pushes_down_filters_prunes_columns_and_shuffles_only_bars(plan_of):
    plan = plan_of(trend.advice_signals)
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,event_time:timestamp,last_price:double>"
        in plan
    )
    assert "Not(EqualTo(symbol,))" in plan and "LessThan(last_price,Infinity)" in plan
    assert plan.count("Exchange") == 2 and "SortAggregate" not in plan
    assert (
        plan.index("MapInArrow")
        < plan.index("Exchange")
        < plan.rindex("Exchange")
        < plan.index("partial_max_by")
    )


def test_sliding_windows_explode_panes_instead_of_ticks(plan_of):
    plan = plan_of(trend.sliding_trend)
    assert plan.count("Exchange") == 2
    assert plan.index("Generate") < plan.index("Exchange")


def test_late_ticks_are_shuffled_once_and_sorted_per_range_bucket(plan_of):
    plan = plan_of(archive.late_ticks)
    assert (
        plan.count("Exchange")
        == plan.count("FileScan")
        == plan.count("windowspecdefinition(_slice")
        == 1
    )
    assert "Join" not in plan and "SinglePartition" not in plan


def assert_ticks_use_hash_aggregate(plan):
    """Assert that ticks are hash-aggregated. Plans print root first, so the last aggregate consumes the ticks."""
    assert re.findall(r"\w+Aggregate", plan)[-1] == "HashAggregate"


@pytest.mark.parametrize(
    "query",
    [charts.chart_candles, market.daily_top_movers, archive.close_order_conflicts],
)
def test_trade_order_aggregation_does_not_sort_ticks(plan_of, query):
    assert_ticks_use_hash_aggregate(plan_of(query))


@pytest.mark.parametrize("query", [files.csv_to_advice_job, files.file_breakout_job])
def test_file_order_aggregation_does_not_sort_ticks(
    spark, data_root, monkeypatch, capsys, query
):
    monkeypatch.setattr(
        Table, "replace", lambda table, df: "ema_38" in df.columns and df.explain()
    )
    query(spark, f"{data_root}/sf0.001")
    assert_ticks_use_hash_aggregate(capsys.readouterr().out)


def test_top_movers_applies_partial_window_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of(market.daily_top_movers)
