"""Test the portfolio backtest against a sequential reference implementation."""

from itertools import groupby

import pytest

from tapeline.operators.portfolio import PortfolioRules, backtest_portfolio
from tapeline.operators.ticks import filter_tradable_ticks
from tapeline.operators.trend import compute_tick_trend
from tapeline.sources.tables import read_table
from tapeline.storage.scratch import materialize
from tests.support import collect_sorted_rows, make_ticks_from_closes


def simulate_portfolio(trend, rules):
    """Simulate trading bar by bar and return each day's open position count, cash and equity."""
    cash, positions, latest_bars, daily_snapshots = rules.cash, {}, {}, {}
    for window_start, bars in groupby(
        trend.orderBy("window_start").collect(), key=lambda bar: bar.window_start
    ):
        bars = {bar.symbol: bar for bar in bars}
        signals = [
            latest_bars[symbol]
            for symbol in bars
            if symbol in latest_bars and latest_bars[symbol].advice
        ]
        latest_bars |= bars
        for signal in sorted(
            signals,
            key=lambda bar: (
                bar.advice == "Buy",
                -bar.ema_38 / bar.ema_100,
                bar.symbol,
            ),
        ):
            price = bars[signal.symbol].close_price
            allocation = min(
                cash,
                rules.max_share
                * (cash + sum(cost_basis for _, cost_basis in positions.values())),
            )
            if signal.advice == "Sell" and signal.symbol in positions:
                cash += positions.pop(signal.symbol)[0] * price * (1 - rules.cost_rate)
            elif (
                signal.advice == "Buy"
                and len(positions) < rules.max_positions
                and allocation > 0
            ):
                positions[signal.symbol] = (
                    allocation / (price * (1 + rules.cost_rate)),
                    allocation,
                )
                cash -= allocation
        market_value = sum(
            shares * latest_bars[symbol].close_price
            for symbol, (shares, _) in positions.items()
        )
        daily_snapshots[window_start.date()] = len(positions), cash, cash + market_value
    return daily_snapshots


@pytest.fixture(scope="module")
def trend(spark, data_dir):
    return materialize(
        compute_tick_trend(filter_tradable_ticks(read_table(spark, data_dir, "ticks")))
    )


@pytest.mark.parametrize(
    "rules",
    [
        PortfolioRules(),
        PortfolioRules(max_positions=2, max_share=0.3),
        PortfolioRules(max_share=0.4, cost_rate=0.01),
    ],
    ids=["default", "short of places", "short of cash"],
)
def test_backtest_matches_reference_simulation(trend, rules):
    expected = simulate_portfolio(trend, rules)
    daily_rows = collect_sorted_rows(
        backtest_portfolio(trend, rules),
        "trade_date",
        "open_positions",
        "cash",
        "equity",
    )
    assert [day for day, *_ in daily_rows] == list(expected)
    for day, *snapshot in daily_rows:
        assert snapshot == pytest.approx(expected[day], rel=1e-9, abs=1e-4)
        assert snapshot[1] >= 0


def test_trade_fills_on_next_bar_with_entry_and_exit_costs(spark):
    trend = compute_tick_trend(
        make_ticks_from_closes(
            spark, {"A": [100.0, 110.0, 100.0, 50.0, 80.0], "LONE": [1.0]}
        )
    )
    [snapshot] = backtest_portfolio(
        trend, PortfolioRules(cash=1010, max_share=1, cost_rate=0.01)
    ).collect()
    assert (snapshot.buy_count, snapshot.sell_count, snapshot.open_positions) == (
        1,
        1,
        0,
    )
    assert (snapshot.costs, snapshot.equity, snapshot.drawdown) == pytest.approx(
        (18, 792, 218 / 1010)
    )
