"""Portfolio backtest of the trading signals across all symbols, using a shared cash balance."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    to_date,
    unix_micros,
    when,
)

from tapeline.operators.backtest import with_position
from tapeline.operators.trend import BUY, DEFAULT_SPANS, SELL, Spans, symbol_window_spec
from tapeline.storage.scratch import materialize


@dataclass(frozen=True)
class PortfolioRules:
    """Starting cash, position limits and transaction costs for a backtest.

    ``max_share`` caps a new position at that fraction of the portfolio, with open positions valued at cost.
    ``cost_rate`` is charged on the value of every buy and sell.
    """

    cash: float = 1_000_000.0
    max_positions: int = 20
    max_share: float = 0.05
    cost_rate: float = 0.001


DEFAULT_RULES = PortfolioRules()


def backtest_portfolio(
    trend: DataFrame,
    rules: PortfolioRules = DEFAULT_RULES,
    spans: Spans = DEFAULT_SPANS,
) -> DataFrame:
    """Return end-of-day account balances for a strategy that enters on every affordable Buy and exits on the Sell.

    A signal is only known once its bar has closed, so orders are filled at the close of the symbol's next bar. When
    Buys compete for the remaining position slots, the higher fast/slow EMA ratio wins. Rejected orders are not queued.
    """
    fast, slow = (col(name) for name in spans.columns)
    lagged_signals = trend.withColumns(
        {
            "advice": lag("advice").over(symbol_window_spec()),
            "strength": lag(fast / slow).over(symbol_window_spec()),
        }
    )
    columns = [
        "symbol",
        "window_start",
        "close_price",
        "advice",
        "strength",
        "held",
        "trade_no",
    ]
    bars = materialize(with_position(lagged_signals).select(*columns))
    return _compute_daily_account(bars, fund_orders(_build_orders(bars), rules), rules)


def fund_orders(orders: DataFrame, rules: PortfolioRules) -> DataFrame:
    """Return the orders that the portfolio can fund, with their ``shares``.

    Available cash depends on every earlier purchase, so this step is sequential. Only the ``max_positions`` strongest
    orders in each time window can be filled, so filtering out the rest first does not change the result. It also
    bounds the row count by the date range, regardless of the number of symbols and ticks.
    """
    rank = row_number().over(
        Window.partitionBy("entry_at").orderBy(desc("strength"), "symbol")
    )
    candidates = orders.withColumn("rank", rank).filter(
        col("rank") <= rules.max_positions
    )
    sorted_orders = candidates.repartition(1).sortWithinPartitions("entry_at", "rank")
    return materialize(
        sorted_orders.mapInArrow(
            partial(_simulate_order_funding, rules=rules),
            "symbol string, trade_no bigint, shares double",
        )
    )


def _build_orders(bars: DataFrame) -> DataFrame:
    start_micros = unix_micros("window_start")
    is_sell = col("advice") == SELL
    return (
        bars.filter((col("advice") == BUY) | (is_sell & col("held")))
        .groupBy("symbol", "trade_no")
        .agg(
            F.min(start_micros).alias("entry_at"),
            min_by("close_price", start_micros).alias("entry_price"),
            min_by("strength", start_micros).alias("strength"),
            F.max(when(is_sell, start_micros)).alias("exit_at"),
            F.max(when(is_sell, col("close_price"))).alias("exit_price"),
        )
    )


def _simulate_order_funding(
    batches: Iterable[pa.RecordBatch], rules: PortfolioRules
) -> Iterator[pa.RecordBatch]:
    cash = rules.cash
    positions = []
    for batch in batches:
        funded_orders = []
        for order in batch.to_pylist():
            while positions and positions[0][0] <= order["entry_at"]:
                _, _, proceeds = heapq.heappop(positions)
                cash += proceeds * (1 - rules.cost_rate)
            allocation = min(
                cash,
                rules.max_share
                * (cash + sum(cost_basis for _, cost_basis, _ in positions)),
            )
            if len(positions) < rules.max_positions and allocation > 0:
                shares = allocation / (1 + rules.cost_rate) / order["entry_price"]
                cash -= allocation
                if order["exit_at"] is None:
                    heapq.heappush(positions, (float("inf"), allocation, 0.0))
                else:
                    heapq.heappush(
                        positions,
                        (order["exit_at"], allocation, shares * order["exit_price"]),
                    )
                funded_orders.append(
                    {
                        "symbol": order["symbol"],
                        "trade_no": order["trade_no"],
                        "shares": shares,
                    }
                )
        if funded_orders:
            yield pa.RecordBatch.from_pylist(funded_orders)


def _compute_daily_account(
    bars: DataFrame, funded_orders: DataFrame, rules: PortfolioRules
) -> DataFrame:
    """Aggregate trades and position values to one row per day, then compute running account totals."""
    bars = bars.withColumn("trade_date", to_date("window_start"))
    position_bars = (
        bars.filter(col("held") | (col("advice") == BUY))
        .join(funded_orders, ["symbol", "trade_no"])
        .withColumn("value", col("shares") * col("close_price"))
        .withColumn(
            "change", when(~col("held"), 1).when(col("advice") == SELL, -1).otherwise(0)
        )
    )
    daily_totals = (
        bars.select("trade_date", lit(True).alias("traded"))
        .unionByName(
            position_bars.select("trade_date", "change", "value"),
            allowMissingColumns=True,
        )
        .unionByName(
            _compute_daily_position_values(
                position_bars, bars.select(F.max("trade_date")).scalar()
            ),
            allowMissingColumns=True,
        )
        .groupBy("trade_date")
        .agg(
            count_if(col("change") > 0).alias("buy_count"),
            count_if(col("change") < 0).alias("sell_count"),
            F.sum(col("change") * col("value")).alias("invested"),
            F.sum(F.abs("change") * col("value") * rules.cost_rate).alias("costs"),
            F.sum("closing_value").alias("holdings"),
            bool_or("traded").alias("traded"),
        )
        .filter("traded")
        .fillna(0.0)
    )
    running_window = Window.orderBy("trade_date")
    # Clamp at zero: floating-point error can make a fully spent balance slightly negative.
    cash = greatest(
        rules.cash - F.sum(col("invested") + col("costs")).over(running_window),
        lit(0.0),
    )
    return (
        daily_totals.withColumn(
            "open_positions",
            F.sum(col("buy_count") - col("sell_count")).over(running_window),
        )
        .withColumn("cash", cash)
        .withColumn("equity", col("cash") + col("holdings"))
        .withColumn(
            "drawdown",
            1
            - col("equity")
            / greatest(lit(rules.cash), F.max("equity").over(running_window)),
        )
        .drop("invested", "traded")
    )


def _compute_daily_position_values(
    position_bars: DataFrame, last_date: Column
) -> DataFrame:
    """Return each open position's end-of-day value, forward-filled over days on which its symbol did not trade."""
    next_date = lead("trade_date").over(
        Window.partitionBy("symbol", "trade_no").orderBy("trade_date")
    )
    return (
        position_bars.groupBy("symbol", "trade_no", "trade_date")
        .agg(
            max_by("value", "window_start").alias("closing_value"),
            (F.min("change") < 0).alias("sold"),
        )
        .withColumn("through", coalesce(date_sub(next_date, 1), last_date))
        .filter(~col("sold"))
        .select(
            explode(sequence("trade_date", "through")).alias("trade_date"),
            "closing_value",
        )
    )
