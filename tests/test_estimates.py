"""Test approximate aggregations against exact counts and ranks."""

import numpy as np
import pytest

from tapeline.plans import estimates, monitors
from tapeline.plans import sql_parts as sql
from tests.support import connect, collect_sorted_rows


@pytest.fixture(params=["large sample", "odd"])
def data_dir(request, data_root, odd_dir):
    """Only the large sample has groups big enough for the sketches to approximate."""
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def run_exact_query(data_dir, statement):
    with connect(data_dir) as conn:
        return sorted(conn.sql(sql.select(sql.USABLE_TICKS_CTE, statement)).fetchall())


def assert_quantiles(approx_quantiles, probabilities, values, rank_error):
    values = np.array(values)
    for estimate, probability in zip(approx_quantiles, probabilities, strict=True):
        assert estimate in values
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT coalesce(day::VARCHAR, 'all'), count(*), count(DISTINCT symbol),
                  count(DISTINCT (symbol, event_time, last_price))
           FROM (SELECT *, event_time::DATE AS day FROM used) GROUP BY ROLLUP (day)""",
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(estimates.approx_distinct_points(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        f"""SELECT {sql.EXCHANGE}, arrival_time::DATE, list(epoch_us(arrival_time) - epoch_us(event_time))
            FROM ticks WHERE {sql.HAS_EXCHANGE_SUFFIX} AND event_time IS NOT NULL GROUP BY ALL""",
    )
    for actual_row, (*key, delays) in zip(
        collect_sorted_rows(estimates.approx_delay_quantiles(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:4] == (*key, len(delays), max(delays))
        assert_quantiles(actual_row[4:], [0.5, 0.95, 0.99], delays, 0.002)


def test_price_bands_are_within_rank_error(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        "SELECT symbol, event_time::DATE, list(last_price) FROM used GROUP BY ALL",
    )
    for actual_row, (*key, prices) in zip(
        collect_sorted_rows(estimates.approx_price_bands(spark, data_dir)),
        expected,
        strict=True,
    ):
        assert actual_row[:3] == (*key, len(prices))
        assert_quantiles(actual_row[3:], [0.05, 0.5, 0.95], prices, 0.01)


def test_hot_symbols_are_exact_below_sketch_capacity(spark, data_dir):
    expected = run_exact_query(
        data_dir,
        """SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, symbol) AS place, symbol,
                  sum(n) OVER (PARTITION BY day), n
           FROM (SELECT arrival_time::DATE AS day, symbol, count(*) AS n FROM ticks WHERE symbol <> '' GROUP BY ALL)
           QUALIFY place <= 10""",
    )
    assert collect_sorted_rows(monitors.approx_hot_symbols(spark, data_dir)) == expected
