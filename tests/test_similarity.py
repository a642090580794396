"""Test nearest peers, co-moving groups and the market factor against dense NumPy computations."""

import random

import numpy as np
import pytest

from tapeline.models.market_factor import factor_loadings, fit_market_factor
from tapeline.operators.comovement import assign_block_pairs, find_comoving_groups
from tapeline.operators.components import connected_components
from tapeline.operators.peers import find_nearest_peers
from tapeline.operators.return_vectors import ReturnVectors, build_return_vectors
from tapeline.plans import market, models
from tests.support import (
    time_after_open,
    connect,
    make_df,
    collect_sorted_rows,
    make_ticks_df,
)

SYMBOLS, HOURS = 300, 40
SYMBOL_NAMES = [f"S{n:03d}" for n in range(SYMBOLS)]


@pytest.fixture(scope="module")
def returns():
    """Generate noisy returns for 20 sectors, with identical returns for a third of the symbols."""
    rng = np.random.default_rng(0)
    raw_returns = rng.normal(size=(20, HOURS))[
        rng.integers(20, size=SYMBOLS)
    ] + 1.3 * rng.normal(size=(SYMBOLS, HOURS))
    raw_returns[::3] = raw_returns[0]
    return 0.01 * raw_returns


@pytest.fixture(scope="module")
def unit(returns):
    return returns / np.linalg.norm(returns, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def vectors(spark, returns):
    prices = (
        np.exp(np.pad(returns, [(0, 0), (1, 0)]).cumsum(axis=1))
        * np.arange(1, SYMBOLS + 1)[:, None]
    )
    trades = [
        (symbol, time_after_open(60 * hour), float(price))
        for symbol, row in zip(SYMBOL_NAMES, prices)
        for hour, price in enumerate(row)
    ]
    ineligible_trades = [
        (symbol, time_after_open(60 * hour), 1.0 + step * hour)
        for symbol, step, hours in [("FLAT", 0, 40), ("BRIEF", 1, 20)]
        for hour in range(hours)
    ]
    return build_return_vectors(make_ticks_df(spark, trades + ineligible_trades))


@pytest.fixture(scope="module")
def vectors_by_sql(data_dir):
    with connect(data_dir) as conn:
        weights_pdf = conn.sql(market.RETURN_VECTORS_SQL).df()
    pivoted_pdf = weights_pdf.pivot(
        index="symbol", columns="window_start", values="weight"
    ).fillna(0)
    return list(pivoted_pdf.index), pivoted_pdf.to_numpy()


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_recall(peers_df, symbols, unit_vectors):
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(symbols))
    top5_thresholds = np.sort(cosines)[:, -5]
    rows = collect_sorted_rows(peers_df)
    assert [row[:2] for row in rows] == [
        (symbol, rank) for symbol in symbols for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(symbol, peer) for symbol, _, peer, _ in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [cosines[symbols.index(row[0]), symbols.index(row[2])] for row in rows]
    )
    return np.mean(
        [
            similarity >= top5_thresholds[symbols.index(symbol)] - 1e-9
            for symbol, _, _, similarity in rows
        ]
    )


def assert_leading_factor(loadings_df, unit_vectors):
    expected = unit_vectors @ np.linalg.svd(unit_vectors)[2][0]
    rows = loadings_df.orderBy("symbol").collect()
    assert [row.loading for row in rows] == pytest.approx(
        expected * np.sign(expected.sum()), abs=1e-9
    )
    assert [row.explained_share for row in rows] == pytest.approx(
        [np.mean(expected**2)] * len(unit_vectors)
    )
    assert [row.return_count for row in rows] == list(
        np.count_nonzero(unit_vectors, axis=1)
    )


def test_indexed_search_meets_recall_target_on_small_dataset(
    spark, data_dir, vectors_by_sql
):
    assert (
        compute_recall(market.approx_similar_symbols(spark, data_dir), *vectors_by_sql)
        >= 0.97
    )


def test_probing_only_nearest_cells_meets_recall_target(vectors, unit):
    assert (
        0.9
        <= compute_recall(
            find_nearest_peers(vectors, recall=0.9, cell_size=15), SYMBOL_NAMES, unit
        )
        < 1
    )


def test_index_with_many_cells_meets_recall_target(vectors, unit):
    assert (
        compute_recall(find_nearest_peers(vectors, cell_size=15), SYMBOL_NAMES, unit)
        >= 0.95
    )


def test_returns_all_other_symbols_when_fewer_than_k_peers_exist(vectors):
    subset = vectors._replace(
        rows=vectors.rows.filter("symbol < 'S003'"), symbol_count=3
    )
    assert collect_sorted_rows(
        find_nearest_peers(subset).groupBy("symbol").count()
    ) == [(symbol, 2) for symbol in SYMBOL_NAMES[:3]]


@pytest.mark.parametrize("block_size", [40, 1000])
def test_comoving_groups_include_all_edges_regardless_of_block_size(
    vectors, unit, block_size
):
    adjacency = (unit @ unit.T >= 0.5) & ~np.eye(SYMBOLS, dtype=bool)
    labels = find_connected_components(range(SYMBOLS), np.argwhere(adjacency).tolist())
    group_ids = list(labels.values())
    expected = [
        (
            SYMBOL_NAMES[n],
            SYMBOL_NAMES[labels[n]],
            group_ids.count(labels[n]),
            adjacency[n].sum(),
        )
        for n in range(SYMBOLS)
    ]
    assert (
        collect_sorted_rows(find_comoving_groups(vectors, block_size=block_size))
        == expected
    )


def make_return_vectors(spark, unit_vectors):
    rows = [
        (symbol, np.flatnonzero(row), row[row != 0])
        for symbol, row in zip(SYMBOL_NAMES, unit_vectors)
    ]
    vectors_df = make_df(
        spark, rows, "symbol string, hours array<int>, weights array<double>"
    )
    return ReturnVectors(
        vectors_df, np.flatnonzero(unit_vectors.any(axis=0)), len(unit_vectors)
    )


def test_prunes_block_pairs_from_dissimilar_sectors(spark):
    rng = np.random.default_rng(1)
    raw_returns = np.eye(HOURS)[np.arange(SYMBOLS) % 6] + 0.02 * rng.normal(
        size=(SYMBOLS, HOURS)
    )
    sector_vectors = make_return_vectors(
        spark, raw_returns / np.linalg.norm(raw_returns, axis=1, keepdims=True)
    )
    block_pairs_df = assign_block_pairs(sector_vectors, 0.5, block_size=10)
    assert (
        block_pairs_df.count()
        < 0.25 * SYMBOLS * block_pairs_df.select("block").distinct().count()
    )
    expected = [(SYMBOL_NAMES[n], SYMBOL_NAMES[n % 6], 50, 49) for n in range(SYMBOLS)]
    assert (
        collect_sorted_rows(find_comoving_groups(sector_vectors, block_size=10))
        == expected
    )


def test_handles_multi_year_history_without_truncation(spark):
    rng = np.random.default_rng(2)
    raw_returns = rng.normal(size=(2, 70_000))[[0] * 5 + [1] * 3] + 0.5 * rng.normal(
        size=(8, 70_000)
    )
    unit_vectors = raw_returns / np.linalg.norm(raw_returns, axis=1, keepdims=True)
    multi_year_vectors = make_return_vectors(spark, unit_vectors)
    assert (
        collect_sorted_rows(
            find_comoving_groups(multi_year_vectors, block_size=3), "group_symbol"
        )
        == [("S000",)] * 5 + [("S005",)] * 3
    )
    assert (
        compute_recall(
            find_nearest_peers(multi_year_vectors), SYMBOL_NAMES[:8], unit_vectors
        )
        >= 0.97
    )
    factor = fit_market_factor(multi_year_vectors, width=8)
    assert np.sum((unit_vectors @ factor) ** 2) == pytest.approx(
        np.linalg.eigvalsh(unit_vectors @ unit_vectors.T)[-1]
    )


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(6).sample(range(100), 100)
    edges = [
        (max(pair), min(pair))
        for n, pair in enumerate(zip(nodes, nodes[1:]))
        if n != 70
    ]
    expected = sorted(
        (node, root)
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, edges, "node int, root int"))
        )
        == expected
    )


def test_market_factor_matches_leading_singular_vector(spark, data_dir, vectors_by_sql):
    assert_leading_factor(
        models.market_factor_loadings(spark, data_dir), vectors_by_sql[1]
    )


def test_market_factor_converges_with_fewer_trial_vectors_than_dimensions(
    vectors, unit
):
    assert_leading_factor(
        factor_loadings(vectors, fit_market_factor(vectors, width=16)), unit
    )
