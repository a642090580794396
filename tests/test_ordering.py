"""Test operators that order a hot key's rows across partitions against plain Python reference implementations."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.functions.times import MINUTE, SECOND
from tapeline.operators.lateness import (
    compute_delay_losses,
    find_late_ticks,
    filter_on_time_ticks,
)
from tapeline.operators.running import (
    RUNNING_MAX,
    RUNNING_MIN,
    RUNNING_SUM,
    asof_join,
    with_row_number,
    with_running_aggregate,
    with_range_bucket,
)
from tapeline.operators.spikes import find_spikes
from tapeline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    time_after_open,
    make_df,
    collect_sorted_rows,
    make_ticks_df,
)


@pytest.mark.parametrize(
    "fold, plain", [(RUNNING_MAX, max), (RUNNING_MIN, min), (RUNNING_SUM, sum)]
)
@pytest.mark.parametrize("exclusive", [False, True])
def test_running_aggregates_span_block_boundaries_at_every_level(
    spark, fold, plain, exclusive
):
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *(
            rng.choice([-1, 1]) * rng.getrandbits(rng.choice([4, 23, 45, 62]))
            for _ in range(200)
        ),
    }
    rows = [
        (rng.choice("aab"), position, rng.choice([None, rng.randrange(1000)]))
        for position in positions
    ]

    def compute_expected(key, position):
        values = [
            v
            for k, p, v in rows
            if k == key and v is not None and p <= position - exclusive
        ]
        return plain(values) if values else None

    df = make_df(spark, rows, "key string, position bigint, value bigint")
    window_kwargs = {
        "keys": ["key"],
        "position": col("position"),
        "blocks": (2**18, 2**41),
    }
    result_df = with_running_aggregate(
        df, "so_far", fold, col("value"), exclusive=exclusive, **window_kwargs
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(*row, compute_expected(*row[:2])) for row in rows],
    )


def test_asof_join_matches_latest_row_without_duplicating_left_rows(spark):
    rng = random.Random(2)
    right_rows = [
        (rng.choice("ab"), time_after_open(rng.randrange(5, 60, 5)), n)
        for n in range(30)
    ]
    left_rows = [
        (rng.choice("abc"), time_after_open(rng.randrange(70))) for _ in range(200)
    ]

    def compute_expected(key, time):
        return max(
            ((since, n) for k, since, n in right_rows if k == key and since <= time),
            default=(None, None),
        )[1]

    joined_df = asof_join(
        make_df(spark, left_rows, "key string, at timestamp"),
        make_df(spark, right_rows, "key string, since timestamp, n int"),
        keys=["key"],
        at="at",
        since="since",
        values=["n"],
        block=2 * MINUTE,
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, compute_expected(*row)) for row in left_rows],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    group_sizes = {"a": 3, "hot": 500, "z": 40}
    df = make_df(
        spark,
        [(key, -n) for key, size in group_sizes.items() for n in range(size)],
        "key string, value int",
    )
    numbered_df = with_row_number(df, "place", keys=["key"], order=["value"])
    assert_same_rows(
        collect_sorted_rows(numbered_df),
        [(key, -n, size - n) for key, size in group_sizes.items() for n in range(size)],
    )


@pytest.mark.parametrize("slices, lookback", [(1, 9), (7, 9), (40, 9), (7, 4)])
def test_spike_detection_is_independent_of_partition_and_batch_boundaries(
    spark, set_conf, slices, lookback
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    rng = random.Random(3)
    trades = [
        (
            rng.choice("AAAAAAAAAAAABBBC"),
            time_after_open(rng.randrange(9)),
            rng.choice([10.0, 10.0, 11.0, 12.0, 0.0, -3.0]),
        )
        for _ in range(200)
    ]
    expected = []
    for symbol in "ABC":
        series = sorted(
            (time, seq, price)
            for seq, (trade_symbol, time, price) in enumerate(trades, 1)
            if trade_symbol == symbol
        )
        for i in range(lookback, len(series)):
            reference_price = median(price for _, _, price in series[i - lookback : i])
            if abs(series[i][2] - reference_price) > 0.2 * abs(reference_price):
                expected.append((series[i][1], reference_price))
    spikes = find_spikes(make_ticks_df(spark, trades), lookback, slices=slices)
    assert_same_rows(collect_sorted_rows(spikes, "seq", "reference_price"), expected)


def test_tick_is_late_only_after_global_watermark_closes_its_window(spark):
    ticks = make_ticks_df(
        spark,
        [
            ("A", time_after_open(4, 30), 1.0),
            ("B", time_after_open(5, 9.999), 1.0),
            ("A", time_after_open(1), 2.0),
            ("B", time_after_open(5, 10), 1.0),
            ("A", time_after_open(2), 3.0),
            ("C", time_after_open(4, 59), 4.0),
            ("A", time_after_open(5), 5.0),
        ],
    )
    assert collect_sorted_rows(
        find_late_ticks(ticks), "seq", "window_end", "watermark"
    ) == [
        (5, time_after_open(5), time_after_open(5)),
        (6, time_after_open(5), time_after_open(5)),
    ]
    assert collect_sorted_rows(filter_on_time_ticks(ticks), "seq") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (7,),
    ]
    losses = compute_delay_losses(ticks, [0 * SECOND, 10 * SECOND, 11 * SECOND])
    assert collect_sorted_rows(losses) == [
        (0, 7, 3, 2, 1, 1),
        (10, 7, 2, 2, 1, 1),
        (11, 7, 0, 0, 0, 0),
    ]


def test_sparse_ids_map_to_balanced_non_overlapping_range_buckets(spark, data_root):
    ticks = read_table(spark, f"{data_root}/sf0.1", "ticks")
    bucketed_df, num_buckets = with_range_bucket(ticks, "slice", "seq")
    bucket_stats = collect_sorted_rows(
        bucketed_df.groupBy("slice").agg(F.count("*"), F.min("seq"), F.max("seq"))
    )
    assert len(bucket_stats) == num_buckets == 32
    assert (
        max(count for _, count, _, _ in bucket_stats)
        < 1.5 * ticks.count() / num_buckets
    )
    assert all(
        previous[3] < current[2]
        for previous, current in zip(bucket_stats, bucket_stats[1:])
    )
