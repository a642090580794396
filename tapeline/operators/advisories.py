"""Parse and evaluate advisories: trading advice published as JSON messages by this library or external producers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from tapeline.functions.records import holds, struct_type_ddl, with_json_object
from tapeline.functions.times import MICROSECOND, MINUTE, add_time, floor_time, micros
from tapeline.functions.values import is_non_empty
from tapeline.operators.bars import trade_order
from tapeline.operators.running import (
    RUNNING_MIN,
    asof_join,
    with_coarse_time,
    with_running_aggregate,
)
from tapeline.operators.trend import BUY, DEFAULT_SPANS, SELL, Spans
from tapeline.session import ensure_min_parallelism
from tapeline.storage.scratch import materialize

TEXT_FIELDS = ["symbol", "window_start", "window_end", "advice"]


def check_advisories(messages: DataFrame, spans: Spans = DEFAULT_SPANS) -> DataFrame:
    """Parse advisory messages for display. ``reason`` is ``bad_json`` if the payload is not a JSON object.

    Text fields accept any value, keeping non-strings as JSON text. Numeric fields accept only JSON numbers.
    """
    parsed_df = with_json_object(
        ensure_min_parallelism(messages),
        "texts",
        struct_type_ddl(TEXT_FIELDS, "string"),
    )
    parsed_df = with_json_object(
        parsed_df,
        "values",
        struct_type_ddl([*spans.columns, "advice_timestamp"], "variant"),
    )
    return parsed_df.select(
        "msg_offset",
        "received_at",
        "texts.symbol",
        "texts.window_start",
        "texts.window_end",
        *(
            _extract_typed_field(name, "double", "BIGINT", "DECIMAL", "DOUBLE")
            for name in spans.columns
        ),
        "texts.advice",
        _extract_typed_field("advice_timestamp", "bigint", "BIGINT"),
        "payload",
        when(col("texts").isNull(), "bad_json").alias("reason"),
    )


def actionable_advisories(messages: DataFrame) -> DataFrame:
    """Return Buy and Sell advisories with a non-empty symbol. Supports batch and streaming input."""
    fields = ["symbol", "window_start", "advice"]
    return (
        with_json_object(
            ensure_min_parallelism(messages),
            "values",
            struct_type_ddl(fields, "variant"),
        )
        .select(
            "msg_offset",
            "received_at",
            *(_extract_typed_field(name, "string", "STRING") for name in fields),
        )
        .filter(is_non_empty("symbol") & col("advice").isin(BUY, SELL))
    )


def audit_advisories(advisories: DataFrame, computed_df: DataFrame) -> DataFrame:
    """Reconcile the latest advisory for each symbol and window with the computed advice, adding a ``verdict``."""
    join_keys = ["symbol", "window_start"]
    latest_df = (
        advisories.filter(col("window_start").isNotNull())
        .groupBy(*join_keys)
        .agg(
            max_by("advice", "msg_offset").alias("published_advice"),
            F.max("msg_offset").alias("msg_offset"),
        )
    )
    verdict = (
        when(col("computed_advice").isNull(), "unfounded")
        .when(col("published_advice").isNull(), "missed")
        .when(col("computed_advice") == col("published_advice"), "confirmed")
        .otherwise("contradicted")
    )
    expected_df = computed_df.select(*join_keys, col("advice").alias("computed_advice"))
    return expected_df.join(latest_df, join_keys, "full").withColumn("verdict", verdict)


def forward_prices(
    advisories: DataFrame, ticks: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Return each advisory's price at receipt and after each horizon (in minutes), and whether it was profitable."""
    lookup_times = [
        struct(
            lit(minutes).alias("minutes"),
            add_time("received_at", minutes * MINUTE).alias("moment"),
        )
        for minutes in sorted({0, *horizons})
    ]
    lookups = materialize(
        advisories.select(
            "msg_offset", "symbol", "advice", inline(array(*lookup_times))
        )
    )
    bucketed_ticks = with_coarse_time(
        ticks,
        "event_time",
        "since",
        events=lookups,
        event_time="moment",
        keys=["symbol"],
        block=5 * MINUTE,
    )
    prices = bucketed_ticks.groupBy("symbol", "since").agg(
        max_by("last_price", trade_order()).alias("price")
    )
    joined_df = asof_join(
        lookups, prices, keys=["symbol"], at="moment", since="since", values=["price"]
    )

    def get_price_after(minutes: int) -> Column:
        return F.max(when(col("minutes") == minutes, col("price")))

    end_prices = [
        struct(lit(m).alias("horizon_minutes"), get_price_after(m).alias("end_price"))
        for m in horizons
    ]
    start = col("start_price")
    end = col("end_price")
    return (
        joined_df.groupBy("msg_offset", "symbol", "advice")
        .agg(get_price_after(0).alias("start_price"), array(*end_prices).alias("ends"))
        .select("*", inline("ends"))
        .withColumn(
            "paid_off", when(col("advice") == BUY, end > start).otherwise(end < start)
        )
        .select(
            "msg_offset",
            "horizon_minutes",
            "symbol",
            "advice",
            "start_price",
            "end_price",
            "paid_off",
        )
    )


def match_first_fills(
    advisories: DataFrame, ticks: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Match each advisory to its symbol's tick with the lowest ``seq`` within ``max_wait`` after the advisory.

    Both inputs have ``symbol`` and ``time``. A range join would pair each advisory with every tick in its interval.
    Instead, time is bucketed into periods of length ``max_wait``, so each interval is a suffix of one period plus a
    prefix of the next. The lowest ``seq`` is then a running minimum: forwards for prefixes, backwards for suffixes.
    """
    keys = ["symbol", "period", "direction"]

    def explode_directions(suffix_start: Column, prefix_end: Column) -> Column:
        bounds = [(suffix_start, -1), (prefix_end, 1)]
        return inline(
            array(
                *(
                    struct(ts.alias("at"), lit(sign).alias("direction"))
                    for ts, sign in bounds
                )
            )
        )

    period = floor_time("at", max_wait)
    lookups = (
        advisories.select("symbol", "time")
        .distinct()
        .select(
            "*",
            explode_directions(
                add_time("time", MICROSECOND), add_time("time", max_wait)
            ),
        )
        .withColumn("period", period)
    )
    fill = struct(
        F.min("seq").alias("fill_seq"),
        min_by("time", "seq").alias("fill_time"),
        min_by("last_price", "seq").alias("fill_price"),
    )
    candidates = (
        with_coarse_time(
            ticks,
            "time",
            "since",
            events=lookups,
            event_time="at",
            keys=["symbol"],
            block=max_wait,
        )
        .groupBy("symbol", "since")
        .agg(fill.alias("fill"))
        .select("symbol", "fill", explode_directions(col("since"), col("since")))
        .withColumn("period", period)
    )
    timeline = materialize(
        lookups.unionByName(
            candidates.join(lookups, keys, "left_semi"), allowMissingColumns=True
        )
    )
    sort_key = unix_micros("at") * col("direction")
    fills = (
        with_running_aggregate(
            timeline,
            "best",
            RUNNING_MIN,
            col("fill"),
            keys=keys,
            position=sort_key,
            blocks=[micros(MINUTE)],
        )
        .filter(col("time").isNotNull() & col("best").isNotNull())
        .groupBy("symbol", "time")
        .agg(F.min("best").alias("best"))
    )
    return advisories.join(materialize(fills), ["symbol", "time"]).select(
        "msg_offset", "symbol", "advice", "best.*"
    )


def _extract_typed_field(name: str, data_type: str, *accepted_types: str) -> Column:
    value = col("values")[name]
    return when(holds(value, *accepted_types), value.try_cast(data_type)).alias(name)
