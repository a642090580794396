"""Common table expressions shared by the ``*_SQL`` definitions. Each is one or more ``name AS (...)`` clauses."""

from collections.abc import Sequence

USABLE_TICKS_CTE = "used AS (SELECT * FROM ticks WHERE symbol <> '' AND event_time IS NOT NULL AND isfinite(last_price))"
TRADABLE_TICKS_CTE = USABLE_TICKS_CTE.replace(
    "isfinite(last_price)", "isfinite(last_price) AND last_price > 0"
)

HAS_EXCHANGE_SUFFIX = "len(string_split(symbol, '.')) = 2"
EXCHANGE = "split_part(symbol, '.', 2)"
WINDOW_BOUND_FORMAT = "'%Y-%m-%d %H:%M:%S'"


def select(*parts: str) -> str:
    """Build a query from CTEs followed by a final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def time_bucket(time_col: str = "event_time", minutes: int = 5) -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_col}, TIMESTAMP '1970-01-01')"


def bars_cte(
    source: str = "used", minutes: int = 5, name: str = "bars", start: str | None = None
) -> str:
    return f"""{name} AS (
        SELECT symbol, {start or time_bucket(minutes=minutes)} AS window_start,
               window_start + INTERVAL {minutes} MINUTE AS window_end,
               arg_min(last_price, seq) AS first_price, arg_max(last_price, seq) AS close_price,
               count(*) AS tick_count, max(seq) AS close_seq
        FROM {source} GROUP BY 1, 2)"""


def averages(
    source: str = "bars",
    name: str = "averages",
    spans: Sequence[int] = (38, 100),
    seed: str = "close_price",
) -> str:
    """Build CTEs that recursively compute an EMA for each span.

    ``seed`` is the SQL expression for the first bar's EMA, with ``{n}`` as a placeholder for the span.
    """
    seed_exprs = ", ".join(f"{seed.format(n=n)} AS ema_{n}" for n in spans)
    step_exprs = ", ".join(
        f"(2::DOUBLE / {n + 1}) * b.close_price + (1 - 2::DOUBLE / {n + 1}) * s.ema_{n}"
        for n in spans
    )
    return f"""{name}_bars AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS bar_no FROM {source}),
    {name}_steps AS (
        SELECT symbol, bar_no, {seed_exprs} FROM {name}_bars WHERE bar_no = 1
        UNION ALL
        SELECT b.symbol, b.bar_no, {step_exprs}
        FROM {name}_steps s JOIN {name}_bars b ON b.symbol = s.symbol AND b.bar_no = s.bar_no + 1),
    {name} AS MATERIALIZED (SELECT * FROM {name}_bars JOIN {name}_steps USING (symbol, bar_no))"""


def trend_cte(
    source: str = "bars", name: str = "trend", seed: str = "close_price"
) -> str:
    return f"""{averages(source, f"{name}_averages", seed=seed)},
    {name} AS MATERIALIZED (
        SELECT *, CASE WHEN ema_38 > ema_100 AND lag(ema_38 <= ema_100) OVER series THEN 'Buy'
                       WHEN ema_38 < ema_100 AND lag(ema_38 >= ema_100) OVER series THEN 'Sell' END AS advice
        FROM {name}_averages WINDOW series AS (PARTITION BY symbol ORDER BY bar_no))"""


def max_event_time_cte(source: str = "used") -> str:
    return f"""seen AS (
        SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen
        FROM {source})"""


def closed_bars_cte(
    source: str = "used",
    minutes: int = 5,
    step: int = 5,
    delay: int = 10,
    name: str = "bars",
) -> str:
    """Build CTEs for the bars a streaming run emits, excluding late ticks and windows still open at the end."""
    return f"""{max_event_time_cte(source)},
    placed AS (
        SELECT *, {time_bucket(minutes=step)} - to_minutes(unnest(range(0, {minutes}, {step}))) AS opens FROM seen),
    kept AS (
        SELECT *, opens + INTERVAL {minutes * 60 + delay} SECOND AS deadline FROM placed
        WHERE coalesce(latest_seen < deadline, true) AND deadline <= (SELECT max(event_time) FROM {source})),
    {bars_cte("kept", minutes, name, start="opens")}"""


def price(expr: str) -> str:
    cast_expr = f"try_cast({strip_whitespace(expr)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite({cast_expr}) THEN {cast_expr} END"""


def parse_timestamp(expr: str) -> str:
    pattern = r" *\d\d?-\d\d?-\d{4} +([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6} *"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}')
        THEN try_strptime(regexp_replace(trim(split_part({expr}, '.', 1)), ' +', ' '), '%d-%m-%Y %H:%M:%S')
             + to_milliseconds(rpad(trim(split_part({expr}, '.', 2)), 3, '0')::INT) END"""


def strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\s+|\s+$', '', 'g')"


def json_objects_cte(table: str) -> str:
    return f"""{table}_json AS MATERIALIZED (
        SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
        FROM {table})"""


def validation_cte(source: str, bad_json_condition: str = "false") -> str:
    return f"""checked AS MATERIALIZED (
        SELECT *, id AS symbol, coalesce(nullif(trading_date, ''), date_text) || ' ' || trading_time AS timestamp_str,
               {parse_timestamp("timestamp_str")} AS event_time, {price("last_text")} AS last_price,
               CASE WHEN {bad_json_condition} THEN 'bad_json'
                    WHEN coalesce(id, '') = '' THEN 'missing_id'
                    WHEN coalesce(sec_type, '') = '' THEN 'missing_sec_type'
                    WHEN coalesce(last_text, '') = '' THEN 'missing_price'
                    WHEN last_price IS NULL THEN 'bad_price'
                    WHEN event_time IS NULL THEN 'bad_time' END AS reason
        FROM {source})"""


DECODED_TICKS_CTE = f"""{json_objects_cte("tick_messages")},
    fields AS (
        SELECT *, doc ->> 'ID' AS id, doc ->> 'SecType' AS sec_type, doc ->> 'Date' AS date_text,
               doc ->> 'Last' AS last_text, doc ->> 'Trading time' AS trading_time,
               doc ->> 'Trading date' AS trading_date
        FROM tick_messages_json),
    {validation_cte("fields", "doc IS NULL")},
    decoded AS (SELECT *, msg_offset AS seq FROM checked WHERE reason IS NULL)"""

ADVISORIES_CTE = f"""{json_objects_cte("advisory_messages")},
    advisories AS (
        SELECT msg_offset, received_at, doc ->> 'symbol' AS symbol, doc ->> 'advice' AS advice,
               CASE WHEN json_type(doc, 'window_start') = 'VARCHAR' THEN doc ->> 'window_start' END AS window_start
        FROM advisory_messages_json
        WHERE json_type(doc, 'symbol') = 'VARCHAR' AND symbol <> '' AND advice IN ('Buy', 'Sell'))"""
