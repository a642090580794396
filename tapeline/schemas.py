"""Explicit schemas for the input tables. Schema inference is never used."""

TICKS = "seq bigint, symbol string, sec_type string, event_time timestamp, arrival_time timestamp, last_price double"
MESSAGES = "msg_offset bigint, received_at timestamp, payload string"
FILE_LINES = "file_name string, line_no bigint, read_at timestamp, line_text string"
CHART_DOCUMENTS = (
    "index_name string, timestamp_str string, last_price double, indexed_at timestamp"
)
INSTRUMENT_RECORDS = "symbol string, sec_type string, timestamp_str string"
SAVED_AVERAGES = (
    "save_id bigint, symbol string, window_end timestamp, ema_38 double, ema_100 double"
)
WATCHLIST_CHANGES = (
    "change_id bigint, symbol string, watched boolean, changed_at timestamp"
)

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "tick_messages": MESSAGES,
    "tick_file_lines": FILE_LINES,
    "advisory_messages": MESSAGES,
    "ticker_docs": CHART_DOCUMENTS,
    "instrument_records": INSTRUMENT_RECORDS,
    "ema_states": SAVED_AVERAGES,
    "watchlist_changes": WATCHLIST_CHANGES,
}
