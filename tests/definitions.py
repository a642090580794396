"""Reference SQL for every query where all or most columns can be expressed in SQL."""

from tapeline.plans import (
    backtests,
    market,
    trend,
)
from tests.support import connect

# Columns omitted from the reference SQL: wall-clock times, free-form output and estimates. Other tests cover them.
UNDEFINED_COLUMNS = {
    "advice_timestamp",
    "breakout_timestamp",
    "doc_id",
    "payload",
    "probability",
    "request_count",
    "retry_count",
}

# Long floating-point sums and products depend on evaluation order. All other queries must match exactly.
ORDER_SENSITIVE = {
    backtests.strategy_equity_curve,
    backtests.ema_span_sweep,
    backtests.walk_forward_spans,
    market.index_beta,
}
