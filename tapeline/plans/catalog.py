"""Registry of built-in queries, keyed by name for the CLI."""

import inspect

from tapeline.plans import (
    advisories,
    archive,
    backtests,
    charts,
    estimates,
    feed,
    files,
    instruments,
    live,
    market,
    models,
    monitors,
    trend,
)

_BATCH_MODULES = (
    trend,
    feed,
    files,
    archive,
    charts,
    advisories,
    instruments,
    backtests,
    market,
    estimates,
    models,
)
_STREAMING_MODULES = live, monitors

QUERIES = {
    name: function
    for module in _BATCH_MODULES + _STREAMING_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
