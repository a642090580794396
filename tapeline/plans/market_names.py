"""Default symbols for the built-in queries."""

CHARTED_SYMBOL = "ZQVRA.FR"
MAIN_INDEX = "ZQIDX.ETR"
