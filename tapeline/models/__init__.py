"""Models fitted to the tick archive."""
