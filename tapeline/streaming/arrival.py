"""Arrival-order validation. The streaming jobs rely on ordered input for correct results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    when,
)

from tapeline.storage.tables import StateTable

# Sentinel seq for state from earlier micro-batches; it sorts before every tick in the current batch.
MIN_SEQ = -(2**63)

# State table columns required by :func:`save_state_with_order_check`.
PROGRESS_SCHEMA = "partition int, reached_seq bigint"


def topic_partition_id(seq: Column | str, num_partitions: int) -> Column:
    """Derive a message's topic partition from ``seq``, which interleaves the offsets of all partitions."""
    return pmod(seq, lit(num_partitions)).cast("int").alias("partition")


def drop_progress_rows(state_df: DataFrame) -> DataFrame:
    """Remove the per-partition progress rows from saved state."""
    return state_df.filter(col("reached_seq").isNull()).drop("reached_seq")


def save_state_with_order_check(
    state_table: StateTable,
    state_df: DataFrame,
    ticks: DataFrame,
    token: str,
    num_partitions: int = 1,
) -> DataFrame:
    """Save and return the updated state for a micro-batch, failing if ``seq`` did not advance within a partition.

    Each partition's maximum ``seq`` is committed atomically with the state, so the two stay consistent.
    """
    prev_progress_df = (
        state_table.before(token)
        .filter(col("reached_seq").isNotNull())
        .select("partition", "reached_seq")
    )
    combined_df = ticks.select(
        topic_partition_id("seq", num_partitions), "seq"
    ).unionByName(prev_progress_df, allowMissingColumns=True)
    batch_min_seq = F.min("seq")
    prev_max_seq = F.max("reached_seq")
    order_error = raise_error(
        format_string(
            "input is out of order: seq %d came after %d", batch_min_seq, prev_max_seq
        )
    )
    max_seq = when(batch_min_seq <= prev_max_seq, order_error).otherwise(
        greatest(F.max("seq"), prev_max_seq)
    )
    progress_df = combined_df.groupBy("partition").agg(max_seq.alias("reached_seq"))
    return drop_progress_rows(
        state_table.save(
            state_df.unionByName(progress_df, allowMissingColumns=True), token
        )
    )
