"""Replay stored rows as a stream to run streaming jobs on historical data."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tapeline.sources.tables import read_table
from tapeline.storage.tables import Table

DEFAULT_SEGMENTS = 2


def replay(
    df: DataFrame, order_col: str, path: str, segments: int = DEFAULT_SEGMENTS
) -> Iterator[DataFrame]:
    """Replay rows in ``segments`` consecutive, equal-width ranges of the integer column ``order_col``.

    Each iteration appends one range to a log at ``path`` and yields a stream over that log. Running a job to completion
    after each iteration processes every range as a micro-batch, restarting from the checkpoint in between. An
    interrupted replay is safe to rerun: only ranges missing from the log are appended.
    """
    log_table = Table(df.sparkSession, path, df.schema.toDDL())
    min_value, max_value = df.agg(
        zeroifnull(F.min(order_col)), zeroifnull(F.max(order_col))
    ).first()
    boundaries = [
        min_value + (max_value + 1 - min_value) * i // segments
        for i in range(segments + 1)
    ]
    for segment_id, (start, end) in enumerate(pairwise(boundaries)):
        log_table.append(
            df.filter(col(order_col).between(start, end - 1)), f"segment-{segment_id}"
        )
        yield log_table.read_stream()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    segments: int = DEFAULT_SEGMENTS,
    without: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Replay an input table in arrival order, given by its first column after dropping the ``without`` columns."""
    df = read_table(spark, data_dir, name).drop(*without)
    return replay(df, df.columns[0], f"{work_dir}/replay/{name}", segments)
