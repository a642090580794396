"""SparkSession configuration and helpers for parallel execution."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression nearly doubles the time to build a micro-batch's plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of the streaming job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def set_utc_timezone(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, which feed timestamps and trading days use."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def get_session(
    app_name: str = "tapeline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. Configure the master and cluster resources via ``spark-submit`` or ``settings``."""
    return set_utc_timezone(
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame if at least half the cores would be idle, e.g. for a single-partition topic.

    Use after a scan and before expensive per-row work. Inputs with enough partitions are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_partitions = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 0 < 2 * num_partitions <= num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all have finished.

    Actions inherit the caller's job group, so cancelling the group cancels them. If any fail, the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
