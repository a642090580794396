"""Intermediate results, kept on the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapeline.storage.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the configured checkpoint directory, used as the shared folder for intermediate results.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapeline-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for runs that do not specify an output location."""
    return ManagedFolder(get_shared_folder(spark), prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back.

    This truncates lineage, survives executor loss and gives the planner accurate size statistics: the result is
    broadcast in a join only if its files are under ``spark.sql.autoBroadcastJoinThreshold``, and shuffled otherwise.
    The files are deleted when the enclosing :func:`scratch_scope` exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    with scratch_folder(spark) as folder:
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[ManagedFolder]:
    """Yield a unique path for the caller to create and populate. It is cleaned up like :func:`materialize` output."""
    folder = ManagedFolder(get_shared_folder(spark), "scratch")
    try:
        yield folder
    finally:
        if (scope := _scratch_scope.get()) is None:
            folder.remove_at_exit()
        else:
            scope.append(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long-running applications do not fill up storage."""
    folders: list[ManagedFolder] = []
    reset_token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(reset_token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
