"""Output tables with atomic, idempotent writes.

Plain ``mode("append")`` duplicates rows when a micro-batch is retried, and ``mode("overwrite")`` deletes the old table
before the new one exists. Here every write is staged in a hidden directory and published as a *commit* by one rename::

    <table>/commit=<generation>-<number>-<token>/<partition directories>/part-*.parquet

A table consists of the commits in its latest generation; an overwrite starts a new generation. The idempotency token
identifies the unit of work behind a commit, such as a micro-batch, so that retrying it is a no-op. Like a streaming
checkpoint, a table requires a file system with atomic renames and a single writer at a time.

A long-running stream must not accumulate one directory per micro-batch, so empty batches are not committed and small
commits from the same stream are merged in tiers.

A table instance only deletes directories it wrote itself. ``replaced_paths`` lists obsolete ones left by earlier runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    lit,
    max_by,
    raise_error,
    regexp_extract,
    split_part,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tapeline.storage.folders import NO_SUCCESS_MARKER_OPTIONS, Folder, ManagedFolder

# Number of commits between compactions for tables that are cheap to rewrite.
SMALL_TABLE_COMPACTION_INTERVAL = 24
# Merge this many commits of a stream at a time, unless their combined size exceeds the byte limit.
MERGE_COMMITS, MERGE_BYTES = 8, 2**30
# Output larger than this is assumed to contain rows, not just schema metadata.
SCHEMA_ONLY_BYTES = 2**12

COMMIT_NAME_PATTERN = re.compile(r"commit=(\d+)-(\d+)-([\w.-]*)(?:~(\d+))?")
BATCH_TOKEN_PATTERN = re.compile(r"batch-(?P<batch>\d+)-of-(?P<stream>[^_]+)")


class Commit(NamedTuple):
    """Metadata for a commit covering numbers ``since`` through ``number``, which differ only for merged commits."""

    generation: int
    number: int
    token: str
    since: int

    @property
    def name(self) -> str:
        merge_suffix = f"~{self.since}" if self.since < self.number else ""
        return (
            f"commit={self.generation:09d}-{self.number:09d}-{self.token}{merge_suffix}"
        )

    def holds(self, token: str) -> bool:
        """Return whether this commit covers ``token``. Streams commit in order, so a batch covers earlier ones."""
        committed = BATCH_TOKEN_PATTERN.match(self.token)
        requested = BATCH_TOKEN_PATTERN.match(token)
        if committed and requested:
            return committed["stream"] == requested["stream"] and int(
                committed["batch"]
            ) >= int(requested["batch"])
        return token != "" and token == self.token


class Table:
    """A file-based table with a declared schema that supports appends and overwrites.

    With ``stream_order``, each write is range-partitioned into files by that column, and streams read them in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        stream_order: str | None = None,
        file_format: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.stream_order = stream_order
        self.file_format = file_format
        self.options = options or {}
        self._written: dict[Commit, ManagedFolder] = {}

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first, including those of superseded generations."""
        matches = (
            COMMIT_NAME_PATTERN.fullmatch(name)
            for name in self.folder.names(COMMIT_NAME_PATTERN.pattern)
        )
        return sorted(
            Commit(int(match[1]), int(match[2]), match[3], int(match[4] or match[2]))
            for match in matches
        )

    def exists(self) -> bool:
        return bool(self.commits())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written."""
        return self._rows(_get_active_commits(self.commits()))

    def read_some(self, token_filter: Callable[[str], bool]) -> DataFrame:
        """Read the active commits whose token passes ``token_filter``, without listing files in the others."""
        return self._load(
            [
                commit
                for commit in _get_active_commits(self.commits())
                if token_filter(commit.token)
            ]
        ).drop("commit")

    def read_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream the current rows and later appends. The stream fails if commits are overwritten or merged."""
        generation = max((commit.generation for commit in self.commits()), default=0)
        rate_limit = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        reader = (
            self.spark.readStream.format(self.file_format)
            .schema(self.schema)
            .options(**self.options, **rate_limit)
        )
        commit = regexp_extract("_metadata.file_path", ".*/commit=([^/]+)", 1)
        generation_lag = generation - substring_index(commit, "-", 1).cast("int")
        rewrite_error = raise_error(
            f"{self.folder.path} was replaced or merged; its readers must start afresh"
        )
        is_current = (
            when(generation_lag > 0, False)
            .when((generation_lag == 0) & ~commit.contains("~"), True)
            .otherwise(rewrite_error)
        )
        return (
            reader.load(f"{self.folder.path}/commit=*")
            .filter(is_current)
            .select(*self.schema.names)
        )

    def append(self, rows: DataFrame, token: str = "") -> None:
        """Append rows unless ``token`` has already been committed."""
        if not self.holds(token):
            self._commit(rows, token)
            self._merge_batches()

    def replace(
        self, rows: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Atomically overwrite the table. ``check`` receives the staged rows and can raise to abort the commit."""
        self._commit(rows, "", replace=True, check=check)

    def holds(self, token: str) -> bool:
        return token != "" and any(commit.holds(token) for commit in self.commits())

    def discard_replaced(self) -> None:
        """Delete superseded commits written by this instance, except those that record a named load as complete."""
        for commit in self._written.keys() - _get_active_commits(self.commits()):
            if not commit.token or BATCH_TOKEN_PATTERN.match(commit.token):
                self._written.pop(commit).remove()

    def replaced_paths(self) -> list[str]:
        """Return the paths of superseded commits for external cleanup."""
        commits = self.commits()
        return sorted(
            f"{self.folder.path}/{commit.name}"
            for commit in set(commits) - set(_get_active_commits(commits))
        )

    def _commit(
        self,
        rows: DataFrame,
        token: str,
        *,
        replace: bool = False,
        since: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        last_commit = max(self.commits(), default=None)
        generation, number = (
            (last_commit.generation + replace, last_commit.number + 1)
            if last_commit
            else (0, 0)
        )
        if (
            replace
            and not token
            and last_commit
            and BATCH_TOKEN_PATTERN.match(last_commit.token)
        ):
            token = last_commit.token
        commit = Commit(generation, number, token, number if since is None else since)
        if not re.fullmatch(r"[\w.-]*", token):
            raise ValueError(
                f"a token may hold only word characters, dots and dashes: {token!r}"
            )

        staging_dir = ManagedFolder(self.folder / "_staging", "write")
        output_df = self._lay_out(rows.selectExpr(*self.schema.names).to(self.schema))
        output_df.write.save(
            staging_dir.path,
            self.file_format,
            partitionBy=self.partition_by,
            **NO_SUCCESS_MARKER_OPTIONS,
            **self.options,
        )
        if check:
            check(self._reader(self.schema).load(staging_dir.path))
        if (
            not replace
            and BATCH_TOKEN_PATTERN.match(token)
            and self._is_empty(staging_dir)
        ):
            staging_dir.remove()
            return
        if self.stream_order:
            staging_dir.date_in_name_order()
        staging_dir.move_to(self.folder / commit.name)
        self._written[commit] = staging_dir

    def _is_empty(self, staging_dir: ManagedFolder) -> bool:
        return (
            staging_dir.size() <= SCHEMA_ONLY_BYTES
            and self._reader(self.schema).load(staging_dir.path).isEmpty()
        )

    def _merge_batches(self) -> None:
        """Repeatedly merge the latest commits while they were written by this instance and share a stream and tier."""
        while len(self._written) >= MERGE_COMMITS:
            candidates = _get_active_commits(self.commits())[-MERGE_COMMITS:]
            eligible = [
                commit
                for commit in candidates
                if commit in self._written and candidates[-1].holds(commit.token)
            ]
            can_merge = (
                len(eligible) == MERGE_COMMITS
                and len({commit.number - commit.since for commit in candidates}) == 1
            )
            if (
                not can_merge
                or sum(self._written[commit].size() for commit in candidates)
                > MERGE_BYTES
            ):
                return
            self._commit(
                self._rows(candidates).hint("rebalance"),
                self._merged_token(candidates),
                since=candidates[0].since,
            )
            for commit in candidates:
                self._written.pop(commit).remove()

    def _merged_token(self, commits: list[Commit]) -> str:
        return commits[-1].token

    def _rows(self, commits: list[Commit]) -> DataFrame:
        return self._load(commits).drop("commit")

    def _lay_out(self, rows: DataFrame) -> DataFrame:
        if self.stream_order:
            return rows.orderBy(self.stream_order)
        if self.partition_by:
            # Rebalance to write one file per small partition and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        return (
            rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else rows
        )

    def _reader(self, schema: StructType) -> DataFrameReader:
        return (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .options(**self.options)
        )

    def _load(self, commits: list[Commit]) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("commit", StringType())])
        if not commits:
            return self.spark.range(0).limit(0).to(schema)
        paths = [f"{self.folder.path}/{commit.name}" for commit in commits]
        return (
            self._reader(schema)
            .option("basePath", self.folder.path)
            .load(paths)
            .selectExpr(*schema.names)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads deduplicate by key.

    Reads keep the row with the highest ``precedence``, by default the most recently written. They slow down as upserts
    accumulate: set ``compact_every`` for small tables, and call :meth:`compact` on large ones as needed.
    Partition columns must be determined by the key so that partition pruning still applies.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        precedence: Column | None = None,
        compact_every: int | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, schema, partition_by=partition_by, sort_by=sort_by
        )
        self.keys = [*keys, *(name for name in partition_by if name not in keys)]
        self.precedence = (
            split_part("commit", lit("-"), lit(2)).cast("int")
            if precedence is None
            else precedence
        )
        self.compact_every = compact_every

    def _rows(self, commits: list[Commit]) -> DataFrame:
        df = self._load(commits)
        if len(commits) > 1:
            agg_exprs = [
                max_by(name, "_rank").alias(name)
                for name in self.schema.names
                if name not in self.keys
            ]
            df = (
                df.withColumn("_rank", self.precedence)
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        return df.select(*self.schema.names)

    def upsert(self, rows: DataFrame, token: str = "") -> None:
        """Insert or update rows, which must have distinct keys."""
        self.append(rows, token)
        if (
            self.compact_every
            and len(_get_active_commits(self.commits())) > self.compact_every
        ):
            self.compact()
            self.discard_replaced()

    def compact(self) -> None:
        """Rewrite the deduplicated rows as a new generation."""
        self.replace(self.read())


class StateTable(Table):
    """Streaming state persisted between micro-batches. Each batch writes a full snapshot."""

    def before(self, token: str) -> DataFrame:
        """Return the state preceding a micro-batch, ignoring any snapshot saved by an earlier attempt of that batch."""
        return self._load(
            _get_active_commits(
                [commit for commit in self.commits() if commit.token != token]
            )
        ).drop("commit")

    def save(self, rows: DataFrame, token: str) -> DataFrame:
        """Save a micro-batch's state and read it back, retaining the last two snapshots written by this instance."""
        if not self.holds(token):
            self._commit(rows, token, replace=True)
        for commit in sorted(self._written)[:-2]:
            self._written.pop(commit).remove()
        return self.read()


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    """Return the commits of the latest generation that have not been superseded by a merged commit."""
    active: list[Commit] = []
    for commit in reversed(commits):
        if commit.generation == commits[-1].generation and (
            not active or commit.number < active[-1].since
        ):
            active.append(commit)
    return active[::-1]
