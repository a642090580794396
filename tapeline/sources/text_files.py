"""Read folders of text files into DataFrames of numbered lines."""

import re
import shutil
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    url_decode,
)

from tapeline.storage.folders import Folder
from tapeline.storage.scratch import materialize, scratch_folder

# Paths that Spark's readers skip as hidden, even when they are listed explicitly.
HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]|\._COPYING_($|/)")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``file_size`` of every file under a folder, including empty and hidden files."""
    sizes = Folder(spark, path).file_sizes()
    columns = {
        "file_name": pa.array(sizes.keys(), pa.string()),
        "file_size": pa.array(sizes.values(), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_lines(
    spark: SparkSession,
    path: str,
    clock: Column | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read the lines of all files under a folder, or only those in ``names``, including hidden files.

    Returns the columns ``file_name`` (relative to the folder), ``line_no``, ``read_at`` (``clock`` if provided,
    otherwise the current timestamp) and ``line_text``.

    Large files are read in parallel splits, and lines are numbered without being shuffled: a line's number is its
    position in its split plus the line counts of the file's preceding splits. Both come from one materialized scan,
    since a second scan might split the files differently.
    """
    folder = Folder(spark, path)
    names = list(folder.file_sizes()) if names is None else names
    locations = {name: (folder, name) for name in names} | _stage_hidden_files(
        folder, [name for name in names if HIDDEN_PATH_PATTERN.search(name)]
    )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{parent.path}/{name}")
        for parent, name in locations.values()
    ]
    lines_df = materialize(
        spark.read.text(escaped_paths, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_uri"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("scan_id"),
            (current_timestamp() if clock is None else clock).alias("read_at"),
            col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_uri").orderBy("split_start")
    preceding_line_count = F.sum("line_count").over(cumulative_window) - col(
        "line_count"
    )
    splits_df = (
        lines_df.groupBy("file_uri", "split_start")
        .agg(count("*").alias("line_count"), F.min("scan_id").alias("first_id"))
        .withColumns(
            {
                "shift": preceding_line_count + 1 - col("first_id"),
                "file_path": _uri_to_path(col("file_uri")),
            }
        )
        .join(_build_file_name_lookup(spark, locations), "file_path", "left")
    )
    unlisted_error = raise_error(
        concat(lit("read a file that was not listed: "), "file_uri")
    )
    offsets_df = splits_df.select(
        "file_uri",
        "split_start",
        "shift",
        coalesce("file_name", unlisted_error).alias("file_name"),
    )
    return lines_df.join(materialize(offsets_df), ["file_uri", "split_start"]).select(
        "file_name",
        (col("scan_id") + col("shift")).alias("line_no"),
        "read_at",
        "line_text",
    )


def resolve_executor_filesystem(folder_uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to a PyArrow file system and path that Python code can use on executors."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder_uri))


def _stage_hidden_files(
    folder: Folder, names: list[str]
) -> dict[str, tuple[Folder, str]]:
    """Use the executors to copy files to shared storage under non-hidden names. Return each file's staged location."""
    if not names:
        return {}
    # Preserve the file extension, which determines the compression codec.
    aliases = [
        f"{idx}{re.search('([.][a-z0-9]+)?$', name)[0]}"
        for idx, name in enumerate(names)
    ]
    files_df = folder.spark.createDataFrame(pa.table({"name": names, "alias": aliases}))
    with scratch_folder(folder.spark) as staging_folder:
        copy_partition = partial(
            _copy_files, source_uri=folder.uri(), target_uri=staging_folder.uri()
        )
        files_df.mapInArrow(copy_partition, files_df.schema).write.format("noop").mode(
            "append"
        ).save()
    return {name: (staging_folder, alias) for name, alias in zip(names, aliases)}


def _copy_files(
    batches: Iterable[pa.RecordBatch], source_uri: str, target_uri: str
) -> Iterator[pa.RecordBatch]:
    (source_fs, source_dir), (target_fs, target_dir) = resolve_executor_filesystem(
        source_uri
    ), resolve_executor_filesystem(target_uri)
    target_fs.create_dir(target_dir)
    for batch in batches:
        for name, alias in zip(batch["name"].to_pylist(), batch["alias"].to_pylist()):
            with source_fs.open_input_stream(
                f"{source_dir}/{name}", compression=None
            ) as source:
                with target_fs.open_output_stream(
                    f"{target_dir}/{alias}", compression=None
                ) as target:
                    shutil.copyfileobj(source, target, 2**20)
        yield batch


def _build_file_name_lookup(
    spark: SparkSession, locations: dict[str, tuple[Folder, str]]
) -> DataFrame:
    roots = {
        parent: unquote(urlsplit(parent.uri()).path)
        for parent in {parent for parent, _ in locations.values()}
    }
    paths = [
        f"{roots[parent].rstrip('/')}/{name}" for parent, name in locations.values()
    ]
    columns = {
        "file_name": pa.array(locations.keys(), pa.string()),
        "file_path": pa.array(paths, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def _uri_to_path(uri: Column) -> Column:
    # Escape "+" before decoding: it is a literal in a path, but url_decode treats it as a space, as in a query string.
    return url_decode(
        replace(regexp_replace(uri, r"\A[^/]*(?://[^/]*)?", ""), lit("+"), lit("%2B"))
    )
