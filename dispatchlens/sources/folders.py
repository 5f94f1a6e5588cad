"""List, open and create individual files from executors, on any shared file system."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ENTRY_SCHEMA = pa.schema([("path", pa.string()), ("size", pa.int64())])
_IN_PROGRESS_SUFFIX = ".dispatchlens-unfinished"

ENTRIES_PER_BATCH = 10_000

# Landed files are sharded across at least this many subfolders, so they can be listed in parallel.
MIN_SHARDS = 40


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, using Spark's default file system if it has no scheme."""
    if not re.match(r"\w+:/", path):
        default_fs = spark.sql("SET fs.defaultFS").first().value
        if not default_fs.startswith("file:"):
            return posixpath.join(default_fs, path.lstrip("/"))
        path = f"file:{posixpath.abspath(path)}"
    return re.sub("^file:/+", "file:/", path)


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        f"{qualify_path(spark, folder).rstrip('/')}/"
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to its file system and the path within that file system."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    scheme, host, relative_path = re.fullmatch(
        r"(\w+)://([^/]*)/?(.*)", path, re.DOTALL
    ).groups()
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return file_system, posixpath.join(root or "/", relative_path)


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if it does not exist, and return it."""
    file_system, path = resolve_filesystem(qualify_path(spark, folder))
    file_system.create_dir(path)
    return folder


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``size`` of every file under ``folder``, on executors.

    Unlike Spark's file sources, this includes names that start with a dot or an underscore, and
    empty files, which is what a failed upload usually leaves behind.
    """
    folder = qualify_path(spark, folder)
    file_system, root = resolve_filesystem(folder)
    root_info = file_system.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"there is no folder {folder}")

    def expand_dirs(
        recursive: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_null().cast(_ENTRY_SCHEMA)
            for subfolder in batch.filter(batch["size"].is_null())["path"].to_pylist():
                yield from _list_entries(subfolder, recursive).to_batches(
                    ENTRIES_PER_BATCH
                )

    root_df = spark.range(1, numPartitions=1).select(
        F.lit(folder).alias("path"), F.lit(root_info.size).cast("bigint").alias("size")
    )
    schema = "path string, size bigint"
    return (
        root_df.mapInArrow(partial(expand_dirs, False), schema)
        .repartition(spark.sparkContext.defaultParallelism, "path")
        .mapInArrow(partial(expand_dirs, True), schema)
        .where(F.col("size").isNotNull())
    )


def is_hidden(spark: SparkSession, folder: str) -> Column:
    """Check if Spark's file sources skip a ``path`` that ``list_files`` found in ``folder``."""
    subpath = F.substring(
        "path", len(qualify_path(spark, folder).rstrip("/")) + 1, F.length("path")
    )
    return subpath.rlike(r"/(\.|_[^/=]*(/|\z))")


def _list_entries(folder: str, recursive: bool) -> pa.Table:
    """List the entries under ``folder``, excluding in-progress files. Folders have a null size."""
    file_system, root = resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=recursive))
    completed = [
        entry for entry in entries if not entry.path.endswith(_IN_PROGRESS_SUFFIX)
    ]
    paths = [
        posixpath.join(folder, posixpath.relpath(entry.path, root))
        for entry in completed
    ]
    return pa.table([paths, [entry.size for entry in completed]], schema=_ENTRY_SCHEMA)


def land_uploads(uploads: DataFrame, id_column: str, folder: str) -> None:
    """Write the ``content`` of each stored upload to ``<folder>/<shard>/<id>/<file_name>``.

    Uploaded names are untrusted: characters that could allow path traversal or hide the file are
    replaced with hyphens. Null content produces an empty file.
    """
    folder = qualify_path(uploads.sparkSession, folder)
    num_shards = max(MIN_SHARDS, uploads.sparkSession.sparkContext.defaultParallelism)
    name = F.regexp_replace(
        F.right("file_name", F.lit(200)), r"\A[._]|\A\z|[^\w.-]", "-"
    )
    path = F.concat_ws(
        "/", F.lit(folder), F.pmod(F.hash(id_column), num_shards), id_column, name
    )
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for target_path, data in zip(batch["path"], batch["content"]):
                write_whole_file(target_path.as_py(), data.as_buffer())
            yield batch.select(["path"])

    create_folder(uploads.sparkSession, folder)
    files = uploads.select(path.alias("path"), content.alias("content"))
    files.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()


def write_whole_file(path: str, data: bytes | pa.Buffer) -> None:
    """Write a file atomically, so that readers and retries never see a partial file."""
    file_system, target_path = resolve_filesystem(path)
    parent = posixpath.dirname(target_path)
    file_system.create_dir(parent)
    temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}{_IN_PROGRESS_SUFFIX}")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    file_system.move(temp_path, target_path)


def upload_id(path: Column) -> Column:
    """Extract the upload id from a ``path`` written by ``land_uploads``."""
    return F.split_part(path, F.lit("/"), F.lit(-2)).cast("bigint")
