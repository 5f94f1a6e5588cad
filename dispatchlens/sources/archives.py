"""Stream tar archives on executors with bounded memory, without extracting them to disk.

Gzip is not splittable, so each archive is decompressed by a single task. That task only splits
members into chunks of lines; the chunks are then repartitioned, and all parsing runs in the JVM.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import posixpath
import re
import tarfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.sources.folders import list_files, resolve_filesystem
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    HEADER_LINE,
    NOT_UTF8,
    CsvLayout,
    parse_csv,
    repartition_chunks,
)

CHUNK_BYTES = 2**20
# Text is buffered until its archive is validated. Members that don't fit are read in a second pass.
MAX_BUFFER_BYTES = 2**27

UNREADABLE = "unreadable"
MISSING_MEMBER = "missing_member"

_GZIP_MAGIC = b"\x1f\x8b"
# Errors that indicate a corrupt archive. Other I/O errors fail the task, so that Spark retries it.
_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)


def member_path(layout: CsvLayout) -> str:
    """Return the path of a layout's file within an archive."""
    return f"dataset/{layout.file_name}"


DATA_MEMBERS = tuple(member_path(layout) for layout in EXPORT_LAYOUTS)


class _Member(NamedTuple):
    position: int
    header: str
    is_utf8: bool
    blocks: list[bytes] | None


class _StrictHeader(tarfile.TarInfo):
    """Raises on a corrupt or truncated header, which ``tarfile`` would silently treat as EOF."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            if any(archive.fileobj.read(tarfile.BLOCKSIZE)):
                raise tarfile.ReadError("a header is blanked out") from None
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(
                "a header is damaged or the end marker is absent"
            ) from error


@dataclass
class _ArchiveContents:
    """The result of a full archive scan. For duplicate member paths, the last member is kept."""

    members: dict[str, _Member] = field(default_factory=dict)
    member_count: int = 0
    unsafe_paths: int = 0


class _Chunk(NamedTuple):
    path: str
    file_name: str | None
    problem: str | None
    header: str = ""
    first_line: int = HEADER_LINE
    text: str = ""


def describe_archives(
    files: DataFrame, members: Sequence[str] = DATA_MEMBERS
) -> DataFrame:
    """Return one metadata row per archive. Unreadable archives have only ``path`` populated.

    ``headers`` maps each of ``members`` that is present to its first line. ``member_count`` counts
    the regular files, and ``unsafe_paths`` those whose path could escape an extraction folder.
    """

    def describe_archive(path: str) -> tuple:
        contents = _inspect_archive(path, members, [], CHUNK_BYTES, 0)
        if contents is None:
            return path, None, None, None
        headers = {name: member.header for name, member in contents.members.items()}
        return path, headers, contents.member_count, contents.unsafe_paths

    def describe_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [describe_archive(path) for path in batch["path"]], dtype=object
            )

    schema = "path string, headers map<string,string>, member_count bigint, unsafe_paths bigint"
    return _repartition_by_size(files).mapInPandas(describe_partition, schema)


def archive_digests(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``size`` and SHA-256 ``digest`` of each file."""

    def hash_file(path: str) -> str:
        with _open_file(path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def hash_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(digest=batch["path"].map(hash_file))

    return _repartition_by_size(files).mapInPandas(
        hash_partition, "path string, size bigint, digest string"
    )


def read_archives(
    files: DataFrame,
    members: Sequence[str] = DATA_MEMBERS,
    required: Sequence[str] = DATA_MEMBERS,
    chunk_bytes: int = CHUNK_BYTES,
    held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Read ``members`` from the archive at each ``path`` as chunks for ``parse_csv``.

    An archive that cannot be fully read, or lacks a ``required`` member, produces only empty
    chunks with ``problem`` set.
    """

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer, buffer_size = [], 0
        for path in (path for batch in batches for path in batch["path"]):
            for chunk in _iter_chunks(path, members, required, chunk_bytes, held_bytes):
                buffer.append(chunk)
                buffer_size += len(chunk.text)
                if buffer_size >= chunk_bytes:
                    yield pd.DataFrame(buffer)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pd.DataFrame(buffer)

    schema = (
        "path string, file_name string, problem string, header string, first_line bigint, "
        "text string"
    )
    return repartition_chunks(
        _repartition_by_size(files).mapInPandas(read_partition, schema)
    )


def scan_archives(
    spark: SparkSession,
    folder: str,
    member: str,
    layout: CsvLayout,
    *,
    required: Sequence[str] = DATA_MEMBERS,
    source: Column | None = None,
) -> DataFrame:
    """Read valid records, typed by ``layout``, from ``member`` in each archive under ``folder``."""
    chunks = read_archives(list_files(spark, folder), [member], required)
    layout = replace(layout, file_name=posixpath.basename(member))
    return parse_csv(chunks, [layout], source).table(layout)


def _repartition_by_size(files: DataFrame) -> DataFrame:
    """Distribute files round-robin across partitions, largest first."""
    sorted_files = files.select("path", "size").sortWithinPartitions(
        F.desc("size"), "path"
    )
    partition_id = F.monotonically_increasing_id() % 2**30 + F.spark_partition_id()
    assigned = sorted_files.withColumn("turn", partition_id.cast("int"))
    return assigned.repartitionById(
        shuffle_partitions(files.sparkSession), "turn"
    ).drop("turn")


def _iter_chunks(
    path: str,
    members: Sequence[str],
    required: Sequence[str],
    chunk_bytes: int,
    held_bytes: int,
) -> Iterator[_Chunk]:
    """Validate an entire archive, then yield its chunks."""
    contents = _inspect_archive(path, required, members, chunk_bytes, held_bytes)
    if contents is None:
        yield _Chunk(path, None, UNREADABLE)
        return
    missing = [
        posixpath.basename(name) for name in required if name not in contents.members
    ]
    if missing:
        yield from (_Chunk(path, file_name, MISSING_MEMBER) for file_name in missing)
        return

    def iter_member_chunks(name: str, blocks: Iterable[bytes]) -> Iterator[_Chunk]:
        header = contents.members[name].header
        line_no = HEADER_LINE
        for block in blocks:
            yield _Chunk(
                path, posixpath.basename(name), None, header, line_no, block.decode()
            )
            line_no += block.count(b"\n")

    unbuffered = set()
    for name, member in contents.members.items():
        if name not in members:
            continue
        if not member.is_utf8:
            yield _Chunk(path, posixpath.basename(name), NOT_UTF8)
        elif member.blocks is None:
            unbuffered.add(member.position)
        else:
            yield from iter_member_chunks(name, member.blocks)
    for position, (name, stream) in enumerate(
        _iter_regular_files(path) if unbuffered else ()
    ):
        if position in unbuffered:
            yield from iter_member_chunks(name, _iter_line_blocks(stream, chunk_bytes))


def _inspect_archive(
    path: str,
    to_find: Sequence[str],
    to_read: Sequence[str],
    chunk_bytes: int,
    free_bytes: int,
) -> _ArchiveContents | None:
    """Locate the ``to_find`` and ``to_read`` members, buffering the latter up to ``free_bytes``."""
    contents = _ArchiveContents()
    try:
        for position, (name, stream) in enumerate(_iter_regular_files(path)):
            contents.member_count += 1
            contents.unsafe_paths += name.startswith("/") or ".." in name.split("/")
            if name not in to_find and name not in to_read:
                continue
            header, is_utf8, buffer = None, True, []
            for block in (
                _iter_line_blocks(stream, chunk_bytes)
                if name in to_read
                else [stream.readline()]
            ):
                if header is None:
                    header = block.partition(b"\n")[0].decode(errors="replace")
                is_utf8, free_bytes = is_utf8 and _is_utf8(block), free_bytes - len(
                    block
                )
                buffer += [block] if free_bytes >= 0 else []
            contents.members[name] = _Member(
                position, header, is_utf8, buffer if free_bytes >= 0 else None
            )
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return contents


def _iter_regular_files(path: str) -> Iterator[tuple[str, BinaryIO]]:
    """Yield each regular file's path and stream. Raise if the archive is corrupt or truncated."""
    with (
        _open_tar(path) as stream,
        tarfile.open(fileobj=stream, mode="r|", tarinfo=_StrictHeader) as archive,
    ):
        for member in archive:
            if member.isfile():
                yield re.sub(r"^(\./+)+", "", member.name), archive.extractfile(member)
        # Read to EOF to verify the gzip checksum.
        while archive.fileobj.read(CHUNK_BYTES):
            pass


def _open_file(path: str) -> io.BufferedReader:
    file_system, fs_path = resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_stream(fs_path, compression=None))


@contextmanager
def _open_tar(path: str) -> Iterator[BinaryIO]:
    """Open a plain or gzipped tar stream, detecting gzip by magic bytes rather than extension."""
    with _open_file(path) as stream:
        yield gzip.open(stream) if stream.peek().startswith(_GZIP_MAGIC) else stream


def _iter_line_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield blocks aligned to line boundaries. An empty stream yields one empty block."""
    yield stream.read(block_bytes) + stream.readline()
    while block := stream.read(block_bytes):
        yield block + stream.readline()


def _is_utf8(block: bytes) -> bool:
    try:
        block.decode()
    except UnicodeDecodeError:
        return False
    return True
