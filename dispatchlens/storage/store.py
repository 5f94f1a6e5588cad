"""Parquet tables with atomic, exactly-once batch commits.

A batch writes each table's changes to a new folder, then commits a small manifest listing the
active folders. Nothing is overwritten, so an interrupted batch leaves every table unchanged, and
write cost scales with the size of the change rather than the table. A store assumes a single
writer at a time.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.operators.joins import lookup_join
from dispatchlens.sources.folders import (
    resolve_filesystem,
    qualify_path,
    write_whole_file,
)
from dispatchlens.sources.tables import ddl

PARTS_PER_MERGE = 16

DateFilter = Callable[[Column], Column]

_DATE = "stored_date"
_PART = "part"
_REMOVED = "is_removed"
_DROPPED = "dropped_through"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``key`` is set, writes are upserts with null-safe key matching.

    If ``dated_by`` is set, files are partitioned by that column's date. On a keyed table, the
    column must be part of the key.
    """

    name: str
    columns: dict[str, str]
    key: Sequence[str] = ()
    dated_by: str | None = None


class Store:
    """A snapshot of the tables under one folder, as of the last committed batch."""

    def __init__(
        self, spark: SparkSession, folder: str, parts_per_merge: int = PARTS_PER_MERGE
    ):
        self.spark = spark
        self._folder = qualify_path(spark, folder)
        self._parts_per_merge = parts_per_merge
        self._own_folders: set[str] = set()
        self._load_manifest()

    def _load_manifest(self) -> None:
        file_system, folder = resolve_filesystem(f"{self._folder}/manifests")
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        latest = max(
            (entry.path for entry in entries if entry.extension == "json"), default=None
        )
        self._manifest = {"version": 0, "applied": {}, "parts": {}}
        if latest:
            with file_system.open_input_stream(latest) as stream:
                self._manifest = json.loads(stream.read())

    @property
    def version(self) -> int:
        """The number of batches applied so far, including any batch in progress."""
        return self._manifest["version"]

    def apply(self, source: str, batch_id: int, write_fn: Callable[[], object]) -> bool:
        """Run ``write_fn`` and commit atomically. Return False if the batch was already applied."""
        self._load_manifest()
        if batch_id <= self._manifest["applied"].get(source, -1):
            return False
        self._manifest["version"] += 1
        self._manifest["applied"][source] = batch_id
        try:
            write_fn()
            path = f"{self._folder}/manifests/{self.version:010d}.json"
            write_whole_file(path, json.dumps(self._manifest).encode())
        finally:
            self._load_manifest()
        return True

    def published(self) -> Store:
        """Return the last committed snapshot, excluding writes from the batch in progress."""
        return Store(self.spark, self._folder)

    def has_rows(self, table: Table) -> bool:
        """Return whether any batch has written to the table."""
        return bool(self._parts(table))

    def read(self, table: Table, date_filter: DateFilter | None = None) -> DataFrame:
        """Return a table's current rows, optionally pruning partitions with ``date_filter``."""
        return _resolve_current_rows(
            table, self._merged(table, self._parts(table), date_filter)
        )

    def write(
        self, table: Table, df: DataFrame, stale_df: DataFrame | None = None
    ) -> DataFrame:
        """Append or upsert ``df`` and return the written rows. Call within ``apply``.

        Keys in ``stale_df`` are deleted from the table unless they also appear in ``df``.
        """
        columns = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        if table.dated_by:
            columns.append(f"CAST({table.dated_by} AS date) AS {_DATE}")
        changes = df.selectExpr(*columns, f"false AS {_REMOVED}")
        if stale_df is not None and self.has_rows(table):
            changes = changes.union(
                stale_df.selectExpr(*columns, f"true AS {_REMOVED}")
            )
        parts = self._parts(table)
        parts.append(self._write_part(table, changes, batches=1))
        written_df = _resolve_current_rows(table, self._scan(table, parts[-1:]))
        self._merge_equal_parts(table)
        return written_df

    def write_all(self, *writes: tuple[Table, DataFrame]) -> list[DataFrame]:
        """Run ``write`` concurrently on several distinct tables."""
        return run_concurrently(
            self.spark, *[partial(self.write, *args) for args in writes]
        )

    def drop_dates(self, table: Table, through: date) -> None:
        """Logically delete partitions up to and including ``through``. Call within ``apply``."""
        for part in self._parts(table):
            part[_DROPPED] = max(part.get(_DROPPED, ""), through.isoformat())

    def unused_folders(self) -> list[str]:
        """List deletable folders orphaned by compaction, partition drops or interrupted batches."""
        unused = []
        for name, parts in self._manifest["parts"].items():
            table_dir = posixpath.join(self._folder, name)
            active_parts = {f"{table_dir}/{part['folder']}": part for part in parts}
            unused += [
                folder
                for folder in _list_children(table_dir)
                if folder not in active_parts
            ]
            for folder, part in active_parts.items():
                if _DROPPED in part:
                    lower, upper = (
                        f"{folder}/{_DATE}={day}" for day in ("", part[_DROPPED])
                    )
                    unused += [
                        path
                        for path in _list_children(folder)
                        if lower <= path <= upper
                    ]
        return unused

    def remove_own_unused_folders(self) -> None:
        """Delete only the ``unused_folders`` written by this instance."""
        for folder in self.unused_folders():
            if self._own_folders & {folder, posixpath.dirname(folder)}:
                file_system, path = resolve_filesystem(folder)
                file_system.delete_dir(path)

    def _parts(self, table: Table) -> list[dict]:
        return self._manifest["parts"].setdefault(table.name, [])

    def _write_part(self, table: Table, df: DataFrame, batches: int) -> dict:
        # Folder names sort in write order, which determines the latest row for each key.
        name = f"{_PART}={self.version:010d}-{len(self._parts(table)):04d}-{uuid.uuid4().hex[:8]}"
        if table.dated_by:
            df = df.hint("rebalance", _DATE).sortWithinPartitions(_DATE, table.dated_by)
        writer = df.write.partitionBy(_DATE) if table.dated_by else df.write
        folder = posixpath.join(self._folder, table.name, name)
        self._own_folders.add(folder)
        writer.parquet(folder)
        return {"folder": name, "batches": batches}

    def _merge_equal_parts(self, table: Table) -> None:
        """Compact parts with equal batch counts so the number of parts grows logarithmically."""
        parts = self._parts(table)
        count = self._parts_per_merge
        while len(parts) >= count and parts[-count]["batches"] == parts[-1]["batches"]:
            merged_df = self._merged(table, parts[-count:])
            merged_df = merged_df if table.dated_by else merged_df.hint("rebalance")
            batches = count * parts[-1]["batches"]
            del parts[-count:]
            parts.append(self._write_part(table, merged_df, batches))

    def _scan(
        self, table: Table, parts: list[dict], date_filter: DateFilter | None = None
    ) -> DataFrame:
        columns = {**table.columns, _REMOVED: "boolean", _PART: "string"}
        if table.dated_by:
            columns[_DATE] = "date"
        if not parts:
            return self.spark.createDataFrame([], ddl(columns)).limit(0)
        table_dir = f"{self._folder}/{table.name}"
        reader = self.spark.read.schema(ddl(columns)).option("basePath", table_dir)
        df = reader.parquet(*[f"{table_dir}/{part['folder']}" for part in parts])
        for part in parts:
            if _DROPPED in part:
                in_part = F.col(_PART) == part["folder"].removeprefix(f"{_PART}=")
                df = df.where(
                    ~(in_part & (F.col(_DATE) <= part[_DROPPED])).eqNullSafe(True)
                )
        return df if date_filter is None else df.where(date_filter(F.col(_DATE)))

    def _merged(
        self, table: Table, parts: list[dict], date_filter: DateFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key.

        The oldest part usually holds most of the table, so it is anti-joined rather than ranked.
        """
        if not table.key or len(parts) < 2:
            return self._scan(table, parts, date_filter).drop(_PART)
        base_df = self._scan(table, parts[:1], date_filter)
        delta_df = self._scan(table, parts[1:], date_filter)
        unchanged_df = lookup_join(
            base_df, delta_df, table.key, "left_anti", null_safe=True
        )
        if len(parts) > 2:
            latest_first = Window.partitionBy(*table.key).orderBy(
                F.desc(_PART), _REMOVED
            )
            ranked_df = delta_df.withColumn("_age", F.row_number().over(latest_first))
            delta_df = ranked_df.where("_age = 1").drop("_age")
        return unchanged_df.unionByName(delta_df).drop(_PART)


def _list_children(folder: str) -> list[str]:
    file_system, path = resolve_filesystem(folder)
    entries = file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(f"{folder}/{entry.base_name}" for entry in entries)


def _resolve_current_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.where(f"NOT {_REMOVED}").selectExpr(*table.columns)
