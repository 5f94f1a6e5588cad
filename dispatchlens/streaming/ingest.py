"""Streaming ingestion of uploaded archives into the three typed tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.columns import stack
from dispatchlens.functions.time import HOUR, date_label
from dispatchlens.sources.archives import archive_digests, read_archives
from dispatchlens.sources.folders import (
    create_folder,
    is_hidden,
    land_uploads,
    list_files,
)
from dispatchlens.sources.records import EXPORT_LAYOUTS, PROBLEM_COLUMNS, parse_csv
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import scratch_path
from dispatchlens.storage.store import Table
from dispatchlens.streaming.job import StreamJob

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# How often a running job lists its inbox to find files that Spark's file source skips.
LISTING_INTERVAL = HOUR

UPLOADS = Table("uploads", {"path": "string", "size": "bigint", "digest": "string"})
QUARANTINE = Table("set_aside", PROBLEM_COLUMNS)
RECORD_TABLES = [
    Table(
        layout.table_name, {"source": "string", "line_no": "bigint", **layout.columns}
    )
    for layout in EXPORT_LAYOUTS
]


class ArchiveIngest(StreamJob):
    """Appends the valid records from each archive that arrives anywhere under the inbox.

    Archives are deduplicated by content digest, regardless of file name. Incomplete archives,
    unusable files and invalid records are logged in a quarantine table.
    """

    _next_listing = 0.0

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.options(
            **self._read_options, recursiveFileLookup=True
        )
        inbox = create_folder(self.spark, self.inbox)
        files = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(inbox)
        return files.select("path", F.col("length").alias("size"))

    def merge(self, batch: DataFrame) -> None:
        store = self.store
        existing_uploads = store.read(UPLOADS)
        if time.monotonic() >= self._next_listing:
            self._next_listing = time.monotonic() + LISTING_INTERVAL
            batch = batch.union(
                self._passed_over().join(existing_uploads, "path", "left_anti")
            )
        uploads = store.write(UPLOADS, archive_digests(batch))
        # Empty files are failed uploads rather than duplicates, so quarantine each one.
        empty_files = uploads.where("size = 0")
        non_empty_files = uploads.where("size > 0")
        unique_files = non_empty_files.groupBy("digest", "size").agg(
            F.min("path").alias("path")
        )
        new_files = stack(
            [unique_files.join(existing_uploads, "digest", "left_anti"), empty_files]
        )
        with parse_csv(read_archives(new_files)).cached() as parsed_lines:
            writes = zip(RECORD_TABLES, map(parsed_lines.table, EXPORT_LAYOUTS))
            store.write_all(*writes, (QUARANTINE, parsed_lines.problems()))

    def _passed_over(self) -> DataFrame:
        """List the empty and hidden files that Spark's file source skips."""
        is_skipped = is_hidden(self.spark, self.inbox) | (F.col("size") == 0)
        return list_files(self.spark, self.inbox).where(is_skipped)

    def result(self) -> DataFrame:
        """Return counts of ingested records and distinct devices per table and date."""
        records = [
            self.store.read(table).select(
                F.lit(table.name).alias("table_name"),
                date_label(F.col(layout.time_column)).alias("record_date"),
                "device_id",
            )
            for layout, table in zip(EXPORT_LAYOUTS, RECORD_TABLES)
        ]
        return (
            stack(records)
            .groupBy("table_name", "record_date")
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("device_id").alias("devices"),
            )
        )


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay uploads through ``ArchiveIngest``, restarting halfway, and return a load summary."""
    archives = Tables(spark, data_dir).export_archives
    inbox, folder = (scratch_path(spark, name) for name in ("inbox", "stream"))
    median_id = archives.agg(F.percentile_approx("archive_id", 0.5)).first()[0]
    in_first_half = F.col("archive_id") <= median_id
    for delivery in (archives.where(in_first_half), archives.where(~in_first_half)):
        land_uploads(delivery, "archive_id", inbox)
        ArchiveIngest(spark, inbox, folder).catch_up()
    return ArchiveIngest(spark, inbox, folder).result()
