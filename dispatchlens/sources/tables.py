"""Schemas and readers for the Parquet tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.functions.columns import require_columns

TIME = "timestamp_ntz"

ORDER_COLUMNS = {
    "order_id": "bigint",
    "device_id": "bigint",
    "order_creation_time": TIME,
}
POLL_COLUMNS = {
    "seq": "bigint",
    "device_id": "bigint",
    "creation_time": TIME,
    "status_code": "int",
    "error_code": "string",
    "received_time": TIME,
}
STATUS_COLUMNS = {
    "seq": "bigint",
    "device_id": "bigint",
    "creation_time": TIME,
    "status": "string",
    "received_time": TIME,
}

# Only some jobs read these columns, so a log table may omit them.
OPTIONAL_COLUMNS = ("seq", "received_time")


def ddl(columns: dict[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Tables:
    """Lazy access to ``<folder>/<table>.parquet``, with validation of required columns."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, *required: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{table}.parquet")
        require_columns(
            df, table, [name for name in required if name not in OPTIONAL_COLUMNS]
        )
        return df

    @cached_property
    def exported_orders(self) -> DataFrame:
        """One row per order, with all exported columns."""
        return self._read("device_orders", *ORDER_COLUMNS)

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order, with its id, device id and creation time."""
        return self.exported_orders.select(*ORDER_COLUMNS)

    @cached_property
    def polls(self) -> DataFrame:
        """One row per logged HTTP poll."""
        return self._read("polling_events", *POLL_COLUMNS)

    @cached_property
    def statuses(self) -> DataFrame:
        """One row per logged connectivity status."""
        return self._read("connectivity_status", *STATUS_COLUMNS)

    @cached_property
    def devices(self) -> DataFrame:
        """The device registry, which may contain duplicate rows for a device."""
        return self._read(
            "devices", "device_id", "area_id", "provider", "model", "app_version"
        )

    @cached_property
    def report_windows(self) -> DataFrame:
        """The configured time windows, relative to an order."""
        return self._read(
            "report_windows", "window_name", "start_seconds", "end_seconds"
        )

    @cached_property
    def export_archives(self) -> DataFrame:
        """Uploaded tar archives, stored as raw bytes."""
        return self._read("export_archives", "archive_id", "file_name", "content")

    @cached_property
    def export_files(self) -> DataFrame:
        """Exports that arrived unpacked, one row per file."""
        return self._read("export_files", "file_id", "folder", "file_name", "content")
