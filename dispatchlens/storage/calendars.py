"""Limit reads of a date-partitioned table to a batch's devices and their neighbouring dates.

The row before or after a new one can be any number of days away. An index with one small row per
device, listing the dates on which it has rows, identifies those dates without scanning any others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import stack
from dispatchlens.operators.joins import lookup_join
from dispatchlens.storage.merging import build_date_filter
from dispatchlens.storage.store import Store, Table

_DEVICE_DATE_KEY = ["device_id", "date"]


def get_device_dates(df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct, non-null ``device_id`` and ``date`` pairs, based on ``time_col``."""
    return (
        df.select("device_id", F.col(time_col).cast("date").alias("date"))
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class DeviceDateIndex:
    """An index of the dates on which each device has rows in the date-partitioned ``table``."""

    table: Table

    @property
    def _index(self) -> Table:
        columns = {"device_id": "bigint", "dates": "array<date>"}
        return Table(f"{self.table.name}_dates", columns, key=["device_id"])

    def reach(self, store: Store, device_dates: DataFrame) -> DataFrame:
        """Look up the ``previous`` and ``next`` indexed date for each device and date, or null."""
        date = F.col("date")
        return device_dates.join(store.read(self._index), "device_id", "left").select(
            *_DEVICE_DATE_KEY,
            F.array_max(F.filter("dates", lambda d: d < date)).alias("previous"),
            F.array_min(F.filter("dates", lambda d: d > date)).alias("next"),
        )

    def between(self, store: Store, date_ranges: DataFrame) -> DataFrame:
        """Read rows within ``date_ranges`` (device, first date, last date). Null is unbounded."""

        def is_in_range(date: Column) -> Column:
            return date.between(F.coalesce("first", date), F.coalesce("last", date))

        if not store.has_rows(self.table):
            return store.read(self.table)
        device_dates = (
            date_ranges.toDF("device_id", "first", "last")
            .join(store.read(self._index), "device_id")
            .select(
                "device_id", F.explode(F.filter("dates", is_in_range)).alias("date")
            )
            .distinct()
        )
        df = store.read(self.table, build_date_filter(device_dates, "date"))
        df = df.withColumn("date", F.col(self.table.dated_by).cast("date"))
        return lookup_join(df, device_dates, _DEVICE_DATE_KEY, "left_semi").drop("date")

    def around(
        self,
        store: Store,
        device_dates: DataFrame,
        first: str = "previous",
        last: str = "next",
    ) -> DataFrame:
        """Read the rows on ``device_dates`` and on the adjacent dates returned by ``reach``.

        Pass ``"date"`` as ``first`` or ``last`` to exclude the adjacent date on that side.
        """
        return self.between(
            store, self.reach(store, device_dates).select("device_id", first, last)
        )

    def record(
        self, store: Store, added: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Within a batch, remove the dates of ``deleted`` rows, then index those of ``added``."""
        changes = [
            get_device_dates(added, self.table.dated_by).withColumnRenamed(
                "date", "added"
            )
        ]
        deleted = added.limit(0) if deleted is None else deleted
        changes.append(
            get_device_dates(deleted, self.table.dated_by).withColumnRenamed(
                "date", "cleared"
            )
        )
        agg_exprs = [F.collect_list(name).alias(name) for name in ("added", "cleared")]
        remaining_dates = F.array_except(F.coalesce("dates", F.array()), "cleared")
        store.write(
            self._index,
            stack(changes)
            .groupBy("device_id")
            .agg(*agg_exprs)
            .join(store.read(self._index), "device_id", "left")
            .withColumn("dates", F.array_union(remaining_dates, "added")),
        )

    def replace(self, store: Store, old_df: DataFrame, new_df: DataFrame) -> None:
        """Within a batch, replace ``old_df``, as read through this index, with ``new_df``."""
        self.record(store, store.write(self.table, new_df, old_df), old_df)
