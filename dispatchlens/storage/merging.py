"""Helpers for merging a batch into a stored table while minimizing the data scanned."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import TimeWindow, duration
from dispatchlens.operators.joins import lookup_join
from dispatchlens.storage.store import DateFilter, Store, Table


def build_date_filter(
    df: DataFrame, time_col: str, window: TimeWindow | None = None
) -> DateFilter:
    """Build a predicate for the dates of a batch's timestamps, or of a ``window`` around each.

    Listing the dates prevents one outlier timestamp from widening the scan to years of files. The
    dates are collected lazily, so reading a table that is still empty costs nothing.
    """

    @cache
    def get_days() -> list[int | None]:
        offsets = (window.start, window.end) if window else (0, 0)
        timestamp_ntz = F.col(time_col).cast("timestamp_ntz")
        first, last = (
            (timestamp_ntz + duration(offset)).cast("date") for offset in offsets
        )
        dates = df.select(
            F.explode_outer(F.sequence(F.unix_date(first), F.unix_date(last)))
        )
        return [row[0] for row in dates.distinct().collect()]

    def matches_date(date: Column) -> Column:
        non_null_days = [day for day in get_days() if day is not None]
        return F.when(date.isNull(), None in get_days()).otherwise(
            F.unix_date(date).isin(non_null_days)
        )

    return matches_date


def upsert_aggregates(
    store: Store,
    table: Table,
    df: DataFrame,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Upsert ``df`` into a table of mergeable aggregates, and return the changed rows."""

    def aggregate_by_key(partials: DataFrame) -> DataFrame:
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
        return partials.groupBy(*table.key).agg(*agg_exprs)

    changes = aggregate_by_key(df)
    if store.has_rows(table):
        existing = store.read(
            table, build_date_filter(df, table.dated_by) if table.dated_by else None
        )
        matched = lookup_join(existing, changes, table.key, "left_semi", null_safe=True)
        changes = aggregate_by_key(matched.unionByName(df.select(*table.columns)))
    return store.write(table, changes)
