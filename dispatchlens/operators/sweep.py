"""Skew-tolerant running aggregates over each key's ordered rows.

A window function processes a whole partition in one task. A sweep splits each hot key into
contiguous slices of similar size and evaluates the window within each slice. It also aggregates
each slice to one row, evaluates the same window over those partial aggregates, and merges the
results back into each slice's rows. This is a standard parallel prefix scan, and it is exact for
any choice of split points. Without hot keys, a sweep is a single regular window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dispatchlens.functions.columns import stack
from dispatchlens.operators.joins import build_join_condition
from dispatchlens.operators.skew import HotKeys, WeightedKeys, precompute_hot_keys
from dispatchlens.operators.slices import SLICE, slice_hot_keys
from dispatchlens.storage.scratch import materialize

_GLOBAL_KEY = "_whole_table"


@dataclass(frozen=True, eq=False)
class WindowAggregate(ABC):
    """An aggregate of ``value`` over the preceding or following rows.

    Nulls and the current row are excluded. ``sparse`` hints that the value is almost always null.
    """

    value: Column
    sparse: bool = False
    # SQL expression for the result over an empty frame.
    empty: ClassVar[str] = "NULL"

    @abstractmethod
    def over(self, name: str, window: WindowSpec) -> Column:
        """Aggregate column ``name`` using window functions that run in linear time."""

    @abstractmethod
    def summarize(self, value: Column, sort_key: Column) -> Column:
        """Compute the partial aggregate of an entire slice."""

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        """Combine the aggregate within a row's slice with the aggregate from other slices."""
        return F.coalesce(within_slice, cross_slice)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Previous(WindowAggregate):
    """The last non-null value before the current row."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.last(name, ignorenulls=True).over(_preceding_frame(window))

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), sort_key))


class Next(WindowAggregate):
    """The first non-null value after the current row."""

    def over(self, name: str, window: WindowSpec) -> Column:
        # An unbounded following frame would be recomputed for every row.
        return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), sort_key))


class NextTime(Next):
    """``Next`` for non-decreasing values, which allow a cheaper partial aggregate."""

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.min(value)


class MaxBefore(WindowAggregate):
    """The maximum over all preceding rows."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.max(name).over(_preceding_frame(window))

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.max(value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        return F.greatest(within_slice, cross_slice)


class _Sum(WindowAggregate):
    empty = "0"

    def summarize(self, value: Column, sort_key: Column) -> Column:
        return F.sum(value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        return within_slice + F.zeroifnull(cross_slice)


class SumBefore(_Sum):
    """The sum over all preceding rows."""

    def over(self, name: str, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(name).over(_preceding_frame(window)))


class SumAfter(_Sum):
    """The sum over all following rows."""

    def over(self, name: str, window: WindowSpec) -> Column:
        def sum_through(frame_end: int) -> Column:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return F.zeroifnull(F.sum(name).over(frame))

        return sum_through(Window.unboundedFollowing) - sum_through(Window.currentRow)


@dataclass(frozen=True)
class Sweep:
    """Rows ordered within each key. Chained ``fold`` and ``where`` calls share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: HotKeys
    _sorted: bool = False

    @classmethod
    def over(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        hot: HotKeys | None = None,
        splitter: str | None = None,
    ) -> Sweep:
        """Create a sweep over ``df``, which must be deterministic, ascending by ``order_by``.

        ``hot`` contains the hot values of the first key, and is sampled from ``df`` if not given.
        ``splitter`` names a tiebreaker column for splitting large groups that tie on ``order_by``.
        """
        df, hot = slice_hot_keys(
            df, keys, [*order_by, splitter] if splitter else order_by, hot
        )
        return cls(df, keys, order_by, hot)

    @classmethod
    def over_all(cls, df: DataFrame, order_by: Sequence[str]) -> Sweep:
        """Create a global sweep using a constant key, which is sliced like any hot key if large."""
        df = materialize(df.withColumn(_GLOBAL_KEY, F.lit(0)), "sweep")
        hot = precompute_hot_keys(
            [WeightedKeys(df.select(_GLOBAL_KEY))], is_derived=False
        )
        return cls.over(df, [_GLOBAL_KEY], order_by, hot=hot)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including the aggregate columns added so far."""
        return self._rows.drop(SLICE, _GLOBAL_KEY)

    def where(self, condition: Column) -> Sweep:
        """Filter rows by ``condition``. Subsequent aggregates only see the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def fold(self, **aggs: WindowAggregate) -> Sweep:
        """Add one column per window aggregate."""
        partition_cols = [*self._keys, SLICE] if self._hot else self._keys
        input_cols = {name: agg.value for name, agg in aggs.items()}
        df = self._rows
        if not self._sorted:
            # Sort first to keep the aggregate inputs, often many flags, out of the shuffle.
            df = df.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, *self._order
            )
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = df.withColumns(input_cols).withColumns(
            {name: agg.over(name, window) for name, agg in aggs.items()}
        )
        if self._hot:
            cross_slice_df = F.broadcast(self._outside_each_slice(aggs))
            same_slice = build_join_condition(
                partition_cols, [f"_outside.{col}" for col in partition_cols], True
            )
            merged = {
                name: agg.merge(F.col(name), F.col("_outside")[name])
                for name, agg in aggs.items()
            }
            df = (
                df.join(cross_slice_df, same_slice, "left")
                .withColumns(merged)
                .drop("_outside")
            )
        return replace(self, _rows=df, _sorted=True)

    def _outside_each_slice(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        """For each slice of a split key, compute the aggregates over that key's other slices.

        Each split point yields at most two slices, so there are at most ``2 * MAX_SLICES`` rows.
        """
        summaries = self._slice_summaries(aggs)
        key_window = Window.partitionBy(*self._keys)
        agg_cols = [
            agg.over(name, key_window.orderBy(SLICE)).alias(name)
            for name, agg in aggs.items()
        ]
        return (
            summaries.select(
                *self._keys, SLICE, *agg_cols, F.count("*").over(key_window).alias("_n")
            )
            .where(F.col("_n") > 1)
            .select(F.struct(*self._keys, SLICE, *aggs).alias("_outside"))
        )

    def _slice_summaries(self, aggs: dict[str, WindowAggregate]) -> DataFrame:
        """Return one row of partial aggregates per hot key slice.

        Sparse aggregates are computed separately so they do not slow down the dense ones.
        """
        hot_df = self._rows.where(self._hot.holds(self._keys[0]))
        group_cols = [*self._keys, SLICE]
        sort_key = F.struct(*self._order)
        partials = {
            name: agg.summarize(agg.value, sort_key).alias(name)
            for name, agg in aggs.items()
        }
        dense_cols = [partials[name] for name, agg in aggs.items() if not agg.sparse]
        dense_df = hot_df.groupBy(*group_cols).agg(
            F.count("*").alias("_rows"), *dense_cols
        )
        sparse_dfs = [
            hot_df.where(agg.value.isNotNull()).groupBy(*group_cols).agg(partials[name])
            for name, agg in aggs.items()
            if agg.sparse
        ]
        if not sparse_dfs:
            return dense_df
        non_null_values = [F.any_value(name, True).alias(name) for name in aggs]
        return stack([dense_df, *sparse_dfs]).groupBy(*group_cols).agg(*non_null_values)
