"""A keyed, timestamped view of a DataFrame, used as the input to every temporal operator."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from dispatchlens.functions.columns import quote_identifier
from dispatchlens.operators.skew import HotKeys, WeightedKeys, precompute_hot_keys
from dispatchlens.operators.sweep import MaxBefore, Sweep
from dispatchlens.storage.scratch import materialize


@dataclass(frozen=True)
class Timeline:
    """A DataFrame with a ``key`` column of any comparable type and a ``time`` column.

    ``seq`` names a column that is unique within each key and breaks timestamp ties in file order.
    If the rows were derived through a shuffle, ``source`` is the stored timeline they came from.
    Hot keys are detected on the source to avoid recomputing the rows. A ``bounded`` timeline has
    too few rows per key for any key to be hot, such as one row per time bucket.
    """

    rows: DataFrame
    key: str
    time: str
    seq: str | None = None
    source: Timeline | None = None
    bounded: bool = False

    def keys(self, weight: int = 1) -> WeightedKeys:
        """Return the stored key column, which is cheap to scan for the key distribution."""
        stored = self.source or self
        return WeightedKeys(stored.rows.select(stored.key), weight)

    def derive(self, df: DataFrame, **overrides: str | None) -> Timeline:
        """Wrap ``df``, derived from this timeline by a shuffle, with optional field overrides."""
        return replace(self, rows=df, source=self.source or self, **overrides)

    def computed_once(self) -> Timeline:
        """Materialize the timeline if it is derived, so repeated reads do not recompute it."""
        if self.source is None:
            return self
        return replace(self, rows=materialize(self.rows, "timeline"), source=None)

    def where(self, condition: Column | str) -> Timeline:
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def placed(self, null_safe: bool = False) -> Timeline:
        """Drop rows with a null time and, unless ``null_safe`` is set, rows with a null key."""
        required = [self.time] if null_safe else [self.time, self.key]
        return self.where(
            " AND ".join(f"{quote_identifier(name)} IS NOT NULL" for name in required)
        )

    def times(self) -> Timeline:
        """Select only the key and time columns."""
        return replace(self, rows=self.rows.select(self.key, self.time), seq=None)

    def payload(self) -> Column:
        """Pack the non-key columns into a struct so null fields are not filled from other rows."""
        return F.struct(
            *[quote_identifier(name) for name in self.rows.columns if name != self.key]
        )

    def has_integer_seq(self) -> bool:
        """Return whether ``seq`` is an integer, whose order, unlike a path's, can be reversed."""
        return bool(self.seq) and isinstance(
            self.rows.schema[self.seq].dataType, IntegralType
        )

    def without_ties(self) -> Timeline:
        """Deduplicate by key and time, keeping the row with the lowest seq."""
        if self.seq is None:
            return self
        first_row = F.min_by(self.payload(), self.seq).alias("first")
        deduplicated_df = self.rows.groupBy(self.key, self.time).agg(first_row)
        return self.derive(deduplicated_df.select(self.key, "first.*"), seq=None)

    def sweep(self) -> Sweep:
        """Create a sweep partitioned by key and ordered by time, then seq."""
        hot = (
            HotKeys()
            if self.bounded
            else precompute_hot_keys([self.keys()], bool(self.source))
        )
        df = self.computed_once().rows if hot else self.rows
        order_by = [self.time, self.seq] if self.seq else [self.time]
        return Sweep.over(df, [self.key], order_by, hot=hot)

    def sweep_instants(self) -> Sweep:
        """Create a sweep deduplicated by key and time, keeping the row with the lowest seq.

        The added ``previous_time`` column contains the key's previous distinct timestamp.
        """
        time = F.col(self.time)
        sweep = self.sweep().fold(previous_time=MaxBefore(time))
        return sweep.where(~F.equal_null("previous_time", time))
