"""Detect hot keys, which have too many rows for a single task.

The estimates and samples in this module only affect partitioning, never query results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

HOT_KEY_ROWS_SETTING = "spark.dispatchlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Only the largest keys are split. Any remaining key accounts for less than 0.1% of all rows.
MAX_HOT_KEYS = 1_024
SAMPLES_PER_HOT_KEY = 500
SAMPLE_SEED = 7

# Approximate bytes per row in Spark's size estimate for a compressed key column.
KEY_BYTES_PER_ROW = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for small, compute-heavy shuffles that Spark would coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def target_rows_per_split(spark: SparkSession) -> int:
    """Return the target rows per hot key split, before any cap on the number of splits."""
    return max(1, hot_key_threshold(spark) // 16)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class WeightedKeys(NamedTuple):
    """A single-column DataFrame of keys, where each row represents ``weight`` rows to process."""

    rows: DataFrame
    weight: float = 1


@dataclass(frozen=True)
class HotKeys:
    """Up to ``MAX_HOT_KEYS`` hot keys and their estimated total row count.

    Integer and string keys are stored as is to allow predicate pushdown. Keys of other types are
    stored as hashes.
    """

    values: tuple[int | str | None, ...] = ()
    rows: int = 0
    are_hashes: bool = False

    def __bool__(self) -> bool:
        return bool(self.values)

    def holds(self, key: str) -> Column:
        """Return a null-safe predicate that is true where column ``key`` contains a hot key."""
        value = F.xxhash64(key) if self.are_hashes else F.col(key)
        is_hot = value.isin([hot_key for hot_key in self.values if hot_key is not None])
        return (
            value.isNull() | is_hot
            if None in self.values
            else value.isNotNull() & is_hot
        )


def fits_one_task(inputs: Sequence[WeightedKeys]) -> bool:
    """Return whether the inputs are too small to contain a hot key, as in most micro-batches.

    Repeated rows can compress to very few bytes, so a small size estimate is verified by a count.
    """
    threshold = hot_key_threshold(inputs[0].rows.sparkSession)
    size_bytes = sum(estimated_bytes(df) * weight for df, weight in inputs)
    if size_bytes >= threshold * KEY_BYTES_PER_ROW:
        return False
    weight_dfs = [df.select(F.lit(weight).alias("rows")) for df, weight in inputs]
    ((total,),) = (
        reduce(DataFrame.union, weight_dfs).agg(F.zeroifnull(F.sum("rows"))).collect()
    )
    return total < threshold


def sample_rate(spark: SparkSession) -> float:
    """Return a sampling fraction large enough to detect every hot key."""
    return min(1.0, SAMPLES_PER_HOT_KEY / hot_key_threshold(spark))


def find_hot_keys(*inputs: WeightedKeys) -> HotKeys:
    """Find hot keys by their combined weighted row count across all ``inputs``."""
    if fits_one_task(inputs):
        return HotKeys()
    rate = sample_rate(inputs[0].rows.sparkSession)
    return find_hot_keys_in_samples(
        [WeightedKeys(df.sample(rate, SAMPLE_SEED), w / rate) for df, w in inputs]
    )


def precompute_hot_keys(
    inputs: Sequence[WeightedKeys], is_derived: bool
) -> HotKeys | None:
    """Return a sweep's hot keys, or None to defer detection until it samples its split points.

    Rows derived through a shuffle are expensive to sample, so their sources are checked first.
    """
    if is_derived:
        return find_hot_keys(*inputs)
    return HotKeys() if fits_one_task(inputs) else None


def find_hot_keys_in_samples(samples: Sequence[WeightedKeys]) -> HotKeys:
    """Find hot keys from ``samples``, whose weights already correct for the sampling rate."""
    weighted_dfs = [
        df.select("*", F.lit(weight)).toDF("key", "rows") for df, weight in samples
    ]
    sample_df = reduce(DataFrame.union, weighted_dfs)
    use_hashes = not isinstance(
        sample_df.schema["key"].dataType, (IntegralType, StringType)
    )
    top_key_counts = (
        sample_df.groupBy(F.xxhash64("key").alias("key") if use_hashes else "key")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") >= hot_key_threshold(sample_df.sparkSession))
        .orderBy(F.desc("rows"))
        .take(MAX_HOT_KEYS)
    )
    keys = tuple(row.key for row in top_key_counts)
    return HotKeys(keys, int(sum(row.rows for row in top_key_counts)), use_hashes)
