"""Top-N rows, rankings and exact percentiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.operators.skew import find_hot_keys
from dispatchlens.operators.sweep import SumAfter, SumBefore, Sweep
from dispatchlens.operators.timeline import Timeline


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    For ``n`` up to 1,000, Spark limits each group before the shuffle, so hot keys cause no skew.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= n)


def get_latest_rows(log: Timeline) -> DataFrame:
    """Return all rows at each key's latest time; ``is_first`` flags the one with the lowest seq.

    Ranking shuffles only each task's top-ranked rows, but sends all of a key's ties to one task.
    Hot keys are therefore aggregated instead, and their rows are filtered without being shuffled.
    """
    log = log.placed()
    hot_keys = find_hot_keys(log.keys())
    if not hot_keys:
        return _latest_by_rank(log)
    is_hot = hot_keys.holds(log.key)
    return _latest_by_rank(log.where(~is_hot)).unionByName(
        _latest_by_lookup(log.where(is_hot))
    )


def _latest_by_rank(log: Timeline) -> DataFrame:
    key_window = Window.partitionBy(log.key)
    return (
        log.rows.withColumn(
            "_rank", F.rank().over(key_window.orderBy(F.desc(log.time)))
        )
        .where(F.col("_rank") == 1)
        .withColumn("is_first", F.col(log.seq) == F.min(log.seq).over(key_window))
        .drop("_rank")
    )


def _latest_by_lookup(log: Timeline) -> DataFrame:
    """Return the latest rows of hot keys using broadcast joins.

    Both broadcast tables have one row per hot key, and the number of hot keys is capped.
    """
    latest_times = log.rows.groupBy(log.key).agg(F.max(log.time).alias(log.time))
    latest_rows = log.rows.join(
        F.broadcast(latest_times), [log.key, log.time], "left_semi"
    )
    min_seqs = latest_rows.groupBy(log.key).agg(F.min(log.seq).alias("_first"))
    return (
        latest_rows.join(F.broadcast(min_seqs), log.key)
        .withColumn("is_first", F.col(log.seq) == F.col("_first"))
        .drop("_first")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    row_id_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles of ``value_col`` per group, without holding it in memory.

    Each entry in ``percentiles`` produces a column with the value at ``ceil(n * percent / 100)``
    among the ``n`` sorted non-null values. ``rows`` is the group's row count and ``values`` is ``n``.
    """
    is_not_null = F.col(value_col).isNotNull()
    with_counts = (
        Sweep.over(df, keys, [value_col], splitter=row_id_col)
        .fold(
            _below=SumBefore(is_not_null.cast("long")),
            _above=SumAfter(is_not_null.cast("long")),
        )
        .rows
    )
    rank = F.col("_below") + 1
    total = rank + F.col("_above")
    return with_counts.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        F.count(value_col).alias("values"),
        *[
            F.min(F.when(rank * 100 >= total * percent, F.col(value_col))).alias(name)
            for name, percent in percentiles.items()
        ],
    )
