"""Aggregate the intervals covering each point in time (a stabbing query) without a range join.

Points are indexed from 1 within each key, which maps each interval to an index range. As in a
segment tree, each range is decomposed into aligned blocks whose sizes are powers of two. Intervals
are aggregated per block, and each point combines the few blocks that contain it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import JUST_BEFORE, Boundary, Probe
from dispatchlens.operators.sweep import SumBefore
from dispatchlens.operators.timeline import Timeline

_BLOCK = ["_size", "_index"]


def aggregate_covering_intervals(
    points: Timeline, intervals: Timeline, end_col: str, value_col: str
) -> DataFrame:
    """Add the count (``spans``) and max value (``highest``) of the intervals covering each point.

    Intervals are matched by key and run from their time column to ``end_col`` (exclusive).
    Identical points are collapsed into one row.
    """
    boundaries = {
        "_low": JUST_BEFORE,
        "_high": Boundary(inclusive=False, column=end_col),
    }
    ranges = _add_point_indices(intervals, points, boundaries).where("_low < _high")
    block_aggregates = (
        _split_into_blocks(ranges)
        .groupBy(F.col(intervals.key).alias(points.key), *_BLOCK)
        .agg(F.count("*").alias("spans"), F.max(value_col).alias("highest"))
    )
    point_blocks = (
        _add_point_indices(points, points, {"_number": JUST_BEFORE})
        .withColumn("_size", _explode_block_sizes(F.col("_number")))
        .withColumn("_index", F.expr("_number div _size"))
    )
    return (
        lookup_join(point_blocks, block_aggregates, [points.key, *_BLOCK], "left")
        .groupBy(*points.rows.columns)
        .agg(
            F.zeroifnull(F.sum("spans")).alias("spans"),
            F.max("highest").alias("highest"),
        )
    )


def _add_point_indices(
    timeline: Timeline, points: Timeline, boundaries: dict[str, Boundary]
) -> DataFrame:
    """Add a column per boundary with the 1-based index of the first point after it."""
    probe = Probe(timeline, points.times())
    preceding_count = SumBefore(F.lit(1))
    return probe.attach(
        {
            name: probe.read(preceding_count, bound) + 1
            for name, bound in boundaries.items()
        }
    )


def _explode_block_sizes(max_size: Column) -> Column:
    exponents = F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1)
    return F.explode(
        F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("long"))
    )


def _split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each index range into aligned power-of-two blocks.

    At each size, only the first and last blocks can have a sibling outside the range.
    """
    start = F.expr("(_low + _size - 1) div _size")
    end = F.expr("_high div _size")
    unpaired_blocks = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    return (
        ranges.withColumn("_size", _explode_block_sizes(F.col("_high") - F.col("_low")))
        .where(start < end)
        .withColumn("_index", F.explode(F.array_compact(unpaired_blocks)))
    )
