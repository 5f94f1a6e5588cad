"""Split the rows of skewed groups into contiguous slices of similar size.

Split points are sample quantiles, as in range partitioning. They are fixed before any row is
assigned, so slice assignment is deterministic across tasks and recomputations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.operators.skew import (
    SAMPLE_SEED,
    HotKeys,
    WeightedKeys,
    find_hot_keys_in_samples,
    target_rows_per_split,
    sample_rate,
)

SLICE = "_slice"
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 20


def slice_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> tuple[DataFrame, HotKeys]:
    """Return ``df`` and the hot values of its first key, adding ``SLICE`` if there are any.

    Within each group of ``keys``, slice numbers are non-decreasing in ``order_by`` order. A single
    sample is used to compute the split points and, if ``hot`` is not given, to detect hot keys.
    """
    if hot is not None and not hot:
        return df, hot
    rate = sample_rate(df.sparkSession)
    keys_df = df.select(
        F.col(keys[0]).alias("_key"), F.xxhash64(*keys).alias("_group"), *order_by
    )
    sample_df = keys_df.sample(rate, SAMPLE_SEED).persist()
    try:
        hot = hot or find_hot_keys_in_samples(
            [WeightedKeys(sample_df.select("_key"), 1 / rate)]
        )
        if not hot:
            return df, hot
        splits = _sample_split_points(
            sample_df.where(hot.holds("_key")).drop("_key"), rate, hot.rows
        )
    finally:
        sample_df.unpersist()
    return (
        _with_slices(
            df, F.when(hot.holds(keys[0]), F.xxhash64(*keys)), order_by, splits
        ),
        hot,
    )


def _with_slices(
    df: DataFrame, group_hash: Column, order_by: Sequence[str], splits: pa.Table
) -> DataFrame:
    """Add ``SLICE``, the number of the group's split points at or before each row's sort key."""
    order_by = _distinguishing_columns(splits, order_by)
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    ((_, sort_key_type),) = df.select(sort_key).dtypes
    splits_by_group = _group_split_points(splits, order_by)
    schema = f"_group bigint, _cuts array<{sort_key_type}>"
    splits_df = df.sparkSession.createDataFrame(splits_by_group, schema)
    # Cast to nullable fields once, otherwise Spark adds a cast to every comparison.
    initial_cols = {"_position": sort_key.cast(sort_key_type), SLICE: F.lit(0)}
    df = df.join(
        F.broadcast(splits_df), group_hash == F.col("_group"), "left"
    ).withColumns(initial_cols)
    # Unroll the binary search because higher-order functions do not support codegen.
    for bit in reversed(
        range(max(map(len, splits_by_group["_cuts"]), default=0).bit_length())
    ):
        at_or_after_split = f"get(_cuts, {SLICE} | {2**bit - 1}) <= _position"
        df = df.withColumn(
            SLICE, F.expr(f"{SLICE} | if({at_or_after_split}, {2**bit}, 0)")
        )
    return df.drop("_group", "_cuts", "_position")


def _sample_split_points(
    sample_df: DataFrame, input_rate: float, row_count: int
) -> pa.Table:
    """Return up to ``MAX_SLICES`` quantiles from ``row_count`` rows sampled at ``input_rate``."""
    rows_per_slice = max(
        target_rows_per_split(sample_df.sparkSession), row_count / MAX_SLICES
    )
    target_rate = min(input_rate, SAMPLES_PER_SLICE / rows_per_slice)
    samples_per_slice = max(1, int(rows_per_slice * target_rate))
    stride = F.greatest(F.lit(samples_per_slice), F.ceil(F.size("sample") / MAX_SLICES))
    return (
        sample_df.sample(target_rate / input_rate, SAMPLE_SEED + 1)
        .agg(F.sort_array(F.collect_list(F.struct(*sample_df.columns))).alias("sample"))
        .select(
            F.inline(F.filter("sample", lambda _, index: (index + 1) % stride == 0))
        )
        .toArrow()
    )


def _distinguishing_columns(splits: pa.Table, order_by: Sequence[str]) -> Sequence[str]:
    """Return the shortest prefix of ``order_by`` that distinguishes all split points.

    The time column alone is usually enough.
    """
    for prefix_len in range(1, len(order_by)):
        prefixes = splits.select(["_group", *order_by[:prefix_len]]).to_pylist()
        if all(
            previous != current for previous, current in zip(prefixes, prefixes[1:])
        ):
            return order_by[:prefix_len]
    return order_by


def _group_split_points(splits: pa.Table, order_by: Sequence[str]) -> pa.Table:
    groups, offsets = np.unique(splits["_group"], return_index=True)
    columns = [splits[name].combine_chunks() for name in order_by]
    sort_keys = (
        columns[0]
        if len(order_by) == 1
        else pa.StructArray.from_arrays(columns, order_by)
    )
    split_lists = pa.ListArray.from_arrays([*offsets, len(splits)], sort_keys)
    return pa.table({"_group": groups, "_cuts": split_lists})
