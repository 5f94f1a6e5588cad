"""Skew-tolerant equi-joins: lookup, many-to-many and multi-table joins."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import named
from dispatchlens.operators.skew import (
    MAX_HOT_KEYS,
    SAMPLE_SEED,
    hot_key_threshold,
    target_rows_per_split,
    shuffle_partitions,
)

JoinType = Literal["inner", "left", "right", "outer"]
LookupType = Literal["inner", "left", "left_semi", "left_anti"]

# Maximum salts per shuffle partition for a hot key; more would only increase replication.
SALTS_PER_PARTITION = 4
# Rows to sample from each side of a key whose join output just reaches the hot key threshold.
SAMPLES_PER_SIDE = 10


def build_join_condition(
    left_on: Sequence[str], right_on: Sequence[str], null_safe: bool = False
) -> Column:
    """Build an equi-join condition from two column lists. Nulls match only if ``null_safe``."""
    equal = Column.eqNullSafe if null_safe else operator.eq
    pairs = zip(left_on, right_on, strict=True)
    return reduce(
        operator.and_, [equal(F.col(left), F.col(right)) for left, right in pairs]
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: LookupType = "inner",
    *,
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle,
    which is not true of a table just aggregated by that key. A null-safe comparison forces the join
    to use its own shuffles. Spark still broadcasts the lookup table if it turns out to be small.

    ``where`` is an additional join condition.
    """
    key_aliases = {name: f"_table_{name}" for name in join_keys}
    lookup_df = lookup_df if null_safe else lookup_df.dropna(subset=list(join_keys))
    same_key = build_join_condition(
        join_keys, list(key_aliases.values()), null_safe=True
    )
    condition = same_key if where is None else same_key & where
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run a many-to-many equi-join, salting hot keys. The inputs must not share column names.

    AQE detects skew by input size, so it misses keys with few input rows but a large join output.
    The larger side of such a key is salted and the smaller side is replicated across all salts, so
    each pair is still produced exactly once.
    """
    condition = build_join_condition(left_on, right_on, null_safe)
    num_partitions = shuffle_partitions(left.sparkSession)
    plan = _build_salting_plan(
        left.select(*left_on), right.select(*right_on), num_partitions, null_safe
    )
    if plan is None:
        return left.join(right, condition, how)
    left = _add_salt(left, left_on, plan, "left").repartition(
        num_partitions, *left_on, "_left_salt"
    )
    right = _add_salt(right, right_on, plan, "right").repartition(
        num_partitions, *right_on, "_right_salt"
    )
    joined = left.join(
        right, condition & (F.col("_left_salt") == F.col("_right_salt")), how
    )
    # A replicated row always matches under at least one salt, so unmatched replicas can be dropped.
    is_matched = F.col("_left_salt").isNotNull() & F.col("_right_salt").isNotNull()
    return joined.where(is_matched | ~F.coalesce("_left_copied", "_right_copied")).drop(
        "_left_salt", "_right_salt", "_left_copied", "_right_copied"
    )


def skew_aware_inner_join(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Run an inner ``balanced_join``, sampling the large ``right`` table only when necessary.

    If no key has many rows in ``left``, the output stays proportional to ``right`` and AQE detects
    any skew on its own.
    """
    threshold = math.sqrt(target_rows_per_split(left.sparkSession))
    if (
        left.groupBy(*left_on)
        .agg((F.count("*") > threshold).alias("many"))
        .where("many")
        .isEmpty()
    ):
        return left.join(right, build_join_condition(left_on, right_on, null_safe))
    return balanced_join(left, right, left_on, right_on, null_safe=null_safe)


def _build_salting_plan(
    left_keys: DataFrame, right_keys: DataFrame, num_partitions: int, null_safe: bool
) -> DataFrame | None:
    """Return up to ``MAX_HOT_KEYS`` hot keys with their salt count and side to replicate, if any."""
    spark = left_keys.sparkSession
    fraction = min(1.0, SAMPLES_PER_SIDE / math.sqrt(hot_key_threshold(spark)))
    keys = [f"_key_{index}" for index in range(len(left_keys.columns))]

    def sample_keys(df: DataFrame, side: str) -> DataFrame:
        return (
            df.toDF(*keys).sample(fraction, SAMPLE_SEED).withColumn("side", F.lit(side))
        )

    left_count, right_count = (
        F.count_if(F.col("side") == s) / fraction for s in ("left", "right")
    )
    can_match = (
        F.lit(True) if null_safe else build_join_condition(keys, keys).isNotNull()
    )
    cost = (
        left_count
        + right_count
        + F.when(can_match, left_count * right_count).otherwise(0)
    )
    num_salts = F.least(
        F.col("work") / target_rows_per_split(spark),
        F.lit(SALTS_PER_PARTITION * num_partitions),
    )
    smaller_side = F.when(left_count < right_count, "left").otherwise("right")
    plan = (
        sample_keys(left_keys, "left")
        .union(sample_keys(right_keys, "right"))
        .groupBy(*keys)
        .agg(cost.alias("work"), F.when(can_match, smaller_side).alias("_copied_side"))
        .where(F.col("work") >= hot_key_threshold(spark))
        .orderBy(F.desc("work"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.cast("int").alias("_salts"), "_copied_side")
    )
    collected_plan = plan.toArrow()
    return (
        spark.createDataFrame(collected_plan, plan.schema)
        if collected_plan.num_rows
        else None
    )


def _add_salt(
    df: DataFrame, on: Sequence[str], plan: DataFrame, side: str
) -> DataFrame:
    hashable_cols = [
        named(name) for name, data_type in df.dtypes if "map<" not in data_type
    ]
    num_salts = F.coalesce("_salts", F.lit(1))
    is_replicated = F.col("_copied_side").eqNullSafe(side)
    row_salt = F.array(F.pmod(F.hash(*hashable_cols), num_salts))
    return (
        df.join(
            F.broadcast(plan),
            build_join_condition(on, plan.columns[: len(on)], True),
            "left",
        )
        .withColumn(f"_{side}_copied", is_replicated)
        .withColumn(
            f"_{side}_salt",
            F.explode(
                F.when(is_replicated, F.sequence(F.lit(0), num_salts - 1)).otherwise(
                    row_salt
                )
            ),
        )
        .drop(*plan.columns)
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str | None = None,
    how: JoinType = "inner",
    *,
    null_safe: bool = False,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two DataFrames on a single key column from each.

    Join keys with the same name are coalesced into one column. Other column names that occur on
    both sides get ``suffixes``.
    """
    right_on = right_on or left_on
    common_cols = set(left.columns) & set(right.columns)
    left_names, right_names = (
        {name: name + suffix if name in common_cols else name for name in side.columns}
        for side, suffix in zip((left, right), suffixes)
    )
    left_key = left_names[left_on]
    right_key = right_names[right_on]
    joined = balanced_join(
        left.toDF(*left_names.values()),
        right.toDF(*right_names.values()),
        [left_key],
        [right_key],
        how,
        null_safe=null_safe,
    )
    if left_on != right_on:
        return joined
    coalesced = joined.withColumn(left_key, F.coalesce(left_key, right_key))
    return coalesced.withColumnRenamed(left_key, left_on).drop(right_key)


def multi_left_join(
    base: DataFrame, features: Sequence[DataFrame], on: str
) -> DataFrame:
    """Left-join feature tables to ``base`` on one key; each table is shuffled at most once."""
    return reduce(
        lambda joined, feature: joined.join(feature, on, "left"), features, base
    )
