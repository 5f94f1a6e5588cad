"""A Markov chain over error codes that estimates the number of polls until recovery."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import log_timeline, poll_failed, with_device_attributes
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.sweep import Next
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

HORIZON = 50
STEPS_PER_CHECKPOINT = 10
MAX_CHAIN_ROWS_PER_TASK = 100_000

_STATE_KEYS = ["provider", "error_code"]


def count_error_transitions(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Count ``error_code`` to ``next_code`` transitions between consecutive polls, per provider."""
    with_next = (
        log_timeline(polls)
        .placed()
        .sweep()
        .fold(next=Next(F.struct("error_code")))
        .rows
    )
    device_counts = (
        with_next.where(poll_failed() & F.col("next").isNotNull())
        .groupBy("device_id", "error_code", F.col("next.error_code").alias("next_code"))
        .count()
    )
    return (
        with_device_attributes(device_counts, devices, "provider")
        .groupBy(*_STATE_KEYS, "next_code")
        .agg(F.sum("count").alias("count"))
    )


def estimate_polls_to_recovery(
    transitions: DataFrame,
    horizon: int = HORIZON,
    rows_per_task: int = MAX_CHAIN_ROWS_PER_TASK,
) -> DataFrame:
    """Estimate the mean polls to recovery per provider and error code, truncated at ``horizon``.

    A provider's chain is normally a few hundred rows and is iterated in a single task. Error codes
    are free text, though, so chains larger than ``rows_per_task`` fall back to iterative joins.
    """
    large_providers = (
        transitions.groupBy("provider").count().where(F.col("count") > rows_per_task)
    )
    small_chains, large_chains = (
        transitions.join(large_providers, "provider", how)
        for how in ("left_anti", "left_semi")
    )
    estimates = _iterate_in_tasks(small_chains, horizon)
    if not large_providers.isEmpty():
        estimates = estimates.union(
            _iterate_by_joins(materialize(large_chains, "chains"), horizon)
        )
    recoveries = F.sum(F.when(F.col("next_code").isNull(), F.col("count")).otherwise(0))
    transition_stats = transitions.groupBy(*_STATE_KEYS).agg(
        F.sum("count").alias("transitions"),
        (recoveries / F.sum("count")).alias("recovery_share"),
    )
    return transition_stats.join(estimates, _STATE_KEYS)


def _iterate_in_tasks(transitions: DataFrame, horizon: int) -> DataFrame:
    def iterate_chain(chain: pd.DataFrame) -> pd.DataFrame:
        code_index = {
            code: index for index, code in enumerate(dict.fromkeys(chain["error_code"]))
        }
        sources = np.array([code_index[code] for code in chain["error_code"]])
        targets = np.array(
            [code_index.get(code, len(code_index)) for code in chain["next_code"]]
        )
        probabilities = (
            chain["count"].to_numpy() / np.bincount(sources, chain["count"])[sources]
        )
        estimates = np.zeros(len(code_index) + 1)
        for _ in range(horizon):
            estimates[:-1] = 1 + np.bincount(
                sources, probabilities * estimates[targets]
            )
        provider = chain["provider"].iloc[0]
        return pd.DataFrame(
            {
                "provider": provider,
                "error_code": list(code_index),
                "expected_polls": estimates[:-1],
            }
        )

    schema = "provider string, error_code string, expected_polls double"
    return transitions.groupBy("provider").applyInPandas(iterate_chain, schema)


def _iterate_by_joins(transitions: DataFrame, horizon: int) -> DataFrame:
    estimates = transitions.select(
        *_STATE_KEYS, F.lit(1.0).alias("expected_polls")
    ).distinct()
    remaining_polls = F.sum(F.col("count") * F.coalesce("onward", F.lit(0.0))) / F.sum(
        "count"
    )
    for step in range(1, horizon):
        target_estimates = estimates.toDF("provider", "next_code", "onward")
        estimates = (
            lookup_join(
                transitions, target_estimates, ["provider", "next_code"], "left"
            )
            .groupBy(*_STATE_KEYS)
            .agg((1 + remaining_polls).alias("expected_polls"))
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            estimates = materialize(estimates, "expected-polls")
    return estimates


def polls_to_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-poll success rate and mean polls to recovery per provider and error code."""
    tables = Tables(spark, data_dir)
    transitions = count_error_transitions(tables.polls, tables.devices)
    return estimate_polls_to_recovery(materialize(transitions, "error-transitions"))
