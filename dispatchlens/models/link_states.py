"""A hidden Markov model of a device's link state: healthy, degrading or down.

Each device's polls are split into bounded chunks, so a hot key only adds more chunks. Each chunk is
reduced to a 3 x 3 transfer matrix, and a prefix scan over these gives it forward and backward
messages from all earlier and later polls. Baum-Welch training and order labeling therefore give the
same results as on the unsplit sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    log_timeline,
    order_timeline,
    poll_failed,
    failure_conditions,
)
from dispatchlens.functions.time import MINUTE, duration
from dispatchlens.models.markov import (
    HiddenMarkovModel,
    combine_chunk_matrices,
    pad_sequences,
    compute_boundary_messages,
)
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.sweep import MaxBefore, SumBefore
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize

STATES = ("healthy", "degrading", "down")
SILENT = "silent"
SILENT_AFTER = 10 * MINUTE
MISSED_POLL_AFTER = 2 * MINUTE

SUCCESS, SUCCESS_AFTER_GAP, NO_RESPONSE, REFUSED, SERVER_ERROR, OTHER_ERROR = range(
    1, 7
)

POLLS_PER_CHUNK = 128
# Maximum matrices combined in one run. Devices with more chunks need a multi-level scan.
CHUNKS_PER_RUN = 4_096

MAX_ITERATIONS = 25
TOLERANCE = 1e-3

INITIAL_MODEL = HiddenMarkovModel(
    np.array([0.90, 0.07, 0.03]),
    np.array([[0.98, 0.015, 0.005], [0.10, 0.85, 0.05], [0.10, 0.05, 0.85]]),
    np.array(
        [
            [0.96, 0.01, 0.01, 0.005, 0.01, 0.005],
            [0.50, 0.05, 0.20, 0.05, 0.15, 0.05],
            [0.02, 0.02, 0.60, 0.17, 0.17, 0.02],
        ]
    ),
)


def chunk_poll_outcomes(polls: DataFrame) -> DataFrame:
    """Collect up to ``POLLS_PER_CHUNK`` ordered ``outcomes`` per device and chunk (``piece``)."""
    poll_time = F.col("creation_time")
    conditions = failure_conditions()
    is_after_gap = poll_time > F.col("previous_time") + duration(MISSED_POLL_AFTER)
    outcome = (
        F.when(
            ~poll_failed(), F.when(is_after_gap, SUCCESS_AFTER_GAP).otherwise(SUCCESS)
        )
        .when(conditions["no_response"], NO_RESPONSE)
        .when(conditions["client_error"], REFUSED)
        .when(conditions["server_error"], SERVER_ERROR)
        .otherwise(OTHER_ERROR)
        .cast("byte")
    )
    sweep = log_timeline(polls).placed().sweep()
    indexed = sweep.fold(
        previous_time=MaxBefore(poll_time), earlier_polls=SumBefore(F.lit(1))
    ).rows
    sorted_polls = F.sort_array(
        F.collect_list(F.struct("earlier_polls", outcome.alias("outcome")))
    )
    chunk_index = F.floor(F.col("earlier_polls") / POLLS_PER_CHUNK).alias("piece")
    return indexed.groupBy("device_id", chunk_index).agg(
        sorted_polls["outcome"].alias("outcomes")
    )


def fit_link_model(
    chunks: DataFrame,
    max_iterations: int = MAX_ITERATIONS,
    chunks_per_run: int = CHUNKS_PER_RUN,
) -> HiddenMarkovModel:
    """Run Baum-Welch until the log-likelihood converges. Sort states by descending success rate."""
    model = INITIAL_MODEL
    log_likelihood = -np.inf
    max_chunk = _max_chunk_index(chunks)
    for _ in range(max_iterations):
        prev_log_likelihood = log_likelihood
        with_messages = _with_boundary_messages(
            model, chunks, max_chunk, chunks_per_run
        )
        model, log_likelihood = _baum_welch_step(model, with_messages)
        if log_likelihood - prev_log_likelihood <= TOLERANCE * abs(log_likelihood):
            break
    state_order = np.argsort(-model.emission[:, SUCCESS - 1], kind="stable")
    transition = model.transition[state_order][:, state_order]
    return HiddenMarkovModel(
        model.start[state_order], transition, model.emission[state_order]
    )


def _max_chunk_index(chunks: DataFrame) -> int:
    return chunks.agg(F.zeroifnull(F.max("piece"))).first()[0]


def _with_boundary_messages(
    model: HiddenMarkovModel, chunks: DataFrame, max_chunk: int, chunks_per_run: int
) -> DataFrame:
    """Add each chunk's forward and backward messages as the ``surroundings`` column."""

    @F.arrow_udf("array<double>")
    def compute_matrices(outcomes: pa.Array) -> pa.Array:
        return _matrix_to_lists(model.matrices(pad_sequences(outcomes)))

    matrices = chunks.select(
        "device_id", "piece", compute_matrices("outcomes").alias("matrix")
    )
    messages = _scan(matrices, model.start, max_chunk, chunks_per_run)
    return chunks.join(messages, ["device_id", "piece"])


def _scan(
    matrices: DataFrame, start: np.ndarray, max_chunk: int, run_size: int
) -> DataFrame:
    """Group chunks into runs, scan the runs recursively, and propagate messages to each chunk."""

    def unpack(run: pa.ListScalar) -> np.ndarray:
        return _lists_to_matrix(run.values).reshape(-1, len(STATES), len(STATES))

    @F.arrow_udf("array<double>")
    def compute_run_matrices(runs: pa.Array) -> pa.Array:
        return _matrix_to_lists(
            np.array([combine_chunk_matrices(unpack(run)) for run in runs])
        )

    @F.arrow_udf("array<array<double>>")
    def propagate_messages(runs: pa.Array, run_messages: pa.Array) -> pa.Array:
        pairs = zip(runs, _lists_to_matrix(run_messages))
        messages = [
            compute_boundary_messages(unpack(run), *np.split(msg, 2))
            for run, msg in pairs
        ]
        offsets = np.cumsum([0, *map(len, messages)])
        return pa.ListArray.from_arrays(
            offsets, _matrix_to_lists(np.concatenate(messages))
        )

    sorted_matrices = F.sort_array(F.collect_list(F.struct("piece", "matrix")))[
        "matrix"
    ]
    runs = matrices.groupBy(
        "device_id", F.floor(F.col("piece") / run_size).alias("run")
    )
    runs = runs.agg(sorted_matrices.alias("matrices")).withColumnRenamed("run", "piece")
    if max_chunk < run_size:
        runs = runs.withColumn(
            "surroundings", F.lit([*start.tolist(), *[np.nan] * len(STATES)])
        )
    else:
        runs = materialize(runs, "piece-runs")
        run_matrices = runs.withColumn("matrix", compute_run_matrices("matrices"))
        run_messages = _scan(run_matrices, start, max_chunk // run_size, run_size)
        runs = runs.join(run_messages, ["device_id", "piece"])
    chunk_messages = F.posexplode_outer(propagate_messages("matrices", "surroundings"))
    return runs.select(
        "device_id", "piece", chunk_messages.alias("place", "surroundings")
    ).select(
        "device_id",
        (F.col("piece") * run_size + F.col("place")).alias("piece"),
        "surroundings",
    )


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix[0].size, matrix.ravel()
    )


def _baum_welch_step(
    model: HiddenMarkovModel, chunks: DataFrame
) -> tuple[HiddenMarkovModel, float]:
    """Run one Baum-Welch iteration, summing per-batch expected counts in Spark."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forward, backward = np.hsplit(_lists_to_matrix(batch["surroundings"]), 2)
            is_first = batch["piece"].to_numpy() == 0
            totals = model.expected_counts(
                pad_sequences(batch["outcomes"]), forward, backward, is_first
            )
            yield pa.record_batch({"slot": np.arange(len(totals)), "total": totals})

    param_sizes = [param.size for param in model]
    totals = np.zeros(sum(param_sizes) + 1)
    totals_df = (
        chunks.mapInArrow(compute_expected_counts, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    for index, total in totals_df.collect():
        totals[index] = total
    # Add the initial model as one pseudo-observation, so unobserved states stay well defined.
    smoothed_counts = [
        counts.reshape(prior.shape) + prior
        for counts, prior in zip(
            np.split(totals, np.cumsum(param_sizes)), INITIAL_MODEL
        )
    ]
    probabilities = [
        counts / counts.sum(axis=-1, keepdims=True) for counts in smoothed_counts
    ]
    return HiddenMarkovModel(*probabilities), totals[-1]


def label_orders(
    model: HiddenMarkovModel,
    orders: DataFrame,
    polls: DataFrame,
    chunks: DataFrame,
    chunks_per_run: int = CHUNKS_PER_RUN,
) -> DataFrame:
    """Return each order's most likely ``link_state`` and state probabilities, given earlier polls.

    Orders with no poll in the last ``SILENT_AFTER`` seconds get ``silent`` and null probabilities.
    """

    @F.arrow_udf("array<double>")
    def compute_belief(outcomes: pa.Array, prior: pa.Array) -> pa.Array:
        return _matrix_to_lists(
            model.last_beliefs(pad_sequences(outcomes), _lists_to_matrix(prior))
        )

    probe = Probe(order_timeline(orders), log_timeline(polls))
    last_poll_index = probe.read(SumBefore(F.lit(1))) - 1
    indexed_orders = probe.attach(
        {
            "piece": F.floor(last_poll_index / POLLS_PER_CHUNK),
            "place": last_poll_index % POLLS_PER_CHUNK,
            "last_poll_time": probe.read(MaxBefore(F.col("creation_time"))),
        }
    )
    with_messages = _with_boundary_messages(
        model, chunks, _max_chunk_index(chunks), chunks_per_run
    )
    chunk_prefix = F.coalesce(
        F.slice("outcomes", 1, F.col("place") + 1), F.array(F.lit(SUCCESS))
    )
    prior = F.coalesce(
        F.slice("surroundings", 1, len(STATES)), F.lit(model.start.tolist())
    )
    is_fresh = F.col("order_creation_time") <= F.col("last_poll_time") + duration(
        SILENT_AFTER
    )
    belief = F.when(is_fresh, F.col("belief"))
    predicted_state = F.get(
        F.lit(list(STATES)), F.array_position(belief, F.array_max(belief)) - 1
    )
    return (
        lookup_join(indexed_orders, with_messages, ["device_id", "piece"], "left")
        .withColumn("belief", compute_belief(chunk_prefix, prior))
        .select(
            "order_id",
            "device_id",
            "last_poll_time",
            F.coalesce(predicted_state, F.lit(SILENT)).alias("link_state"),
            *[
                belief[index].alias(f"{state}_probability")
                for index, state in enumerate(STATES)
            ],
        )
    )


def hidden_link_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the link state model on all poll sequences and label each order with its state."""
    tables = Tables(spark, data_dir)
    chunks = materialize(chunk_poll_outcomes(tables.polls), "outcome-pieces")
    return label_orders(fit_link_model(chunks), tables.orders, tables.polls, chunks)
