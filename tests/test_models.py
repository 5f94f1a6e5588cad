"""Models are evaluated on held-out rows or on synthetic data with known ground truth."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dispatchlens.functions.time import timestamp_literal
from dispatchlens.models.link_states import (
    INITIAL_MODEL,
    STATES,
    fit_link_model,
    label_orders,
    chunk_poll_outcomes,
)
from dispatchlens.models.missed_orders import (
    build_dispatch_examples,
    missed_order_model,
)
from dispatchlens.models.missing_status import infer_missing_status
from dispatchlens.models.outage_duration import (
    outage_duration_model,
    build_outage_examples,
)
from dispatchlens.models.recovery import (
    count_error_transitions,
    estimate_polls_to_recovery,
    polls_to_recovery,
)
from dispatchlens.models.segments import SHARE_COLUMNS, device_segments
from dispatchlens.models.unusual_orders import unusual_order_contexts
from dispatchlens.plain_sql import load_job_sql
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize
from dispatchlens.streaming.devices import stream_outages
from dispatchlens.streaming.orders import stream_order_report
from tests.compare import assert_same_rows, run_sql
from tests.made_up import (
    FROZEN_TIMESTAMP,
    START_TIME,
    generate_edge_case_tables,
    write_tables,
)

CUTOFF = datetime(2024, 3, 11)


def query_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.fixture(scope="module")
def findings(large_dir) -> pd.DataFrame:
    ctes = load_job_sql(stream_order_report).rpartition("SELECT")[0]
    orders = query_to_pandas(f"{ctes} SELECT * FROM findings", large_dir).set_index(
        "order_id"
    )
    return orders.dropna(subset=["device_id", "order_creation_time"]).sort_index()


def test_missed_orders_are_predicted_on_held_out_days(spark, large_dir, findings):
    scored = (
        missed_order_model(spark, large_dir)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    is_train = findings.order_creation_time < CUTOFF
    assert scored.missed.equals(findings.missed[~is_train])
    assert scored.risk.between(0, 1).all()
    assert compute_roc_auc(scored.missed, scored.risk) >= 0.8
    base_rate = findings.missed[is_train].mean()
    assert ((scored.risk - scored.missed) ** 2).mean() < (
        (base_rate - scored.missed) ** 2
    ).mean()


def test_offline_status_is_inferred_on_held_out_days(spark, large_dir, findings):
    scored = (
        infer_missing_status(spark, large_dir)
        .toPandas()
        .set_index("order_id")
        .sort_index()
    )
    is_logged = findings.status.isin(["ONLINE", "OFFLINE"])
    assert scored.logged_status.equals(findings.status.where(is_logged, "UNKNOWN"))
    split = np.where(findings.order_creation_time < CUTOFF, "train", "test")
    assert (scored.role == np.where(is_logged, split, "infer")).all()
    assert scored.offline_probability.between(0, 1).all()
    held_out = scored[scored.role == "test"]
    assert (
        compute_roc_auc(
            held_out.logged_status == "OFFLINE", held_out.offline_probability
        )
        >= 0.65
    )


def test_outage_duration_model_beats_median_baseline_on_held_out_days(spark, large_dir):
    outages = query_to_pandas(load_job_sql(stream_outages), large_dir)
    predicted = outage_duration_model(spark, large_dir).toPandas()
    assert len(predicted) == (outages.offline_since >= CUTOFF).sum()
    assert predicted.predicted_seconds.between(0, 1e9).all()
    log_actual = np.log1p(predicted.actual_seconds)
    median = outages.seconds[outages.offline_until < CUTOFF].median()
    log_mae = (log_actual - np.log1p(predicted.predicted_seconds)).abs().mean()
    assert log_mae <= 0.97 * (log_actual - np.log1p(median)).abs().mean()


def test_features_do_not_leak_future_log_rows(odd):
    now = timestamp_literal(str(FROZEN_TIMESTAMP))
    past_logs = [
        log.where(F.col("creation_time") <= now) for log in (odd.polls, odd.statuses)
    ]
    orders = odd.orders.where(F.col("order_creation_time") <= now)

    def collect_features(polls, statuses) -> list:
        dispatches = build_dispatch_examples(orders, polls, statuses, odd.devices)
        outages = build_outage_examples(statuses, polls, odd.devices).where(
            F.col("offline_since") <= now
        )
        return [
            *dispatches.select(
                "order_id", "order_creation_time", "predictors"
            ).collect(),
            *outages.select("device_id", "offline_since", "predictors").collect(),
        ]

    assert_same_rows(
        collect_features(*past_logs), collect_features(odd.polls, odd.statuses)
    )


def test_models_handle_empty_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        device_orders=[(1, 1, CUTOFF, 0)],
        connectivity_status=[(1, 1, CUTOFF, "OFFLINE", CUTOFF)],
    )
    with pytest.warns(UserWarning, match="nothing to learn from"):
        assert missed_order_model(spark, data_dir).first().risk == pytest.approx(0.5)
        assert outage_duration_model(spark, data_dir).first().predicted_seconds < 10
    assert device_segments(spark, data_dir).isEmpty()


def test_device_clusters_are_compact_and_converged(spark, large_dir):
    devices = device_segments(spark, large_dir).toPandas()
    points = devices[list(SHARE_COLUMNS)]
    centroids = points.groupby(devices.segment).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(devices.distance, distances[devices.index, devices.segment])
    assert (devices.distance**2).sum() <= 0.6 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    assert (distances.argmin(axis=1) == devices.segment).mean() >= 0.98


def compute_recovery_brute_force(horizon: int) -> list[tuple]:
    tables = generate_edge_case_tables()
    transitions = defaultdict(list)
    providers = {device: provider for device, _, provider, *_ in tables["devices"]}
    valid_polls = [poll for poll in tables["polling_events"] if None not in poll[1:3]]
    polls = sorted(
        (device, time, seq, code) for seq, device, time, _, code, _ in valid_polls
    )
    for (device, *_, code), (next_device, *_, next_code) in zip(polls, polls[1:]):
        if device == next_device and code is not None:
            transitions[providers.get(device) or "UNKNOWN", code].append(next_code)
    expected = {}
    for _ in range(horizon):
        expected = {
            state: 1
            + sum(expected.get((state[0], code), 0) for code in codes) / len(codes)
            for state, codes in transitions.items()
        }
    return [
        (*state, len(codes), codes.count(None) / len(codes), expected[state])
        for state, codes in transitions.items()
    ]


def test_polls_to_recovery_matches_brute_force(spark, odd_dir):
    assert_same_rows(
        polls_to_recovery(spark, odd_dir), compute_recovery_brute_force(50)
    )


def test_large_recovery_chains_use_iterative_joins(odd):
    transitions = materialize(
        count_error_transitions(odd.polls, odd.devices), "transitions"
    )
    sizes = [size for _, size in transitions.groupBy("provider").count().collect()]
    assert min(sizes) < max(sizes)
    estimates = estimate_polls_to_recovery(
        transitions, horizon=12, rows_per_task=min(sizes)
    )
    assert_same_rows(estimates, compute_recovery_brute_force(12))


def test_link_states_are_recovered_on_unseen_devices(spark, tmp_path):
    rng = np.random.default_rng(5)
    transition = [[0.98, 0.02, 0.0], [0.03, 0.94, 0.03], [0.04, 0.0, 0.96]]
    failure_rates = [0.01, 0.45, 0.99]
    polls = []
    orders = []
    true_states = {}
    for device in range(30):
        state = 0
        for minute in range(600):
            state, time = rng.choice(3, p=transition[state]), START_TIME + timedelta(
                minutes=minute
            )
            outcome = (
                (0, "TIMEOUT") if rng.random() < failure_rates[state] else (200, None)
            )
            polls.append((len(polls), device, time, *outcome, time))
            if device >= 20:
                orders.append((len(polls), device, time, 0))
                true_states[len(polls)] = STATES[state]
    orders += [
        (-1, 20, START_TIME + timedelta(days=1), 0),
        (-2, None, START_TIME, 0),
        (-3, 20, None, 0),
    ]
    tables = Tables(
        spark, write_tables(tmp_path, polling_events=polls, device_orders=orders)
    )
    chunks = materialize(chunk_poll_outcomes(tables.polls), "pieces")
    model = fit_link_model(chunks.where("device_id < 20"))
    assert 1 - model.emission[:, 0] == pytest.approx(failure_rates, abs=0.05)
    labelled = label_orders(model, tables.orders, tables.polls, chunks)
    labels = dict(labelled.select("order_id", "link_state").collect())
    assert [labels[order] for order in (-1, -2, -3)] == ["silent"] * 3
    for state in STATES:
        assert (
            np.mean(
                [
                    labels[order] == state
                    for order in true_states
                    if true_states[order] == state
                ]
            )
            > 0.75
        )


def run_forward_backward(
    model, outcomes: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return filtered state probabilities and expected counts using standard forward-backward."""
    likelihoods = model.emission.T[outcomes]
    alpha = np.empty_like(likelihoods)
    beta = np.ones_like(likelihoods)
    for t in range(len(outcomes)):
        joint = (alpha[t - 1] @ model.transition if t else model.start) * likelihoods[t]
        alpha[t] = joint / joint.sum()
    transition_counts = np.zeros_like(model.transition)
    for t in range(len(outcomes) - 1, 0, -1):
        backward_weights = model.transition * likelihoods[t] * beta[t]
        backward_weights /= (alpha[t - 1] @ backward_weights).sum()
        beta[t - 1] = backward_weights.sum(axis=1)
        transition_counts += alpha[t - 1][:, None] * backward_weights
    gamma = alpha * beta
    return alpha, [
        gamma[0],
        transition_counts,
        gamma.T @ np.eye(model.emission.shape[1])[outcomes],
    ]


@pytest.mark.parametrize("pieces_per_run", [2, 4_096])
def test_chunked_link_states_match_full_sequence_forward_backward(
    spark, tmp_path, pieces_per_run
):
    rng = np.random.default_rng(7)
    polls = []
    orders = []
    # Outcome 0 is a success and outcome 2 is a poll without a response.
    sequences = [2 * (rng.random(length) < 0.3) for length in (1, 128, 129, 256, 700)]
    for device, outcomes in enumerate(sequences):
        for minute, failed in enumerate(outcomes):
            time = START_TIME + timedelta(minutes=minute)
            orders.append((len(polls), device, time, 0))
            codes = (0, "TIMEOUT") if failed else (200, None)
            polls.append((len(polls), device, time, *codes, time))
    tables = Tables(
        spark, write_tables(tmp_path, polling_events=polls, device_orders=orders)
    )
    chunks = materialize(chunk_poll_outcomes(tables.polls), "pieces")

    counts = zip(
        INITIAL_MODEL,
        *[run_forward_backward(INITIAL_MODEL, seq)[1] for seq in sequences],
    )
    for fitted, total in zip(
        fit_link_model(chunks, 1, pieces_per_run), map(sum, counts)
    ):
        assert fitted == pytest.approx(
            total / total.sum(axis=-1, keepdims=True), abs=1e-9
        )

    # Use rare transitions and similar emissions so that much earlier polls still affect the result.
    similar_emissions = np.array(
        [[1 - rate, 0, rate, 0, 0, 0] for rate in (0.28, 0.3, 0.32)]
    )
    sticky_model = INITIAL_MODEL._replace(
        transition=np.eye(3) * 0.9997 + 0.0001, emission=similar_emissions
    )
    labelled = label_orders(
        sticky_model, tables.orders, tables.polls, chunks, pieces_per_run
    ).collect()
    state_probs = np.vstack(
        [run_forward_backward(sticky_model, seq)[0] for seq in sequences]
    )
    assert np.array([row[-3:] for row in sorted(labelled)]) == pytest.approx(
        state_probs, abs=1e-9
    )


def test_order_anomaly_scores_use_per_device_baselines(spark, tmp_path):
    # Device 0 always fails. Device 1 has a burst of failures only around its order at minute 300.
    polls, orders = [], []
    for device in range(8):
        for minute in range(600):
            time = START_TIME + timedelta(minutes=minute)
            failed = (
                device == 0
                or (device == 1 and abs(minute - 300) <= 3)
                or len(polls) % 37 == 0
            )
            polls.append(
                (len(polls), device, time, 200, "TIMEOUT" if failed else None, time)
            )
            if minute % 10 == 0 and minute >= 60:
                orders.append((1_000 * device + minute, device, time, 0))
    data_dir = write_tables(tmp_path, polling_events=polls, device_orders=orders)
    ranked = sorted(unusual_order_contexts(spark, data_dir).collect())
    assert [row.rank for row in ranked] == list(range(1, len(orders) + 1))
    assert (ranked[0].order_id, ranked[0].standout_trait[:8]) == (1_300, "failures")
    assert max(row.score for row in ranked if row.device_id == 0) < ranked[0].score / 3
