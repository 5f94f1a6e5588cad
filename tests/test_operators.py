"""Test generic operators against brute force on synthetic rows with string keys, ties and nulls."""

import random
from collections import Counter
from dataclasses import astuple, replace
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dispatchlens.functions.time import (
    DAY,
    HOUR,
    TimeWindow,
    duration,
    timestamp_literal,
    is_on_side,
)
from dispatchlens.operators import cooldown
from dispatchlens.operators.asof import asof_join, join_nearest_events
from dispatchlens.operators.components import connected_components
from dispatchlens.operators.cooldown import throttle
from dispatchlens.operators.frequent import find_frequent_rows
from dispatchlens.operators.interval import interval_join, window_totals
from dispatchlens.operators.joins import equi_join
from dispatchlens.operators.overlap import build_overlap_graph
from dispatchlens.operators.pivot import pivot_count
from dispatchlens.operators.skew import HOT_KEY_ROWS_SETTING
from dispatchlens.operators.stabbing import aggregate_covering_intervals
from dispatchlens.operators.sweep import (
    MaxBefore,
    Next,
    Previous,
    SumAfter,
    SumBefore,
    Sweep,
)
from dispatchlens.operators.timeline import Timeline
from tests.compare import assert_same_rows
from tests.made_up import frame

BASE_TIME = datetime(2024, 3, 10, 1, 55)


def generate_timestamped_rows(num_rows: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    timestamps = [
        None,
        *[BASE_TIME + timedelta(seconds=10 * step) for step in range(120)],
    ]
    ids = rng.sample(range(-num_rows, num_rows), num_rows)
    return [
        (n, rng.choice(["hot", "hot", "hot", "a", "A", None]), rng.choice(timestamps))
        for n in ids
    ]


ANCHORS = generate_timestamped_rows(80, seed=1)
EVENTS = generate_timestamped_rows(400, seed=2)


@pytest.fixture(scope="module")
def anchors(spark) -> Timeline:
    df = frame(spark, ANCHORS, "id long, who string, at timestamp_ntz")
    return Timeline(df, "who", "at", "id")


@pytest.fixture(scope="module")
def events(spark) -> Timeline:
    return Timeline(
        frame(spark, EVENTS, "n long, key string, t timestamp_ntz"), "key", "t", "n"
    )


def get_event_offsets(
    anchor: tuple, null_safe: bool = False
) -> list[tuple[float, int]]:
    """Return (offset in seconds, sequence number) for each event with the anchor's key."""
    _, anchor_key, anchor_ts = anchor
    if anchor_ts is None or (anchor_key is None and not null_safe):
        return []
    return [
        ((t - anchor_ts).total_seconds(), n)
        for n, key, t in EVENTS
        if key == anchor_key and t is not None
    ]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    values=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(-9, 9)),
        min_size=30,
    ),
    hot_key_rows=st.sampled_from([1, 9, 1_000]),
)
def test_folds_are_independent_of_hot_key_threshold(
    spark, split_hot_keys, values, hot_key_rows
):
    spark.conf.set(HOT_KEY_ROWS_SETTING, hot_key_rows)
    rows = [(key, index, value) for index, (key, value) in enumerate(values)]
    folds = {
        f.__name__: f(F.col("v"))
        for f in (Previous, Next, MaxBefore, SumBefore, SumAfter)
    }
    sweep = Sweep.over(
        frame(spark, rows, "key string, place int, v int"), ["key"], ["place"]
    )
    expected = []
    for key, index, value in rows:
        preceding, following = (
            [v for k, _, v in side if k == key and v is not None]
            for side in (rows[:index], rows[index + 1 :])
        )
        neighbors = (preceding or [None])[-1], (following or [None])[0]
        aggregates = max(preceding, default=None), sum(preceding), sum(following)
        expected.append((key, index, value, *neighbors, *aggregates))
    assert_same_rows(sweep.fold(**folds).rows, expected)


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
@pytest.mark.parametrize(
    "ties, tolerance, null_safe",
    [
        ("first", None, True),
        ("first", 20, False),
        ("all", 30, True),
        ("all", None, False),
    ],
)
def test_asof_join(anchors, events, direction, ties, tolerance, null_safe):
    max_gap = float("inf") if tolerance is None else tolerance
    low = 0 if direction == "forward" else -max_gap
    high = 0 if direction == "backward" else max_gap
    expected = []
    for anchor in ANCHORS:
        ranked = sorted(
            (abs(s), s, n)
            for s, n in get_event_offsets(anchor, null_safe)
            if low <= s <= high
        )
        tied = [n for _, offset, n in ranked if offset == ranked[0][1]] or [None]
        expected += [(anchor[0], n) for n in (tied if ties == "all" else tied[:1])]
    joined_df = asof_join(
        anchors,
        events,
        direction=direction,
        ties=ties,
        tolerance=tolerance,
        null_safe=null_safe,
    )
    assert joined_df.columns == ["id", "who", "at", "event"]
    assert_same_rows(joined_df.select("id", "event.n"), expected)


def test_asof_join_rejects_unknown_options(anchors, events):
    with pytest.raises(ValueError, match="direction"):
        asof_join(anchors, events, direction="sideways")
    with pytest.raises(ValueError, match="tie rule"):
        asof_join(anchors, events, ties="last")


def test_join_nearest_events_breaks_ties_by_seq_on_both_sides(anchors, events):
    expected = []
    for anchor in ANCHORS:
        for side, sign in (("before", -1), ("after", 1)):
            ranked = sorted(
                (sign * s, n) for s, n in get_event_offsets(anchor) if sign * s >= 0
            )
            expected += [
                (anchor[0], side, i + 1, n) for i, (_, n) in enumerate(ranked[:4])
            ]
    nearest_df = join_nearest_events(anchors, events, 4)
    assert_same_rows(nearest_df.select("id", "side", "rank", "event.n"), expected)


@pytest.mark.parametrize("start, end", [(-60, 30), (0, 0), (20.5, 90), (30, -30)])
def test_interval_join(anchors, events, split_hot_keys, start, end):
    joined_df = interval_join(
        anchors, events, TimeWindow("w", start, end), null_safe=True
    )
    expected = [
        (a[0], n)
        for a in ANCHORS
        for s, n in get_event_offsets(a, True)
        if start <= s <= end
    ]
    assert_same_rows(joined_df.select("id", "n"), expected)


def test_window_totals_deduplicates_anchors(spark, anchors, events, split_hot_keys):
    windows = [TimeWindow("wide", -60, 30), TimeWindow("backwards", 30, -30)]
    duplicated_anchors = replace(anchors, rows=anchors.rows.union(anchors.rows))
    windows_df = frame(
        spark, list(map(astuple, windows)), "name string, first int, last int"
    )
    totals_df = window_totals(
        duplicated_anchors, events, windows_df, {"total": F.col("n")}
    )
    expected = [
        (
            anchor[0],
            w.name,
            sum(n for s, n in get_event_offsets(anchor) if w.start <= s <= w.end),
        )
        for anchor in ANCHORS
        for w in windows
    ]
    assert_same_rows(totals_df.select("id", "window_name", "total"), expected)
    assert window_totals(
        anchors, events, windows_df.limit(0), {"total": F.col("n")}
    ).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_equi_join_matches_brute_force(spark, split_hot_keys, how, null_safe):
    # Cover join keys that are hot on both sides, hot on one side, unmatched or null.
    sizes = {
        "both": (20, 30),
        "l": (200, 2),
        "r": (1, 200),
        "l only": (200, 0),
        None: (160, 2),
    }
    sizes.update({"r only": (0, 200), "cold": (2, 2), "lone": (0, 1)})
    left, right = (
        [(k, n) for k, size in sizes.items() for n in range(size[i])] for i in (0, 1)
    )
    expected = [
        (k, x, y) for k, x in left for j, y in right if k == j and (k or null_safe)
    ]
    matched_keys = {key for key, _, _ in expected}
    if how in ("left", "outer"):
        expected += [(key, x, None) for key, x in left if key not in matched_keys]
    if how in ("right", "outer"):
        expected += [(key, None, y) for key, y in right if key not in matched_keys]
    input_dfs = [frame(spark, rows, "key string, n int") for rows in (left, right)]
    joined_df = equi_join(*input_dfs, "key", how=how, null_safe=null_safe)
    assert joined_df.columns == ["key", "n_x", "n_y"]
    assert_same_rows(joined_df, expected)


def test_equi_join_keeps_both_join_keys_when_names_differ(anchors, events):
    joined_df = equi_join(anchors.rows, events.rows, "who", "key")
    assert joined_df.columns == ["id", "who", "at", "n", "key", "t"]


def test_pivot_count_infers_columns_from_data(spark):
    df = frame(
        spark, [(1, "b"), (1, "b"), (1, None), (2, "a.x")], "key int, code string"
    )
    pivoted_df = pivot_count(df, ["key"], "code", "n_")
    assert pivoted_df.columns == ["key", "rows", "n_a.x", "n_b"]
    assert_same_rows(pivoted_df, [(1, 3, 0, 2), (2, 1, 1, 0)])


@pytest.mark.parametrize("rows_per_task", [1, 4, 1_000])
def test_throttle_is_exact_for_any_task_size(events, rows_per_task):
    alerts_by_key = {}
    for key, event_time, n in sorted((key, t, n) for n, key, t in EVENTS if key and t):
        alerts = alerts_by_key.setdefault(key, [])
        if alerts and event_time < alerts[-1][1] + timedelta(seconds=195):
            alerts[-1][-1] += 1
        else:
            alerts.append([key, event_time, n, len(alerts) + 1, 0])
    alerts_df = throttle(events, 195, rows_per_task)
    assert_same_rows(
        alerts_df, [alert for alerts in alerts_by_key.values() for alert in alerts]
    )


def test_throttle_converges_in_few_iterations_on_a_month_of_dense_events(
    spark, monkeypatch
):
    rng, offsets, calls, original_fn = random.Random(6), [], [], cooldown._doubled
    for day in range(30):
        offsets += [
            day * DAY + rng.randrange(9 * HOUR, 17 * HOUR) for _ in range(2_000)
        ]
        offsets += [day * DAY + rng.randrange(DAY) for _ in range(60)]
    alert_offsets = []
    for offset in sorted(offsets):
        alert_offsets += (
            [offset] if not alert_offsets or offset >= alert_offsets[-1] + HOUR else []
        )
    monkeypatch.setattr(
        cooldown, "_doubled", lambda *args: calls.append(args) or original_fn(*args)
    )
    rows = [
        (n, "hot", BASE_TIME + timedelta(seconds=offset))
        for n, offset in enumerate(offsets)
    ]
    timeline = Timeline(
        frame(spark, rows, "n long, key string, t timestamp_ntz"), "key", "t", "n"
    )
    alerts_df = throttle(timeline, HOUR, rows_per_task=5_000).select("t")
    assert_same_rows(
        alerts_df,
        [(BASE_TIME + timedelta(seconds=offset),) for offset in alert_offsets],
    )
    assert 0 < len(calls) <= 4


@pytest.mark.parametrize("side, seconds", [("before", [-1, 0]), ("after", [0, 1])])
def test_is_on_side_includes_anchor_timestamp(spark, side, seconds):
    anchor = timestamp_literal("2024-03-10 02:30:00")
    filtered_df = spark.range(-1, 2).where(
        is_on_side(anchor + F.col("id") * duration(1), anchor, side)
    )
    assert [row.id for row in filtered_df.collect()] == seconds


def test_aggregate_covering_intervals(spark, anchors, split_hot_keys):
    rows = [
        (key, t, t + timedelta(seconds=n % 40 * 10), n) for n, key, t in EVENTS if t
    ]
    intervals_df = frame(
        spark, rows, "key string, t timestamp_ntz, until timestamp_ntz, n long"
    )
    expected = []
    for anchor_id, anchor_key, ts in ANCHORS:
        covering = [
            n
            for key, start, end, n in rows
            if anchor_key and ts and key == anchor_key and start <= ts < end
        ]
        expected.append((anchor_id, len(covering), max(covering, default=None)))
    result_df = aggregate_covering_intervals(
        anchors, Timeline(intervals_df, "key", "t"), "until", "n"
    )
    assert_same_rows(result_df.select("id", "spans", "highest"), expected)


def test_connected_components_handles_long_shuffled_chains(spark):
    nodes = random.Random(3).sample(range(-50, 1_000), 90)
    chains = [nodes[:60], nodes[60:88], nodes[88:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(nodes[0], nodes[0]), edges[0][::-1]]
    components_df = connected_components(frame(spark, edges, "a long, b long"))
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


@pytest.mark.parametrize("max_paired_items", [4, 100])
def test_overlap_degrees_match_brute_force(spark, max_paired_items):
    rng = random.Random(4)
    # Most members also have some of items 0 to 2, creating cliques that span several bitset words.
    items = {
        member: {
            *rng.sample(range(40), rng.randrange(6)),
            *rng.sample(range(3), rng.randrange(4)),
        }
        for member in range(300)
    }
    scope = {member: member % 5 == 0 for member in items}
    edges = [
        (a, b)
        for a, b in combinations(items, 2)
        if scope[a] == scope[b] and len(items[a] & items[b]) > 1
    ]
    rows = [(scope[member], member, item) for member in items for item in items[member]]
    member_items_df = frame(spark, rows * 2, "s boolean, m long, i int")
    graph = build_overlap_graph(member_items_df, "s", "m", "i", max_paired_items)
    assert_same_rows(
        graph.degrees, list(Counter(node for edge in edges for node in edge).items())
    )


def test_find_frequent_rows_stays_within_error_bound_when_counters_overflow(spark):
    # In half of the rows, value k has frequency about 1 / (k * (k + 1)). The rest are all distinct.
    skewed_col = F.floor(100_000 / (F.pmod(F.hash("id"), 100_000) + 1))
    value_col = F.when(F.col("id") % 2 == 0, skewed_col).otherwise(-F.col("id"))
    df = spark.range(200_000, numPartitions=3).select(value_col.alias("value"))
    exact_counts = dict(df.groupBy("value").count().where("count > 1").collect())
    approx_counts = dict(find_frequent_rows(df, share=0.01, error=0.005).collect())
    assert {value for value, count in exact_counts.items() if count > 2_000} <= set(
        approx_counts
    )
    assert all(
        1_000 < n <= exact_counts[value] < n + 1_000
        for value, n in approx_counts.items()
    )
