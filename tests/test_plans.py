"""Test the physical plan properties that determine whether jobs scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F

from dispatchlens.catalog import JOBS
from dispatchlens.domain import REPORT_WINDOWS, log_timeline, order_timeline
from dispatchlens.functions.time import TimeWindow, duration, timestamp_literal
from dispatchlens.operators.joins import (
    balanced_join,
    equi_join,
    skew_aware_inner_join,
    lookup_join,
)
from dispatchlens.operators.overlap import build_overlap_graph
from dispatchlens.operators.probe import JUST_AFTER, Probe
from dispatchlens.operators.skew import WeightedKeys, find_hot_keys
from dispatchlens.operators.sweep import SumBefore
from dispatchlens.operators.timeline import Timeline
from dispatchlens.plans.exports.uploads import parse_uploaded_files
from dispatchlens.plans.quality.profiles import profile_table
from dispatchlens.plans.reports.connectivity import Dataset, connectivity_report
from dispatchlens.plans.reports.discovery import CODE_COUNTS, discover_code_counts
from dispatchlens.sources.tables import ORDER_COLUMNS, Tables
from dispatchlens.storage.scratch import materialize
from tests.made_up import HOT_DEVICE_ID, HOT_KEY_ROWS, START_TIME, frame

ORDER_JOBS = [name for name, job in JOBS.items() if ".plans.orders." in job.__module__]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_report_plan_has_one_shuffle_and_no_joins(odd, plan):
    plan_text = plan(connectivity_report(Dataset.from_tables(odd)))
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1
    assert "Join" not in plan_text
    assert "received_time" not in plan_text
    assert (
        "PushedFilters: [IsNotNull(creation_time), IsNotNull(device_id)]" in plan_text
    )


def test_discovered_codes_are_indexed_in_order_without_broadcast_hint(
    spark, split_hot_keys
):
    noon = timestamp_literal("2024-01-01 12:00:00")
    device_col = F.lit(1).alias("device_id")
    orders_df = spark.range(1).select(device_col, noon.alias("order_creation_time"))
    polls_df = spark.range(1_500).select(
        device_col,
        noon.alias("creation_time"),
        F.lit(500).alias("status_code"),
        F.concat(F.lit("E"), F.col("id") % 1_000).alias("error_code"),
    )
    counts = discover_code_counts(
        order_timeline(orders_df), log_timeline(polls_df), max_columns=None
    )
    error_counts = sorted((f"E{i}", 2 if i < 500 else 1) for i in range(1_000))
    expected = [
        ((breakdown, window.name, code), count)
        for breakdown, codes in (
            ("status_code", [(500, 1_500)]),
            ("error_code", error_counts),
        )
        for window in REPORT_WINDOWS
        for code, count in codes
    ]
    dense_counts = counts.join_to(orders_df).first()[CODE_COUNTS]
    assert list(zip(counts.columns, dense_counts, strict=True)) == expected
    with redirect_stdout(StringIO()) as plan_output:
        counts.sparse.explain("extended")
    assert (
        "Join" in plan_output.getvalue()
        and "strategy=broadcast" not in plan_output.getvalue()
    )


@pytest.mark.parametrize("name", ORDER_JOBS)
def test_order_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_dir, plan, name
):
    plan_text = plan(JOBS[name](spark, odd_dir))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan_text
    )


@pytest.mark.parametrize(
    "step_seconds", [0.001, 0], ids=["running clock", "frozen clock"]
)
def test_hot_key_is_counted_across_partitions_without_pairwise_join(
    spark, step_seconds
):
    num_rows = 600_000
    time_col = timestamp_literal("2024-01-01") + F.col("id") * duration(step_seconds)
    df = spark.range(num_rows).select(
        "id", (F.col("id") * 0).alias("key"), time_col.alias("time")
    )
    timeline = Timeline(df, "key", "time", "id")
    probe = Probe(timeline, timeline)
    totals_df = probe.attach(
        probe.totals(F.lit(1), [TimeWindow("near", -3_600, 3_600)])
    )
    assert totals_df.agg(F.sum("near")).first()[0] == num_rows * num_rows
    sweep_df = probe.interleave([JUST_AFTER]).fold(n=SumBefore(F.lit(1))).rows
    assert get_max_partition_fraction(sweep_df.where(F.hash("*") != 0)) < 0.4


def test_equi_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(2_000, numPartitions=1).select(
        "id", (F.col("id") * 0).alias("key")
    )
    assert get_max_partition_fraction(equi_join(df, df, "key")) < 0.4


def make_single_timestamp_dataset(spark, num_orders: int, num_polls: int) -> Dataset:
    """Build orders and polls for one device and timestamp, with a distinct error code per poll."""
    device_col = F.lit(1).alias("device_id")
    time_col = timestamp_literal("2024-01-01")
    log_df = spark.range(num_polls, numPartitions=1).select(
        device_col,
        time_col.alias("creation_time"),
        F.lit(500).alias("status_code"),
        F.col("id").cast("string").alias("error_code"),
        F.lit("ONLINE").alias("status"),
    )
    orders_df = spark.range(num_orders, numPartitions=1).select(
        "id", device_col, time_col
    )
    return Dataset(
        orders_df.toDF(*ORDER_COLUMNS), log_df.drop("status"), log_df.limit(0)
    )


def test_tied_poll_fan_out_is_distributed_across_partitions(spark, plan):
    report_df = connectivity_report(
        make_single_timestamp_dataset(spark, 20, 200), compat=True
    )
    assert report_df.count() == 20 * 200 * 200
    assert get_max_partition_fraction(report_df) < 0.4 and "Join" not in plan(report_df)


def test_many_to_many_join_is_distributed_across_partitions(spark):
    orders_df, polls_df, _ = make_single_timestamp_dataset(spark, 1_500, 1_500)
    codes_df = polls_df.select("device_id", "error_code").toDF("device", "error_code")
    joined_df = skew_aware_inner_join(orders_df, codes_df, ["device_id"], ["device"])
    assert joined_df.distinct().count() == joined_df.count() == 1_500**2
    assert get_max_partition_fraction(joined_df) < 0.4


def test_overlap_join_distributes_large_area_across_partitions(spark, monkeypatch):
    joined_dfs = []

    def spy_balanced_join(*args):
        joined_dfs.append(balanced_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(
        "dispatchlens.operators.overlap.balanced_join", spy_balanced_join
    )
    # All members share item 0, and each shares a second item with exactly two other members.
    item_col = F.explode(F.array(F.lit(0), 1 + F.floor(F.col("id") / 3))).alias("item")
    df = spark.range(1_500).select(F.lit(1).alias("area"), "id", item_col)
    degrees_df = build_overlap_graph(
        df, "area", "id", "item", max_paired_items=1
    ).degrees
    assert sorted(degrees_df.collect()) == [(member, 2) for member in range(1_500)]
    assert get_max_partition_fraction(joined_dfs[0]) < 0.4


def test_split_sweep_samples_once_and_pushes_down_filter(
    odd, plan, split_hot_keys, monkeypatch
):
    uncached_flags = []
    original_sample = type(odd.polls).sample

    def spy_sample(df, *args):
        uncached_flags.append("InMemoryTableScan" not in plan(df))
        return original_sample(df, *args)

    monkeypatch.setattr(type(odd.polls), "sample", spy_sample)
    plan_text = plan(connectivity_report(Dataset.from_tables(odd)))
    assert (sum(uncached_flags), plan_text.count("polling_events.parquet")) == (1, 2)
    assert re.search(
        rf"PushedFilters: .*(In|EqualTo)\(device_id, ?.*{HOT_DEVICE_ID}", plan_text
    )


def test_hot_key_is_detected_in_highly_compressed_data(spark):
    df = materialize(spark.range(3_000_000).select(F.lit(7).alias("key")), "same-key")
    assert find_hot_keys(WeightedKeys(df)).values == (7,)


@pytest.mark.parametrize("count", [3_000, 9_000])
def test_profile_partition_count_scales_with_table_size(
    spark, plan, split_hot_keys, count
):
    time_col = timestamp_literal("2024-01-01") + F.col("id") * duration(1)
    df = spark.range(count).select(
        "id", (F.col("id") * 0).alias("device_id"), time_col.alias("time")
    )
    profile_df = profile_table(materialize(df, "one-device"), "log", "time", ["id"])
    plan_text = plan(profile_df)
    partition_counts = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan_text)
    assert [count / int(num_partitions) for num_partitions in partition_counts] == [
        HOT_KEY_ROWS
    ]
    assert (
        re.search(r"\(\d+\) (Exchange|Sort|\w*Aggregate)", plan_text)[1] == "Exchange"
    )
    assert profile_df.first()[:6] == ("log", count, 0, 0, 0, 0)


def test_profile_aggregates_hot_timestamp_before_shuffle(spark, plan, split_hot_keys):
    polls_df = materialize(
        make_single_timestamp_dataset(spark, 0, 900).polls, "frozen-clock"
    )
    profile_df = profile_table(
        polls_df, "log", "creation_time", ["status_code", "error_code"]
    )
    assert profile_df.collect()[0][:6] == ("log", 900, 0, 0, 1, 1)
    assert set(
        re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan(profile_df))
    ) == {"1"}


@pytest.mark.parametrize(
    "copies", [1, HOT_KEY_ROWS], ids=["ordinary instants", "hot instants"]
)
def test_profile_compares_nulls_and_strings_exactly(spark, split_hot_keys, copies):
    identical = [[(None, None), (None, None)], [(500, "a"), (500, "a")]]
    conflicting = [
        [(None, None), (0, None)],
        [(0, None), (0, "")],
        [(0, "a"), (0, "A")],
    ]
    keyed_rows = [
        (device, START_TIME, *row)
        for device, pair in enumerate(identical + conflicting)
        for row in pair
    ]
    null_key_rows = [
        (*key, code, None) for key in [(None, START_TIME), (1, None)] for code in (0, 1)
    ]
    schema = "device_id long, time timestamp_ntz, code int, error string"
    df = frame(spark, (keyed_rows + null_key_rows) * copies, schema)
    profile_df = profile_table(df, "log", "time", ["code", "error"])
    assert profile_df.collect() == [
        ("log", 14 * copies, 2 * copies, 2 * copies, 5, 3, START_TIME, START_TIME)
    ]


@pytest.fixture
def eager_skew_handling(spark):
    """Return a session with a 10 KB AQE skew threshold and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


def test_lookup_join_with_own_aggregate_splits_skewed_partition(
    eager_skew_handling, plan
):
    key_col = F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(1).alias("key")
    df = eager_skew_handling.range(100_000, numPartitions=8).select(
        key_col, F.xxhash64("id")
    )
    key_counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df) -> bool:
        assert joined_df.toArrow().num_rows == 100_000
        return "skew=true" in plan(joined_df)

    assert uses_skew_join(lookup_join(df, key_counts_df, ["key"]))
    assert not uses_skew_join(df.join(key_counts_df, "key"))


def test_csv_parsing_codegen_stays_under_jit_method_size_limit(spark, odd_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    parse_uploaded_files(Tables(session, odd_dir)).rows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8_000
