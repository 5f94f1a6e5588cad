"""Test the report on a small synthetic dataset with hand-computed expected results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dispatchlens.domain import REPORT_WINDOWS
from dispatchlens.functions.columns import MissingColumnsError
from dispatchlens.functions.time import TimeWindow
from dispatchlens.operators.pivot import TooManyColumnsError
from dispatchlens.plans.reports.connectivity import (
    Dataset,
    connectivity_report,
    order_connectivity_report,
    write_report,
)
from dispatchlens.plans.reports.custom_windows import report_custom_windows
from dispatchlens.plans.reports.layout import CODE_PREFIX, DeclaredCodes, total_column
from tests.compare import assert_same_rows, read_csv_output
from tests.made_up import write_tables


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-01 {time_of_day}")


ORDERS = [
    (1, 10, at("12:00")),
    (2, 20, at("12:00")),
    (3, 30, at("12:00")),
    (4, None, at("12:00")),
    (5, 10, datetime(2024, 1, 3)),
    (6, 20, at("09:00")),
    (7, 10, None),
]
POLLS = [
    (10, at("10:59:59.999"), 200, None),
    (10, at("11:00"), 200, None),
    (10, at("11:56:59.999"), 500, "SERVER_ERROR"),
    (10, at("11:57"), 0, "TIMEOUT"),
    (10, at("12:00"), 200, None),
    (10, at("12:03"), 401, "AUTH_ERROR"),
    (10, at("12:03:00.001"), 200, None),
    (20, at("11:59"), 200, None),
    (20, at("11:59"), None, "TIMEOUT"),
    (20, at("12:01"), 200, None),
    (20, at("12:01"), 200, None),
    (20, at("12:01"), 0, "TIMEOUT"),
    (None, at("11:58"), 200, None),
    (99, at("12:00"), 200, None),
    (10, None, 200, None),
]
STATUSES = [
    (10, at("08:00"), "OFFLINE"),
    (10, at("09:00"), "ONLINE"),
    (10, at("12:00"), "ONLINE"),
    (10, at("12:30"), None),
    (20, at("11:00"), "OFFLINE"),
    (20, at("11:00"), "ONLINE"),
]
EXPECTED_REPORT_ROWS = [
    (2, 2, 4, at("12:00"), at("12:00"), at("12:00"), "ONLINE"),
    (2, 3, 2, at("11:59"), at("12:01"), at("11:00"), "OFFLINE"),
    (0, 0, 0, None, None, None, "UNKNOWN"),
    (0, 0, 0, None, None, None, "UNKNOWN"),
    (0, 0, 0, at("12:03:00.001"), None, at("12:30"), "UNKNOWN"),
    (0, 0, 0, None, at("11:59"), None, "UNKNOWN"),
    (0, 0, 0, None, None, None, "UNKNOWN"),
]
NO_CODES = DeclaredCodes((), ())


@pytest.fixture(scope="module")
def dataset(spark) -> Dataset:
    log_schema = "seq long, device_id long, creation_time timestamp_ntz"
    schemas = [
        "_c0 long, order_id long, device_id long, order_creation_time timestamp_ntz",
        f"{log_schema}, status_code int, error_code string",
        f"{log_schema}, status string",
    ]
    indexed_rows = [
        [(n, *row) for n, row in enumerate(rows)] for rows in (ORDERS, POLLS, STATUSES)
    ]
    return Dataset(*map(spark.createDataFrame, indexed_rows, schemas))


def get_nonzero_code_counts(row) -> dict[str, int]:
    fields = zip(row.__fields__, row)
    return {
        name.removeprefix(CODE_PREFIX): count
        for name, count in fields
        if name.startswith(CODE_PREFIX) and count
    }


def test_report_handles_window_bounds_ties_and_nulls(dataset):
    report_df = connectivity_report(dataset, codes=NO_CODES)
    assert_same_rows(
        report_df,
        [order + metrics for order, metrics in zip(ORDERS, EXPECTED_REPORT_ROWS)],
    )


def test_codes_are_discovered_per_window(dataset):
    report_df = connectivity_report(dataset, codes=None)
    assert len(report_df.columns) == 26
    assert get_nonzero_code_counts(report_df.where("order_id = 2").first()) == {
        "3minbefore_200": 1,
        "3minafter_0": 1,
        "3minafter_200": 2,
        "OneHourBefore_200": 1,
        "3minbefore_TIMEOUT": 1,
        "3minbefore_WITHOUT_ERR": 1,
        "3minafter_TIMEOUT": 1,
        "3minafter_WITHOUT_ERR": 2,
        "OneHourBefore_TIMEOUT": 1,
        "OneHourBefore_WITHOUT_ERR": 1,
    }


def test_legacy_layout_repeats_ties_matches_null_devices_and_fills_nulls(dataset):
    rows = connectivity_report(dataset, codes=None, compat=True).collect()
    assert sorted(row.order_id for row in rows) == [1, *[2] * 6, 3, 4, 5, 6, 6, 7]
    (null_device_row,) = [row for row in rows if row.order_id == 4]
    assert null_device_row[1:6] == (0, "2024-01-01 12:00:00.000000", 1, 0, 1)
    assert null_device_row[-4:] == ("2024-01-01 11:58:00.000000", "0", "0", "UNKNOWN")
    assert get_nonzero_code_counts(null_device_row)["3minbefore_200"] == 1


def test_windows_and_codes_are_configurable(dataset):
    report_df = connectivity_report(
        dataset,
        windows=[TimeWindow("near", -60, 60)],
        codes=DeclaredCodes([200], ["200"]),
    )
    assert report_df.columns[3:6] == [
        total_column("near"),
        f"{CODE_PREFIX}near_200_x",
        f"{CODE_PREFIX}near_200_y",
    ]
    assert report_df.where("order_id = 2").first()[3:6] == (5, 3, 0)


def test_report_preserves_string_keys_extra_columns_and_duplicate_orders(dataset):
    orders_df, polls_df, statuses_df = (
        df.withColumn("device_id", F.concat(F.lit("d-"), "device_id")) for df in dataset
    )
    orders_df = orders_df.where("order_id = 2").withColumn("shop.name", F.lit("corner"))
    report_df = connectivity_report(
        Dataset(orders_df.union(orders_df), polls_df, statuses_df), codes=NO_CODES
    )
    assert_same_rows(
        report_df, [(2, "d-20", at("12:00"), "corner", *EXPECTED_REPORT_ROWS[1])] * 2
    )


def test_report_preserves_orders_when_logs_are_empty(dataset):
    orders_only = Dataset(
        dataset.orders, dataset.polls.limit(0), dataset.statuses.limit(0)
    )
    report_df = connectivity_report(orders_only, codes=None)
    assert_same_rows(report_df, [order + EXPECTED_REPORT_ROWS[2] for order in ORDERS])


def test_missing_column_error_includes_column_name(dataset):
    with pytest.raises(
        MissingColumnsError, match="polling lacks required columns: error_code"
    ):
        connectivity_report(dataset._replace(polls=dataset.polls.drop("error_code")))


def test_report_raises_on_too_many_code_columns(spark, dataset):
    polls_df = spark.range(3_400).select(
        F.lit(10).alias("device_id"),
        F.lit("2024-01-01 12:00:00").cast("timestamp_ntz").alias("creation_time"),
        F.lit(500).alias("status_code"),
        F.col("id").cast("string").alias("error_code"),
    )
    with pytest.raises(TooManyColumnsError, match="more than 10,000 code columns"):
        connectivity_report(dataset._replace(polls=polls_df), codes=None)


def test_discovered_code_counts_sum_to_window_totals(odd):
    polls_df = odd.polls.withColumn("error_code", F.concat(F.lit("E"), "error_code"))
    for row in connectivity_report(
        Dataset(odd.orders, polls_df, odd.statuses), codes=None
    ).collect():
        for window in REPORT_WINDOWS:
            counts = {
                k: n
                for k, n in get_nonzero_code_counts(row).items()
                if k.startswith(window.name)
            }
            error_prefixes = f"{window.name}_E", f"{window.name}_WITHOUT_ERR"
            error_code_total = sum(
                n for name, n in counts.items() if name.startswith(error_prefixes)
            )
            assert (
                sum(counts.values()) - error_code_total
                <= error_code_total
                == row[total_column(window.name)]
            )


def test_write_report_has_no_code_column_limit(spark, dataset, tmp_path):
    polls_df = spark.range(3_400).select(
        F.lit(10).alias("device_id"),
        F.lit("2024-01-01 12:00:00").cast("timestamp_ntz").alias("creation_time"),
        F.lit(500).alias("status_code"),
        F.concat(F.lit("E"), "id").alias("error_code"),
    )
    compact_df = write_report(
        dataset._replace(polls=polls_df), str(tmp_path), codes=None
    )
    assert max(row.code_counts.count("=") for row in compact_df.collect()) == 3 * 3_401
    csv_rows = read_csv_output(tmp_path)
    assert len(csv_rows) == dataset.orders.count()
    for row in csv_rows:
        code_counts = [
            int(count)
            for header, count in row.items()
            if header.startswith(CODE_PREFIX)
        ]
        totals = [int(row[total_column(window.name)]) for window in REPORT_WINDOWS]
        assert len(code_counts) == 3 * 3_401 and sum(code_counts) == 2 * sum(totals)


def test_report_supports_many_custom_windows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        device_orders=[(1, 1, at("12:00:00"), 0)],
        polling_events=[(1, 1, at("11:00:00"), 200, None, at("11:00:00"))],
        report_windows=[(f"last {seconds}", -seconds, 0) for seconds in range(12_000)],
    )
    totals = (
        report_custom_windows(spark, data_dir).agg(F.count("*"), F.sum("polls")).first()
    )
    assert totals == (12_000, 12_000 - 3_600)


def test_typed_logs_require_only_columns_used_by_report(spark, odd, tmp_path):
    inputs = {"device_orders": odd.orders, "polling_events": odd.polls}
    for table_name, df in {**inputs, "connectivity_status": odd.statuses}.items():
        df.drop("seq", "received_time").write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    assert order_connectivity_report(spark, str(tmp_path)).count() == odd.orders.count()
