"""Exports from other systems: string IDs, other time formats and undeclared types. All synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from dispatchlens.cli import main
from dispatchlens.functions.csv_fields import TIME_FORMATS
from dispatchlens.plans.exports.reporting import (
    archive_to_csv_report,
    foreign_export_report,
)
from dispatchlens.sources.csv_files import read_csv_texts
from dispatchlens.sources.records import export_layouts, parse_csv
from tests.compare import read_csv_output
from tests.made_up import frame, build_tar_archive, write_files, write_tables

ORDER = "0b9e7f1c-0000-4000-8000-000000000001"
DEVICE = "5d2a44e0-0000-4000-8000-000000000002"
FILES = {
    "dataset/orders.csv": f",order_id,device_id,order_creation_time,note,Note\n"
    f"0,{ORDER},{DEVICE},2024-03-10T03:30:00+01:00,ring,1.5\n",
    "dataset/polling.csv": f"device_id,creation_time,status_code,error_code\n"
    f"{DEVICE},1710037740,200,\n{DEVICE},2024-03-10 02:31:00Z,503,BUSY\n",
    "dataset/connectivity_status.csv": f"device_id,creation_time,status\n"
    f"{DEVICE},2024-03-10,ONLINE",
}
MEMBERS = {name: text.encode() for name, text in FILES.items()}


def test_parses_text_ids_and_time_formats(spark):
    cases = {
        "7.0,2024-02-29": ("7", datetime(2024, 2, 29)),
        "007,0000000001": ("007", datetime(1970, 1, 1, 0, 0, 1)),
        "-7.0,2024-03-10T02:30:00.25Z": (
            "-7.0",
            datetime(2024, 3, 10, 2, 30, 0, 250_000),
        ),
        ".0,2024-03-10 00:10:00-00:30": (".0", datetime(2024, 3, 10, 0, 40)),
        '" a""b.0",2024-01-01 01:00:00+05:45': (
            ' a"b.0',
            datetime(2023, 12, 31, 19, 15),
        ),
        "7.00,NA": ("7.00", None),
    }
    invalid_times = [
        "2023-02-29",
        "171003774",
        "2024-03-10Z",
        "2024-03-10 02:30:00+0100",
        "0000-01-01",
    ]
    records = [*cases, *[f"1,{time}" for time in invalid_times]]
    text = "device_id,creation_time,status\n" + "".join(
        f"{record},x\n" for record in records
    )
    layout = export_layouts(text_ids=True, time_formats=list(TIME_FORMATS))[-1]
    schema = "path string, file_name string, text string"
    files = frame(spark, [("", layout.file_name, text)], schema)
    parsed = parse_csv(read_csv_texts(files), [layout])
    valid_rows = sorted(
        parsed.table(layout).select("line_no", "device_id", "creation_time").collect()
    )
    assert [row[1:] for row in valid_rows] == list(cases.values())
    assert [row.problem for row in parsed.problems().collect()] == ["bad_time"] * len(
        invalid_times
    )


@pytest.mark.parametrize("source", ["archives", "csv"])
def test_cli_builds_full_report_with_uuid_keys(spark, tmp_path, source):
    files = (
        MEMBERS
        if source == "csv"
        else {"one.tar": build_tar_archive(list(MEMBERS.items()))}
    )
    options = f"--source {source} --text-ids --time-formats date unix offset --error-codes BUSY"
    main(
        [
            "report",
            write_files(tmp_path / "in", files),
            f"{tmp_path}/out",
            *options.split(),
        ]
    )
    (row,) = read_csv_output(tmp_path / "out" / "report")
    assert list(row.values())[:5] == [
        ORDER,
        DEVICE,
        "2024-03-10 02:30:00.000000",
        "1.5",
        "ring",
    ]
    assert row["tot_cnt_of_poll_stat_code_evnt_3minbefore_200"] == "1"
    assert row["tot_cnt_of_poll_stat_code_evnt_3minafter_BUSY"] == "1"
    assert row["TIME_OF_MOST_RECENT_CON_STAT"] == "2024-03-10 00:00:00.000000"
    assert read_csv_output(tmp_path / "out" / "problems") == []


def test_strict_parsing_is_the_default(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        export_archives=[(1, "one.tar", build_tar_archive(list(MEMBERS.items())))],
    )
    assert archive_to_csv_report(spark, data_dir).isEmpty()
    (row,) = foreign_export_report(spark, data_dir).collect()
    assert row[:7] == (ORDER, DEVICE, datetime(2024, 3, 10, 2, 30), "ring", 1, 1, 1)
    assert len(row) == 35 and row[-1] == "ONLINE"


def test_schema_is_inferred_across_files_and_persisted(spark, tmp_path):
    header = "order_id,device_id,order_creation_time"
    files = {
        "a/orders.csv": f"{header},paid,Paid,blank\n1,a,2024-01-01 00:00:00,True,1,\nx,b,soon,,,\n",
        "b/orders.csv": f"Paid,{header}\n0.5,2,7,\n",
    }
    input_dir = write_files(
        tmp_path / "in", {name: text.encode() for name, text in files.items()}
    )
    main(["load", input_dir, f"{tmp_path}/out", "--infer-types"])
    orders = pq.read_table(tmp_path / "out" / "orders").sort_by("order_id")
    assert orders.to_pydict() == {
        "order_id": [1, 2],
        "device_id": ["a", "7"],
        "order_creation_time": [datetime(2024, 1, 1), None],
        "paid": [True, None],
        "Paid": [1.0, 0.5],
        "blank": [None, None],
    }
    assert pq.read_table(tmp_path / "out" / "problems")["problem"].to_pylist() == [
        "bad_time"
    ]
