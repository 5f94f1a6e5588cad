"""Tests for reading and writing CSV files. All file contents are synthetic."""

from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from dispatchlens.cli import main
from dispatchlens.plans.exports.reporting import (
    MissingTableError,
    report_from_csv_files,
)
from dispatchlens.sources.csv_files import read_csv_folder, read_csv_texts
from dispatchlens.sources.csv_output import read_written_csv, write_csv, write_wide_csv
from dispatchlens.sources.records import CsvLayout, parse_csv
from tests.compare import assert_same_rows, read_csv_output
from tests.made_up import COMPLETE_ARCHIVE_MEMBERS, POLLS_CSV, frame, write_files


def test_csv_output_round_trips_edge_case_strings(spark, tmp_path):
    tokens = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "é", "\0", "﻿", "null"]
    texts = [
        None,
        "x" * 100_000,
        *{"".join(parts) for parts in product(tokens, repeat=3)},
    ]
    timestamps = [None, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.min, datetime.max]
    rows = [(n, timestamps[n % 4], text) for n, text in enumerate(texts)]
    df = frame(spark, rows, "n long, t timestamp_ntz, text string")
    assert_same_rows(write_csv(df, str(tmp_path)), rows)
    external_reader_texts = {
        int(row["n"]): row["text"] for row in read_csv_output(tmp_path)
    }
    assert external_reader_texts == {n: text or "" for n, _, text in rows}


def test_csv_output_overwrites_existing_output_and_supports_single_file(
    spark, tmp_path
):
    write_csv(spark.range(100, numPartitions=4), str(tmp_path))
    assert [file.read_text().split()[0] for file in tmp_path.glob("*.csv")] == [
        "id"
    ] * 4
    write_csv(spark.range(3, numPartitions=3), str(tmp_path), single_file=True)
    (file,) = tmp_path.glob("*.csv")
    assert sorted(file.read_text().split()) == ["0", "1", "2", "id"]


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    long_text = (POLLS_CSV + "\r\n") * 60
    files = {
        "a+b %20/polling.csv": long_text.encode(),
        "latin/polling.csv": long_text.encode() + b"caf\xe9\n",
        "empty/orders.csv": b"",
        **dict(COMPLETE_ARCHIVE_MEMBERS),
    }
    input_dir = write_files(tmp_path, files)

    def read_lines(**options) -> list:
        parsed = parse_csv(read_csv_folder(spark, input_dir, **options))
        return parsed.rows.drop("fields", "other_columns").collect()

    unsplit_rows = read_lines()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        assert_same_rows(read_lines(whole_file_bytes=500), unsplit_rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    file_problems = {
        (Path(row.path).parent.name, row.problem)
        for row in unsplit_rows
        if row.line_no == 1
    }
    assert {("latin", "not_utf8"), ("empty", "missing_column")} < file_problems


def test_layouts_support_custom_time_column_and_types(spark, tmp_path):
    layout = CsvLayout("meters.csv", "read_at", {"meter": "string", "kw.h": "double"})
    content = b"kw.h,meter,read_at\n1.5,007,2024-01-01T00:00:00.25\nmuch,008,\n"
    input_dir = write_files(tmp_path, {"meters.csv": content})
    parsed = parse_csv(read_csv_folder(spark, input_dir, [layout]), [layout])
    expected_row = (2, "007", 1.5, datetime(2024, 1, 1, 0, 0, 0, 250_000))
    assert_same_rows(parsed.table(layout).drop("source"), [expected_row])
    assert_same_rows(
        parsed.problems().drop("path"), [("meters.csv", 3, "bad_value", "much,008,")]
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", dict(COMPLETE_ARCHIVE_MEMBERS[:2]))
    with pytest.raises(MissingTableError, match="supplies: connectivity_status$"):
        report_from_csv_files(spark, input_dir, str(tmp_path / "out"))


def test_load_command_writes_tables_and_reports_missing_files_and_columns(
    spark, tmp_path
):
    files = {
        **dict(COMPLETE_ARCHIVE_MEMBERS),
        "partial/polling.csv": b"device_id,status_code\n",
    }
    main(["load", write_files(tmp_path / "in", files), str(tmp_path / "out")])

    def read_table(name: str):
        return spark.read.parquet(str(tmp_path / "out" / name))

    assert sorted(row.line_no for row in read_table("orders").collect()) == [
        2,
        3,
        5,
        8,
        10,
    ]
    loaded_counts = dict(
        read_table("accounts").groupBy("file_name").sum("good_records").collect()
    )
    assert loaded_counts == {
        "orders.csv": 5,
        "polling.csv": 8,
        "connectivity_status.csv": 3,
    }
    assert (
        read_table("polling").count(),
        read_table("connectivity_status").count(),
    ) == (8, 3)
    assert_same_rows(
        read_table("problems")
        .where("path LIKE '%/partial%'")
        .select("file_name", "problem", "detail"),
        [
            ("orders.csv", "absent_file", None),
            ("connectivity_status.csv", "absent_file", None),
            ("polling.csv", "missing_column", "error_code,creation_time"),
        ],
    )


def test_csv_text_parsing_is_independent_of_chunk_size(spark):
    texts = [POLLS_CSV, POLLS_CSV.rstrip(), "\n" * 7, "", None]
    rows = [(str(index), "polling.csv", text) for index, text in enumerate(texts)]
    files = frame(spark, rows, "path string, file_name string, text string")
    chunked, unchunked = (
        parse_csv(read_csv_texts(files, chunk_size)) for chunk_size in (3, 1_000)
    )
    assert chunked.files().count() == len(texts)
    assert_same_rows(
        *[parsed.rows.drop("other_columns") for parsed in (chunked, unchunked)]
    )


def test_files_in_hidden_directories_are_reported(spark, tmp_path):
    files = {
        f"{subdir}/polling.csv": POLLS_CSV.encode()
        for subdir in ("_a", ".b/c", "_d=1", "e")
    }
    parsed = parse_csv(read_csv_folder(spark, write_files(tmp_path, files)))
    problems = {
        Path(row.path).parent.name: row.problem for row in parsed.files().collect()
    }
    assert problems == {
        "_a": "hidden_folder",
        "c": "hidden_folder",
        "_d=1": None,
        "e": None,
    }


def test_wide_csv_output_reads_back_as_flat_csv(spark, tmp_path):
    texts = [None, "", " a ", '"', "a,b", "two\nlines", "\r", "back\\"]
    rows = [
        (text, [n, 0], datetime(2024, 3, 10, 2, 30, 0, n))
        for n, text in enumerate(texts)
    ]
    df = frame(
        spark, rows, "text string, counts array<long>, t timestamp_ntz"
    ).repartition(3)
    headers = ["text", 'a "b"', "c,d", "t"]
    write_wide_csv(df, headers, f"{tmp_path}/wide")
    flat_df = df.selectExpr("text", "counts[0]", "counts[1]", "t").toDF(*headers)
    assert_same_rows(
        read_written_csv(spark, f"{tmp_path}/wide", flat_df.schema), flat_df
    )
    assert {tuple(row) for row in read_csv_output(tmp_path / "wide")} == {
        tuple(headers)
    }
