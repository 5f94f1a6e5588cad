"""Test archive jobs against a reference that extracts in memory and runs the CSV jobs' SQL."""

import gzip
import io
import tarfile
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dispatchlens.cli import main
from dispatchlens.plain_sql import load_job_sql
from dispatchlens.plans.exports.archives import (
    archive_audit,
    archive_scan,
    audit_archives,
)
from dispatchlens.plans.exports.loading import csv_scan
from dispatchlens.plans.exports.reporting import (
    archive_to_csv_report,
    csv_files_to_report,
)
from dispatchlens.plans.reports.layout import CODE_PREFIX
from dispatchlens.sources.archives import (
    DATA_MEMBERS,
    archive_digests,
    read_archives,
    scan_archives,
)
from dispatchlens.sources.folders import list_files
from dispatchlens.sources.records import CsvLayout, parse_csv
from dispatchlens.streaming.ingest import (
    QUARANTINE,
    ArchiveIngest,
    stream_archive_ingest,
)
from tests.compare import assert_same_rows, read_csv_output, run_sql
from tests.made_up import (
    COMPLETE_ARCHIVE_MEMBERS,
    build_edge_case_archives,
    build_tar_archive,
    write_files,
    write_tables,
)

WINDOWS = {"3minbefore": (-180, 0), "3minafter": (0, 180), "OneHourBefore": (-3600, 0)}


def extract_data_members(content: bytes | None) -> dict[str, bytes]:
    """Extract the three data members, or return {} if the archive is incomplete or unreadable."""
    try:
        tar_bytes = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
        with tarfile.open(fileobj=io.BytesIO(tar_bytes)) as archive:
            files = {
                member.name.removeprefix("./"): archive.extractfile(member).read()
                for member in archive
                if member.isfile()
            }
        has_end_marker = tar_bytes[archive.offset :].startswith(bytes(1024))
        return {name: files[name] for name in DATA_MEMBERS} if has_end_marker else {}
    except (TypeError, EOFError, KeyError, tarfile.TarError):
        return {}


def unpack_archives(data_dir: str, output_dir: Path, skip_copies: bool = False) -> str:
    """Write a data directory whose export files are the UTF-8 members of the complete archives.

    Each file ID is the archive ID with the member index appended as one digit.
    """
    archives = pq.read_table(f"{data_dir}/export_archives.parquet").to_pylist()
    if skip_copies:
        archives = {archive["content"]: archive for archive in archives}.values()
    files = [
        (
            10 * archive["archive_id"] + member_index,
            "",
            Path(name).name,
            content.decode(),
        )
        for archive in archives
        for member_index, (name, content) in enumerate(
            extract_data_members(archive["content"]).items()
        )
        if content.decode(errors="ignore").encode() == content
    ]
    return write_tables(output_dir, export_files=files)


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_scan(spark, data_dir, tmp_path):
    _, polls = run_sql(load_job_sql(csv_scan), unpack_archives(data_dir, tmp_path))
    expected = [(file_id // 10, *record) for file_id, *record in polls]
    assert_same_rows(archive_scan(spark, data_dir), expected)


def test_report(spark, data_dir, tmp_path):
    unpacked_dir = unpack_archives(data_dir, tmp_path)
    _, polls = run_sql(load_job_sql(csv_scan), unpacked_dir)
    _, report = run_sql(load_job_sql(csv_files_to_report), unpacked_dir)

    def format_code_counts(device_id, order_time) -> str:
        counts = defaultdict(int)
        for _, _, poll_device_id, poll_time, status, error in polls:
            if poll_device_id != device_id or None in (
                device_id,
                poll_time,
                order_time,
            ):
                continue
            for window, (start, end) in WINDOWS.items():
                if start <= (poll_time - order_time).total_seconds() <= end:
                    counts[window, status] += status is not None
                    counts[window, error or "WITHOUT_ERR"] += 1
        return ";".join(
            sorted(f"{window}_{code}={n}" for (window, code), n in counts.items() if n)
        )

    expected = [(*row[:6], format_code_counts(*row[1:3]), *row[-4:]) for row in report]
    assert_same_rows(archive_to_csv_report(spark, data_dir), expected)


def test_ingest(spark, data_dir, tmp_path):
    record_ctes = load_job_sql(csv_scan).rpartition("SELECT")[0]
    summary_sql = """
        SELECT replace(file_name, '.csv', ''), coalesce(record_time::DATE::VARCHAR, 'undated'),
               count(*), count(DISTINCT device_id)
        FROM good GROUP BY 1, 2
    """
    _, expected = run_sql(
        record_ctes + summary_sql, unpack_archives(data_dir, tmp_path, skip_copies=True)
    )
    assert_same_rows(stream_archive_ingest(spark, data_dir), expected)


def test_audit(spark, odd):
    audit_df = archive_audit(spark, odd.folder).join(odd.export_archives, "archive_id")
    unreadable = ("unreadable", None, None, None)
    assert {row.file_name: row[1:5] for row in audit_df.collect()} == {
        "good.tar.gz": ("ok", None, 3, 0),
        "../cluttered.tar.gz": ("ok", None, 8, 2),
        "latin.tar.gz": ("ok", None, 3, 0),
        "headless.tar": ("missing_column", "connectivity_status.csv,orders.csv", 3, 0),
        "short.tar": ("missing_member", "connectivity_status.csv,polling.csv", 1, 0),
        "null.tar.gz": unreadable,
        "text.tar.gz": unreadable,
        "cut.tar.gz": unreadable,
        "cut-in-checksum.tar.gz": unreadable,
        "cut-in-header.tar": unreadable,
        "flipped.tar": unreadable,
        "flipped.tar.gz": unreadable,
        "flipped-and-cut.tar": unreadable,
        "blanked.tar": unreadable,
        "": ("ok", None, 3, 0),
    }


def test_parsed_rows_do_not_depend_on_chunk_size(spark, tmp_path):
    files = list_files(
        spark,
        write_files(tmp_path, {"one.tar": build_tar_archive(COMPLETE_ARCHIVE_MEMBERS)}),
    )
    small_chunks, large_chunks = (
        read_archives(files, chunk_bytes=size) for size in (7, 2**20)
    )
    assert small_chunks.count() > large_chunks.count() == 3
    assert_same_rows(
        *[
            parse_csv(chunks).rows.drop("other_columns")
            for chunks in (small_chunks, large_chunks)
        ]
    )


@pytest.mark.parametrize("held_bytes", [0, len(COMPLETE_ARCHIVE_MEMBERS[0][1]) + 100])
def test_rereads_text_exceeding_buffer_limit(spark, tmp_path, held_bytes):
    files = list_files(
        spark,
        write_files(tmp_path, {"one.tar": build_tar_archive(COMPLETE_ARCHIVE_MEMBERS)}),
    )
    small_buffer_df, large_buffer_df = (
        read_archives(files, chunk_bytes=50, held_bytes=n) for n in (held_bytes, 2**20)
    )
    assert_same_rows(small_buffer_df, large_buffer_df)


def test_archives_are_balanced_across_partitions_by_size(spark, tmp_path):
    archives = {f"{i}.tar": bytes(1_000 if i < 8 else 1) for i in range(80)}
    files = list_files(spark, write_files(tmp_path, archives)).coalesce(1)
    partition_sizes = (
        archive_digests(files).groupBy(F.spark_partition_id()).sum("size").collect()
    )
    assert [size for _, size in partition_sizes] == [1_009] * 8


def test_reads_hidden_files_and_directories(spark, tmp_path):
    names = ["_under.tar", ".dot.tar", "_folder/plain.tar"]
    audit_df = audit_archives(
        spark,
        write_files(
            tmp_path, dict.fromkeys(names, build_tar_archive(COMPLETE_ARCHIVE_MEMBERS))
        ),
    )
    assert [row.verdict for row in audit_df.collect()] == ["ok"] * 3


def test_scan_supports_custom_member_and_schema(spark, tmp_path):
    members = [("x/y.csv", b"at,n\n,5\n"), ("z/y.csv", b"at,n\n,6\n")]
    folder = write_files(tmp_path, {"one.tar": build_tar_archive(members)})
    df = scan_archives(
        spark, folder, "x/y.csv", CsvLayout("", "at", {"n": "int"}), required=[]
    )
    assert_same_rows(df.drop("source"), [(2, 5, None)])


def get_archives_by_name(*names: str) -> dict[str, bytes]:
    return {
        name: content or b""
        for name, content in build_edge_case_archives()
        if name in names
    }


def test_report_command_preserves_order_columns_and_reports_problems(spark, tmp_path):
    archives = get_archives_by_name(
        "good.tar.gz", "latin.tar.gz", "short.tar", "null.tar.gz", "flipped.tar"
    )
    archives["escaping.tar"] = build_tar_archive([("../escaped.txt", b"x")])
    write_files(tmp_path / "out", {"report/stale.csv": b"order_id\n99\n"})
    main(["report", write_files(tmp_path / "in", archives), str(tmp_path / "out")])

    report = read_csv_output(tmp_path / "out" / "report")
    assert sorted(row["order_id"] for row in report) == sorted("11234" * 2)
    assert list(report[0])[:5] == [
        "order_id",
        "device_id",
        "order_creation_time",
        "Note",
        "note",
    ]
    assert {row["note"] for row in report} == {'ring, "twice"', " spaced ", ""}
    codes = [
        "3minafter_TIMEOUT",
        "3minafter_timeout",
        "3minbefore_TIMEOUT ",
        "OneHourBefore_200_y",
    ]
    assert {CODE_PREFIX + code for code in codes} < set(report[0])
    problems = read_csv_output(tmp_path / "out" / "problems")
    assert {(Path(row["path"]).name, row["problem"]) for row in problems} > {
        ("good.tar.gz", "bad_shape"),
        ("latin.tar.gz", "not_utf8"),
        ("short.tar", "missing_member"),
        ("null.tar.gz", "unreadable"),
        ("flipped.tar", "unreadable"),
    }
    assert not list(tmp_path.rglob("escaped.txt"))


def test_ingest_deduplicates_by_content_and_quarantines_incomplete_archives(
    spark, tmp_path
):
    first_delivery = get_archives_by_name("good.tar.gz", "cut.tar.gz", "null.tar.gz")
    for delivery in (
        first_delivery,
        {"again/renamed.tgz": first_delivery["good.tar.gz"]},
    ):
        job = ArchiveIngest(
            spark, write_files(tmp_path / "in", delivery), str(tmp_path / "job")
        )
        job.catch_up()
    assert sum(row.records for row in job.result().collect()) == 5 + 8 + 3
    quarantined = [
        (Path(row.path).name, row.problem)
        for row in job.store.read(QUARANTINE).collect()
    ]
    incomplete = [entry for entry in quarantined if entry[0] != "good.tar.gz"]
    assert sorted(incomplete) == [
        ("cut.tar.gz", "unreadable"),
        ("null.tar.gz", "unreadable"),
    ]
    invalid_order_count, invalid_poll_count = 3, 16
    assert (
        len(quarantined) - len(incomplete) == invalid_order_count + invalid_poll_count
    )


def test_ingest_loads_hidden_files_and_lists_inbox_once(spark, tmp_path, monkeypatch):
    list_calls = []

    def list_files_spy(*args):
        list_calls.append(args)
        return list_files(*args)

    monkeypatch.setattr("dispatchlens.streaming.ingest.list_files", list_files_spy)
    files = {
        **get_archives_by_name("flipped.tar", "flipped.tar.gz"),
        "_under.tar": build_tar_archive(COMPLETE_ARCHIVE_MEMBERS),
    }
    job = ArchiveIngest(
        spark, write_files(tmp_path / "in", files), f"{tmp_path}/job", 1
    )
    job.catch_up()
    assert (job.store.version, len(list_calls)) == (2, 1)
    assert sum(row.records for row in job.result().collect()) == 5 + 8 + 3
    assert job.store.read(QUARANTINE).where("problem = 'unreadable'").count() == 2
