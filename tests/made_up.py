"""Small synthetic test tables that deliberately include edge-case rows."""

from __future__ import annotations

import gzip
import io
import random
import tarfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
ORDER_COLUMNS = {"order_id": ID, "device_id": ID, "order_creation_time": TIME}
EVENT_COLUMNS = {"seq": ID, "device_id": ID, "creation_time": TIME}
TABLE_SCHEMAS = {
    "device_orders": {**ORDER_COLUMNS, "row_index": ID},
    "polling_events": {
        **EVENT_COLUMNS,
        "status_code": INT,
        "error_code": TEXT,
        "received_time": TIME,
    },
    "connectivity_status": {**EVENT_COLUMNS, "status": TEXT, "received_time": TIME},
    "devices": {
        "device_id": ID,
        "area_id": ID,
        **dict.fromkeys(["provider", "model", "app_version", "status"], TEXT),
        "creation_time": TIME,
    },
    "report_windows": {"window_name": TEXT, "start_seconds": INT, "end_seconds": INT},
    "export_archives": {"archive_id": ID, "file_name": TEXT, "content": pa.binary()},
    "export_files": {"file_id": ID, "folder": TEXT, "file_name": TEXT, "content": TEXT},
}

# Events span both the delivery cutoff and that night's daylight saving time gap in New York.
START_TIME = datetime(2024, 3, 9, 22)
FROZEN_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
HOT_DEVICE_ID = 7
# Skew threshold low enough to split the hot device's rows into many slices.
HOT_KEY_ROWS = 150

ERROR_CODES = [
    *["TIMEOUT", "SERVER_ERROR", "AUTH_ERROR"] * 3,
    *[
        "timeout",
        "TIMEOUT ",
        "WITHOUT_ERR",
        "200",
        "a.b`c",
        'said "no", left',
        "接続",
        "",
        "NA",
    ],
    *["two\nlines", "back\\slash\\"],
]
STATUSES = [
    *["ONLINE", "OFFLINE"] * 5,
    "OFFLINE",
    None,
    "online",
    "OFFLINE ",
    "UNKNOWN",
    "",
]
WINDOWS = [
    ("3minbefore", -180, 0),
    ("same.again", -180, 0),
    ("instant", 0, 0),
    ("later", 60, 900),
    ("backwards", 60, -60),
    ("all time", -(2**31), 2**31 - 1),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate ties, nulls, clock skew, late rows and a hot device with some frozen timestamps."""
    rng = random.Random(seed)

    def random_device_id() -> int | None:
        return (
            HOT_DEVICE_ID
            if rng.random() < 0.35
            else rng.choice([None, -1, 0, *range(8, 16)])
        )

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.12:
            return rng.choice(
                [*[FROZEN_TIMESTAMP] * 4, None, None, START_TIME + timedelta(days=3)]
            )
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1, 500_000]))
        return START_TIME + timedelta(minutes=rng.randrange(360)) + jitter

    def generate_events(count: int, make_payload) -> list[tuple]:
        rows = [
            (random_device_id(), random_timestamp(), *make_payload())
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 20)
        rows += [(8, datetime(1969, 12, 31, 23, 59, 59, 5), *make_payload())]
        rows += [
            (9, datetime(2025, 3, 9), *make_payload()),
            (99, random_timestamp(), *make_payload()),
        ]
        delays = [-5, 0, 1, 1, 1, 60, 600, 600.000001, 3_600, 9_000, 86_400, 200_000]
        return [
            (seq, *row, (row[1] or START_TIME) + timedelta(seconds=rng.choice(delays)))
            for seq, row in zip(rng.sample(range(-100, 10**6), len(rows)), rows)
        ]

    def random_poll_outcome() -> tuple:
        if rng.random() < 0.55:
            return rng.choice([200, 200, 200, 304, None, 500]), None
        return rng.choice([0, 0, 401, 500, 503, None, 200, -1]), rng.choice(ERROR_CODES)

    devices = [
        (
            device_id,
            rng.choice([1, 1, 1, 2, 2, None]),
            rng.choice(["north", "North", "UNKNOWN", "ALL", None]),
            rng.choice(["tab", "kiosk", None]),
            rng.choice(["1.0", "2.0", None]),
            rng.choice(["ACTIVE", None]),
            rng.choice([START_TIME, None]),
        )
        for device_id in [-1, 0, *range(7, 15), 50]
    ]
    orders = [(random_device_id(), random_timestamp()) for _ in range(200)] + [
        (98, START_TIME),
        (8, datetime(1970, 1, 1)),
    ]
    return {
        "device_orders": [(1_000 + i, *order, i % 7) for i, order in enumerate(orders)],
        "polling_events": generate_events(2_000, random_poll_outcome),
        "connectivity_status": generate_events(700, lambda: (rng.choice(STATUSES),)),
        "devices": devices + devices[:4],
        "report_windows": WINDOWS,
        "export_files": [(900 - 7 * i, *file) for i, file in enumerate(EXPORT_FILES)],
        "export_archives": [
            (100 - i, *archive) for i, archive in enumerate(build_edge_case_archives())
        ],
    }


# The exports below are synthetic and intentionally contain malformed records.
ORDERS_CSV = (
    "﻿,order_id,device_id,order_creation_time,note,note,Note\r\n"
    '0,1,10,2024-03-10 02:30:00,"ring, ""twice""",x,y\r\n'
    "1,1,10,2024-03-10 02:30:00, spaced ,x,y\r\n"
    "\r\n"
    "2,2.0,NA,2024-03-10T02:31:00.5,nan,x,y\r\n"
    "3,,10,2024-03-10 02:30:00,,x,y\r\n"
    "4,NULL,ten,2024-02-30 02:30:00,,x,y\r\n"
    "5,3,10,,,x,y\r\n"
    ",order_id,device_id,order_creation_time,note,note,Note\r\n"
    "6,4,20,2024-03-10 02:30:00.000001,,x,y"
)
POLLS_CSV = (
    '"error_code","creation_time",device_id,status_code,latency_ms,creation_time\n'
    ",2024-03-10 02:27:00,10,200.0,1.5,True\n"
    '"N/A",2024-03-10 02:30:00,"10",200,2,False\n'
    "TIMEOUT,2024-03-10 02:33:00,10,0,,True\n"
    "timeout,2024-03-10 02:33:00.000001,020,-0,3,\n"
    "200,2024-03-10 01:30:00,10,,4,True\n"
    '"a ""b"", c\\",2024-03-10 02:29:00,10,500,5,True\n'
    "TIMEOUT ,2024-03-10 02:29:00,20,0,99999999999999999999,True\n"
    '"open,2024-03-10 02:29:00,10,500,5,True\n'
    '"shut"x,2024-03-10 02:29:00,10,500,5,True\n'
    ",2024-03-10 02:29:00,10,500\n"
    ",2024-03-10 02:29:00,10,500,5,True,\n"
    " \n"
    ",2024-03-10 02:29:00,10,2147483648,5,True\n"
    ",2024-03-10 02:29:00,9223372036854775808,200,5,True\n"
    ",2024-03-10 02:29:00, 10,200,5,True\n"
    ",2024-03-10 02:29:00,+10,200,5,True\n"
    ",2024-03-10 02:29:00,١٠,200.00,5,True\n"
    ",2024-03-10 24:00:00,10,200,5,True\n"
    ",2024-03-10 02:29:60,10,200,5,True\n"
    ",2024-03-10 02:29:00.1234567,10,200,5,True\n"
    ",2024-03-10 02:29:00Z,10,200,5,True\n"
    ",2024-03-10,10,200,5,True\n"
    ",0000-01-01 00:00:00,10,200,5,True\n"
    ",,,,,\n"
)
STATUS_HEADER = "device_id,creation_time,status\n"
STATUS_CSV = STATUS_HEADER + (
    "10,2024-03-10 02:00:00,OFFLINE\n10,2024-03-10 02:00:00,ONLINE\n20,2024-03-10 02:00:00,null\n"
)
REORDERED_STATUS_CSV = (
    "status,device_id,creation_time\n\nRECONNECTING,10,2024-03-10 02:00:00"
)

EXPORT_FILES = [
    ("a", "orders.csv", ORDERS_CSV),
    ("a", "polling.csv", POLLS_CSV),
    ("a", "polling.csv", POLLS_CSV),
    ("a", "connectivity_status.csv", STATUS_CSV),
    (
        "../b c",
        "orders.csv",
        "device_id,order_creation_time,order_id\n20,2024-03-11 00:00:00,1\n",
    ),
    ("../b c", "connectivity_status.csv", REORDERED_STATUS_CSV),
    (
        "../b c",
        "polling.csv",
        "device_id,CREATION_TIME,status_code\n10,2024-03-10 02:29:00,200\n",
    ),
    ("empty", "orders.csv", None),
    ("empty", "polling.csv", ""),
    ("empty", "connectivity_status.csv", STATUS_HEADER),
    ("late header", "connectivity_status.csv", "\n" + STATUS_CSV),
    ("unrelated", "orders.csv.bak", ORDERS_CSV),
    ("unrelated", "Polling.csv", POLLS_CSV),
]
COMPLETE_ARCHIVE_MEMBERS = [
    ("dataset/orders.csv", ORDERS_CSV.encode()),
    ("dataset/polling.csv", POLLS_CSV.encode()),
    ("dataset/connectivity_status.csv", STATUS_CSV.encode()),
]


def build_tar_archive(members: list[tuple[str, bytes | None]]) -> bytes:
    """Build an uncompressed tar archive; members with ``None`` content become symlinks."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            entry = tarfile.TarInfo(name)
            entry.size = len(content or b"")
            if content is None:
                entry.type, entry.linkname = tarfile.SYMTYPE, "orders.csv"
            archive.addfile(entry, io.BytesIO(content or b""))
    return buffer.getvalue()


def build_edge_case_archives() -> list[tuple[str, bytes | None]]:
    """Build synthetic archives as (file name, content) pairs, several intentionally corrupt."""
    orders, polls, statuses = COMPLETE_ARCHIVE_MEMBERS
    compressed_tar = gzip.compress(build_tar_archive(COMPLETE_ARCHIVE_MEMBERS), mtime=0)
    extended_tar = build_tar_archive([*COMPLETE_ARCHIVE_MEMBERS, ("extra.txt", b"x")])
    fourth_header_offset = extended_tar.index(b"extra.txt")

    def corrupt_header(patch: bytes) -> bytes:
        return (
            extended_tar[:fourth_header_offset]
            + patch
            + extended_tar[fourth_header_offset + len(patch) :]
        )

    edge_case_members = [
        (polls[0], b"superseded"),
        ("../escaped.txt", b"x"),
        ("/rooted.txt", b"x"),
        ("dataset/._polling.csv", b"\xff\x00"),
        ("dataset/old/polling.csv", polls[1]),
        (f"./{polls[0]}", polls[1]),
        (statuses[0], REORDERED_STATUS_CSV.encode()),
        orders,
    ]
    latin1_polls = (polls[0], polls[1] + b"caf\xe9,2024-03-10 02:29:00,10,500,5,True\n")
    return [
        ("flipped.tar", corrupt_header(b"X")),
        ("flipped.tar.gz", gzip.compress(corrupt_header(b"X"))),
        ("flipped-and-cut.tar", corrupt_header(b"X")[: fourth_header_offset + 532]),
        ("blanked.tar", corrupt_header(bytes(512))),
        ("good.tar.gz", compressed_tar),
        ("../cluttered.tar.gz", build_tar_archive(edge_case_members)),
        (
            "latin.tar.gz",
            gzip.compress(build_tar_archive([orders, latin1_polls, statuses])),
        ),
        (
            "headless.tar",
            build_tar_archive(
                [(orders[0], b""), polls, (statuses[0], b"device_id,status\n")]
            ),
        ),
        ("short.tar", build_tar_archive([orders, (polls[0], None)])),
        ("null.tar.gz", None),
        ("text.tar.gz", b"upload failed"),
        ("cut.tar.gz", compressed_tar[: len(compressed_tar) // 2]),
        ("cut-in-checksum.tar.gz", compressed_tar[:-3]),
        ("cut-in-header.tar", extended_tar[: fourth_header_offset + 100]),
        ("", compressed_tar),
    ]


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it starts no Python workers."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def write_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write each file to its relative path under ``folder``."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
