"""Command-line interface: ``python -m dispatchlens <command>``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from dispatchlens.catalog import JOBS, STREAMS
from dispatchlens.functions.columns import MissingColumnsError
from dispatchlens.functions.csv_fields import TIME_FORMATS
from dispatchlens.functions.time import UNDATED
from dispatchlens.operators.pivot import TooManyColumnsError
from dispatchlens.plans.exports.archives import audit_archives
from dispatchlens.plans.exports.inference import load_inferred
from dispatchlens.plans.exports.loading import load_export_folders
from dispatchlens.plans.exports.reporting import (
    report_from_archives,
    report_from_csv_files,
)
from dispatchlens.plans.quality.poll_log import MERGED_POLLS, merge_polls
from dispatchlens.plans.quality.retention import RetainedLogs
from dispatchlens.plans.reports.backfill import DailyBackfill
from dispatchlens.plans.reports.connectivity import Dataset, order_connectivity_report
from dispatchlens.plans.reports.layout import DEFAULT_CODES, DeclaredCodes
from dispatchlens.plans.reports.stored import StoredReport
from dispatchlens.session import build_session
from dispatchlens.sources.csv_output import write_csv
from dispatchlens.sources.folders import is_within_folder
from dispatchlens.sources.records import export_layouts
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import write_table
from dispatchlens.storage.store import Store
from dispatchlens.streaming.polls import ProviderHealth

REPORT_SOURCES = {
    "archives": report_from_archives,
    "csv": report_from_csv_files,
    "tables": order_connectivity_report,
}
INPUT_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    MissingColumnsError,
    TooManyColumnsError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with an error message instead of a traceback."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.run is _list_jobs:
        _list_jobs()
        return
    if (
        options.run is _stream
        and STREAMS[options.name] is ProviderHealth
        and not options.devices
    ):
        parser.error(f"{options.name} needs --devices")
    if (
        options.run is _run
        and options.cutoff
        and not _accepts_cutoff(JOBS[options.name])
    ):
        parser.error(f"{options.name} takes no --cutoff")
    spark = build_session(options.master)
    if _would_overwrite_input(spark, options):
        parser.error("a folder that is read must not lie in one that gets replaced")
    try:
        options.run(spark, options)
    except INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _accepts_cutoff(job: Callable) -> bool:
    return "cutoff" in inspect.signature(job).parameters


def _would_overwrite_input(spark: SparkSession, options: Namespace) -> bool:
    path_pairs = [(options.input, options.output)]
    if options.export:
        path_pairs += [
            (options.input, options.export),
            (options.output, options.export),
        ]
    return any(is_within_folder(spark, source, target) for source, target in path_pairs)


def _list_jobs() -> None:
    """List the batch and streaming jobs with their descriptions."""
    entries = [
        f"{command} {name}\n    {job.__doc__.splitlines()[0].replace('``', '')}\n"
        for command, jobs in (("run", JOBS), ("stream", STREAMS))
        for name, job in jobs.items()
    ]
    print("".join(entries), end="")


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the connectivity report and a list of any rejected input as CSV."""
    report_kwargs = {"codes": None, "compat": options.compat}
    if options.fixed_columns or options.status_codes or options.error_codes:
        report_kwargs["codes"] = DeclaredCodes(
            options.status_codes or DEFAULT_CODES.status_codes,
            options.error_codes or DEFAULT_CODES.error_codes,
        )
    if options.source != "tables":
        report_kwargs["layouts"] = export_layouts(
            options.text_ids, options.time_formats
        )
        report_kwargs["keep_order_columns"] = not options.required_order_columns
    REPORT_SOURCES[options.source](
        spark, options.input, options.output, **report_kwargs
    )


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Audit every archive in a folder and write the results as CSV."""
    write_csv(audit_archives(spark, options.input), options.output)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load folders of CSV exports into typed Parquet tables."""
    load = load_inferred if options.infer_types else load_export_folders
    load(spark, options.input, options.output)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the report by order date from a folder of tables, resuming an interrupted run."""
    backfill = DailyBackfill(
        Dataset.from_tables(Tables(spark, options.input)), options.output
    )
    if options.dates:
        backfill.build(options.dates)
    else:
        backfill.resume()


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert new orders and log rows from a folder of tables into a stored report."""
    report = StoredReport(Store(spark, options.output))
    report.apply(options.delivery, Dataset.from_tables(Tables(spark, options.input)))
    if options.export:
        write_table(report.read(), options.export)


def _merge_polls(spark: SparkSession, options: Namespace) -> None:
    """Merge polls from a folder of tables into a stored, deduplicated log."""
    store = Store(spark, options.output)
    merge_polls(store, options.delivery, Tables(spark, options.input).polls)
    if options.export:
        write_table(store.read(MERGED_POLLS), options.export)


def _apply_retention(spark: SparkSession, options: Namespace) -> None:
    """Append a folder of tables to the stored logs, expire old rows, and list deletable folders."""
    store = Store(spark, options.output)
    tables = Tables(spark, options.input)
    logs = RetainedLogs(store)
    logs.append(options.delivery, tables.polls, tables.statuses)
    logs.expire(options.cutoff)
    if options.export:
        write_table(logs.kept_rows(options.cutoff), options.export)
    for folder in store.unused_folders():
        print(folder)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a job on a folder of Parquet tables."""
    job_kwargs = {"cutoff": options.cutoff} if options.cutoff else {}
    result = JOBS[options.name](spark, options.input, **job_kwargs)
    if options.csv or options.single_csv:
        write_csv(result, options.output, single_file=options.single_csv)
    else:
        write_table(result, options.output)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates its tables as files arrive in a folder."""
    job_cls = STREAMS[options.name]
    static_dfs = (
        {"devices": spark.read.parquet(options.devices)}
        if job_cls is ProviderHealth
        else {}
    )
    job = job_cls(
        spark, options.input, options.output, options.files_per_batch, **static_dfs
    )
    job.start(options.every).awaitTermination()
    if options.export:
        write_table(job.result(), options.export)


def order_date(text: str) -> str:
    """Parse an argument into a backfill date label: ``yyyy-MM-dd`` or ``undated``."""
    return text if text == UNDATED else date.fromisoformat(text).isoformat()


def cutoff_time(text: str) -> str:
    """Normalize an ISO date or datetime argument, rejecting values with a time zone."""
    cutoff = datetime.fromisoformat(text)
    if cutoff.tzinfo:
        raise ValueError(text)
    return cutoff.isoformat(" ")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="dispatchlens")
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, job_names: Sequence[str] = ()
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if job_names:
            sub.add_argument(
                "name", choices=job_names, metavar="name", help="see the jobs command"
            )
        sub.add_argument("input", help="folder to read")
        sub.add_argument("output", help="folder to write")
        sub.set_defaults(run=handler, export=None)
        return sub

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(run=_list_jobs)
    report = add_command("report", _report)
    report.add_argument(
        "--source", choices=REPORT_SOURCES, default="archives", help="input kind"
    )
    report.add_argument(
        "--fixed-columns", action="store_true", help="only the default codes"
    )
    report.add_argument("--compat", action="store_true", help="write the legacy layout")
    report.add_argument(
        "--status-codes", nargs="+", type=int, help="fixed columns for these"
    )
    report.add_argument("--error-codes", nargs="+", help="fixed columns for these")
    report.add_argument(
        "--text-ids", action="store_true", help="take any text as an id"
    )
    report.add_argument(
        "--time-formats",
        nargs="+",
        choices=TIME_FORMATS,
        default=(),
        help="accept these as well",
    )
    report.add_argument(
        "--required-order-columns", action="store_true", help="drop the others"
    )
    add_command("audit", _audit)
    load = add_command("load", _load)
    load.add_argument(
        "--infer-types", action="store_true", help="all columns, typed by content"
    )
    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "--dates", nargs="+", type=order_date, help="rebuild just these"
    )
    run = add_command("run", _run, sorted(JOBS))
    run.add_argument("--csv", action="store_true", help="write CSV instead of Parquet")
    run.add_argument(
        "--single-csv", action="store_true", help="write a small result as one file"
    )
    run.add_argument(
        "--cutoff", type=cutoff_time, help="where a model's training data ends"
    )
    stream = add_command("stream", _stream, sorted(STREAMS))
    stream.add_argument(
        "--every", help="keep running, with a batch every so often: '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most new files to take at once"
    )
    stream.add_argument("--devices", help="the device register, for provider_health")
    retain = add_command("retain", _apply_retention)
    retain.add_argument(
        "--cutoff", type=cutoff_time, required=True, help="oldest order to serve"
    )
    merge_parsers = (
        add_command("upsert", _upsert),
        add_command("merge-polls", _merge_polls),
        retain,
    )
    for merge_parser in merge_parsers:
        merge_parser.add_argument(
            "--delivery", required=True, help="its name; each is applied only once"
        )
    for subparser in (stream, *merge_parsers):
        subparser.add_argument(
            "--export", help="afterwards, copy the result here as plain Parquet"
        )
    return parser
