"""The order connectivity report: device connectivity metrics around the time of each order."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.concurrency import run_concurrently
from dispatchlens.domain import (
    REPORT_WINDOWS,
    error_label,
    log_timeline,
    order_timeline,
    status_columns,
    status_timeline,
)
from dispatchlens.functions.columns import (
    named,
    require_columns,
    string_array_literal,
    drop_index_column,
    fill_nulls_with_zero,
)
from dispatchlens.functions.time import TimeWindow
from dispatchlens.operators.pivot import MAX_DISCOVERED_COLUMNS
from dispatchlens.operators.probe import Probe
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.plans.reports.discovery import CODE_COUNTS, discover_code_counts
from dispatchlens.plans.reports.layout import (
    DEFAULT_CODES,
    NEAREST_HEADERS,
    CodeColumn,
    DeclaredCodes,
    code_headers,
    total_column,
)
from dispatchlens.sources.csv_output import write_csv, write_wide_csv
from dispatchlens.sources.records import ORDERS_CSV, POLLING_CSV, STATUS_CSV
from dispatchlens.sources.tables import ORDER_COLUMNS, Tables
from dispatchlens.storage.scratch import materialize, scratch_path


class Dataset(NamedTuple):
    """The report's three inputs. A ``seq`` column in the logs gives their file order."""

    orders: DataFrame
    polls: DataFrame
    statuses: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> Dataset:
        """Create a dataset from the typed tables in a data directory."""
        return cls(tables.exported_orders, tables.polls, tables.statuses)

    def check_columns(self) -> None:
        """Raise an error naming the first input that lacks a required column."""
        for df, layout in zip(self, (ORDERS_CSV, POLLING_CSV, STATUS_CSV)):
            require_columns(df, layout.table_name, layout.columns)


class PackedReport(NamedTuple):
    """The report with any number of code counts packed into one array to keep the plan narrow.

    ``rows`` has the ``leading`` columns, ``CODE_COUNTS`` and the ``NEAREST_HEADERS``. Spark cannot
    resolve headers that differ only by case, so ``leading`` maps internal column names to headers.
    """

    rows: DataFrame
    leading: dict[str, str]
    codes: list[CodeColumn]

    @property
    def headers(self) -> list[str]:
        """The headers of all the report's columns."""
        return [*self.leading.values(), *code_headers(self.codes), *NEAREST_HEADERS]

    def wide(self) -> DataFrame:
        """Return the report in wide format, with one column per header."""
        counts = [f"get({CODE_COUNTS}, {index})" for index in range(len(self.codes))]
        return self.rows.selectExpr(*self.leading, *counts, *NEAREST_HEADERS).toDF(
            *self.headers
        )

    def folded(self) -> DataFrame:
        """The report with one column ``code_counts`` of the counts above 0: ``3minafter_200=4``."""
        entries = F.zip_with(
            string_array_literal(column.label for column in self.codes),
            CODE_COUNTS,
            lambda label, count: F.when(count > 0, F.concat_ws("=", label, count)),
        )
        return self.rows.select(
            *[F.col(name).alias(header) for name, header in self.leading.items()],
            F.array_join(F.sort_array(entries), ";").alias("code_counts"),
            *NEAREST_HEADERS,
        )


def connectivity_report(
    dataset: Dataset,
    *,
    windows: Sequence[TimeWindow] = REPORT_WINDOWS,
    codes: DeclaredCodes | None = DEFAULT_CODES,
    compat: bool = False,
    order_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per order with its columns, poll counts, nearest polls and latest status.

    Polls are counted per window in total, by status code and by error code. With ``codes=None``
    each window gets a column for every code that occurs in it, so the schema depends on the data.
    Exceeding ``MAX_DISCOVERED_COLUMNS`` raises an error; ``write_report`` has no such limit.

    ``compat`` is for consumers of the legacy layout: device matching is null-safe, an order is
    repeated for every combination of polls that tie for nearest, and nulls are filled with 0.

    ``order_columns`` maps the report's leading headers to expressions on the orders. It defaults
    to all order columns except the export's index column.
    """
    return _build_packed_report(
        dataset, windows, codes, compat, order_columns, MAX_DISCOVERED_COLUMNS
    ).wide()


def write_report(
    dataset: Dataset,
    folder: str,
    *,
    windows: Sequence[TimeWindow] = REPORT_WINDOWS,
    codes: DeclaredCodes | None = DEFAULT_CODES,
    compat: bool = False,
    order_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Overwrite ``folder`` with the ``connectivity_report`` as CSV, and return the report.

    With ``codes=None`` the files can have any number of code columns, and the returned DataFrame
    combines them into one (see ``PackedReport.folded``).
    """
    report = _build_packed_report(
        dataset, windows, codes, compat, order_columns, max_columns=None
    )
    if codes is not None:
        return write_csv(report.wide(), folder)
    report = report._replace(rows=materialize(report.rows, "packed-report"))
    write_wide_csv(report.rows, report.headers, folder)
    return report.folded()


def _build_packed_report(
    dataset: Dataset,
    windows: Sequence[TimeWindow],
    codes: DeclaredCodes | None,
    compat: bool,
    order_columns: Mapping[str, Column] | None,
    max_columns: int | None,
) -> PackedReport:
    dataset.check_columns()
    orders = order_timeline(drop_index_column(dataset.orders))
    order_columns = order_columns or {name: named(name) for name in orders.rows.columns}
    polls = log_timeline(dataset.polls)

    probe = Probe(orders, polls, null_safe=compat)
    nearest = nearest_columns(probe, probe.state_in(status_timeline(dataset.statuses)))
    order_exprs = _name_by_index("own", order_columns.values())
    totals = _name_by_index("total", probe.totals(F.lit(1), windows).values())
    tie_counts = _name_by_index("ties", probe.nearest_ties() if compat else ())

    report_exprs = {**order_exprs, **totals, **nearest, **tie_counts}
    if codes is None:
        options = {"null_safe": compat, "max_columns": max_columns}
        projection = [*ORDER_COLUMNS, *report_exprs]
        df, discovered = run_concurrently(
            dataset.orders.sparkSession,
            lambda: materialize(
                probe.attach(report_exprs).select(*projection), "order-findings"
            ),
            lambda: discover_code_counts(orders, polls, windows, **options),
        )
        df = discovered.join_to(df)
        code_columns = discovered.columns
    else:
        code_columns = codes.columns(windows)
        declared_counts = _declared_counts(probe, code_columns, windows)
        df = probe.attach({**report_exprs, CODE_COUNTS: declared_counts})
    if compat:
        df = _replicate_rows(
            fill_nulls_with_zero(df, [*order_exprs, *nearest]), *tie_counts
        )
    headers = [*order_columns, *[total_column(window.name) for window in windows]]
    leading = dict(zip([*order_exprs, *totals], headers))
    return PackedReport(
        df.select(*leading, CODE_COUNTS, *nearest), leading, code_columns
    )


def nearest_columns(probe: Probe, status_row: Column) -> dict[str, Column]:
    """Return the nearest-poll and latest-status expressions, keyed by report header."""
    values = (*probe.nearest_times(), *status_columns(status_row).values())
    return dict(zip(NEAREST_HEADERS, values))


def _name_by_index(prefix: str, columns: Iterable[Column]) -> dict[str, Column]:
    return {f"_{prefix}_{index}": column for index, column in enumerate(columns)}


def _declared_counts(
    probe: Probe, columns: Sequence[CodeColumn], windows: Sequence[TimeWindow]
) -> Column:
    """Build the count array for ``columns``, reusing one running count per code across windows."""
    code_exprs = {"status_code": F.col("status_code"), "error_code": error_label()}

    @cache
    def count_polls(breakdown: str, code: int | str) -> dict[str, Column]:
        return probe.totals(code_exprs[breakdown] == code, windows)

    return F.array(
        *[count_polls(col.breakdown, col.code)[col.window_name] for col in columns]
    )


def _replicate_rows(
    df: DataFrame, first_count_col: str, second_count_col: str
) -> DataFrame:
    """Replicate each row by the product of two count columns, treating 0 as 1.

    Repartitioning between the two explodes avoids skew from one task generating a full product.
    """

    def explode_count(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(1), F.greatest(count_col, F.lit(1))))

    return (
        df.withColumn(first_count_col, explode_count(first_count_col))
        .repartition(shuffle_partitions(df.sparkSession), "order_id", first_count_col)
        .withColumn(second_count_col, explode_count(second_count_col))
    )


def order_connectivity_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    windows: Sequence[TimeWindow] = REPORT_WINDOWS,
    codes: DeclaredCodes | None = DEFAULT_CODES,
    compat: bool = False,
) -> DataFrame:
    """Write the report on the typed tables as CSV to ``<output>/report``, and return it."""
    dataset = Dataset.from_tables(Tables(spark, data_dir))
    folder = f"{output or scratch_path(spark, 'report')}/report"
    return write_report(dataset, folder, windows=windows, codes=codes, compat=compat)


def order_connectivity_report_compat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the report in its legacy layout as CSV, and return what was written."""
    return order_connectivity_report(spark, data_dir, output, compat=True)
