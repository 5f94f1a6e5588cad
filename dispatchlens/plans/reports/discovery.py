"""Dynamic discovery of status and error code columns from the data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.domain import (
    REPORT_WINDOWS,
    error_label,
    log_timeline,
    order_timeline,
)
from dispatchlens.functions.columns import string_array_literal
from dispatchlens.functions.time import TimeWindow
from dispatchlens.operators.interval import category_counts
from dispatchlens.operators.joins import lookup_join
from dispatchlens.operators.pivot import MAX_DISCOVERED_COLUMNS, discover_columns
from dispatchlens.operators.sweep import SumBefore, Sweep
from dispatchlens.operators.timeline import Timeline
from dispatchlens.plans.reports.layout import BREAKDOWNS, CodeColumn, code_headers
from dispatchlens.sources.csv_output import write_csv
from dispatchlens.sources.tables import Tables
from dispatchlens.storage.scratch import materialize, scratch_path

CODE_COUNTS = "_code_counts"

_ORDER_KEY = ["device_id", "order_creation_time"]


class CodeCounts(NamedTuple):
    """The discovered ``columns``, and their non-zero counts per device and order time.

    The counts stay in one array column until the final projection. A pivot could carry thousands
    of columns through every shuffle and every query planning phase.
    """

    columns: list[CodeColumn]
    sparse: DataFrame

    def join_to(self, orders: DataFrame) -> DataFrame:
        """Join the counts to ``orders`` as a dense, zero-filled ``CODE_COUNTS`` array."""
        entries = F.coalesce("_sparse", F.array())

        def build_padding(dense_index: Column, sparse_index: Column) -> Column:
            previous_index = F.coalesce(
                F.get(entries, sparse_index - 1)["index"], F.lit(-1)
            )
            return F.array_repeat(
                F.lit(0).cast("long"), dense_index - previous_index - 1
            )

        def pad_entry(entry: Column, sparse_index: Column) -> Column:
            return F.array_append(
                build_padding(entry["index"], sparse_index), entry["polls"]
            )

        trailing_zeros = build_padding(F.lit(len(self.columns)), F.size(entries))
        dense = F.concat(F.flatten(F.transform(entries, pad_entry)), trailing_zeros)
        joined = lookup_join(orders, self.sparse, _ORDER_KEY, "left", null_safe=True)
        return joined.withColumn(CODE_COUNTS, dense).drop("_sparse")


def discover_code_counts(
    orders: Timeline,
    polls: Timeline,
    windows: Sequence[TimeWindow] = REPORT_WINDOWS,
    *,
    null_safe: bool = False,
    max_columns: int | None = MAX_DISCOVERED_COLUMNS,
) -> CodeCounts:
    """Count polls by each observed code, raising if the column count exceeds ``max_columns``.

    Status columns come first, sorted by window and then numeric code. Error columns follow, sorted
    by window and then UTF-8 byte order.
    """
    counts = category_counts(
        orders.times(), polls, windows, list(BREAKDOWNS), null_safe=null_safe
    )
    counts = materialize(counts, "code-counts")
    indexed_cells = _index_cells(counts)
    # The cells are collected to the driver only to name the columns.
    if max_columns is None:
        cells = indexed_cells.toArrow().sort_by("index")
    else:
        cells = discover_columns(indexed_cells, "code", max_columns)
    sparse = (
        lookup_join(
            _unpivot_code_counts(counts.repartition(*_ORDER_KEY)),
            indexed_cells,
            ["cell"],
        )
        .groupBy(*_ORDER_KEY, "index")
        .agg(F.sum("polls").alias("polls"))
        .groupBy(*_ORDER_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("index", "polls"))).alias("_sparse"))
    )
    return CodeCounts(
        [_to_code_column(cell, windows) for cell in cells["cell"].to_pylist()], sparse
    )


def _unpivot_code_counts(counts: DataFrame) -> DataFrame:
    """Unpivot each non-zero count into status and error ``cell`` rows, skipping null statuses."""
    is_error = F.col("is_error")
    cell = F.struct(
        is_error,
        "window",
        F.when(~is_error, F.col("status_code")).alias("status_code"),
        F.when(is_error, error_label()).alias("error_code"),
    )
    return (
        counts.select("*", F.posexplode("counts").alias("window", "polls"))
        .withColumn("is_error", F.explode(F.lit([False, True])))
        .where((F.col("polls") > 0) & (is_error | F.isnotnull("status_code")))
        .select(*_ORDER_KEY, cell.alias("cell"), "polls")
    )


def _index_cells(counts: DataFrame) -> DataFrame:
    """Assign a column ``index`` to each distinct ``cell``.

    Codes can be free text, so cardinality is unbounded.
    """
    cells = Sweep.over_all(
        _unpivot_code_counts(counts).select("cell").distinct(), ["cell"]
    )
    indexed_cells = cells.fold(index=SumBefore(F.lit(1))).rows
    return materialize(
        indexed_cells.select(F.col("index").cast("int"), "cell"), "code-cells"
    )


def _to_code_column(cell: dict, windows: Sequence[TimeWindow]) -> CodeColumn:
    breakdown = "error_code" if cell["is_error"] else "status_code"
    return CodeColumn(breakdown, windows[cell["window"]].name, cell[breakdown])


def wide_code_counts(orders: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each order's ID with one zero-filled count column per discovered window and code."""
    counts = discover_code_counts(order_timeline(orders), log_timeline(polls))
    exprs = [
        f"get({CODE_COUNTS}, {index}) AS _{index}"
        for index in range(len(counts.columns))
    ]
    wide_df = counts.join_to(orders).selectExpr("order_id", *exprs)
    return wide_df.toDF("order_id", *code_headers(counts.columns))


def describe_count_columns(wide_df: DataFrame) -> DataFrame:
    """Return the position, name, total and non-zero row count of each column after the first."""
    headers = wide_df.columns[1:]
    positional_df = wide_df.toDF(
        *[f"_{index}" for index in range(len(wide_df.columns))]
    )
    counts = F.expr(f"array({', '.join(positional_df.columns[1:])})").cast(
        "array<bigint>"
    )
    return (
        positional_df.select(F.posexplode(counts).alias("index", "polls"))
        .groupBy("index")
        .agg(
            F.sum("polls").alias("total"),
            F.count_if(F.col("polls") > 0).alias("nonzero_orders"),
        )
        .select(
            (F.col("index") + 1).alias("position"),
            F.get(string_array_literal(headers), F.col("index")).alias("column_name"),
            "total",
            "nonzero_orders",
        )
    )


def report_discovered_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the code counts as a wide CSV and return statistics for each discovered column."""
    tables = Tables(spark, data_dir)
    wide_df = wide_code_counts(tables.orders, tables.polls)
    return describe_count_columns(
        write_csv(wide_df, output or scratch_path(spark, "wide-counts"))
    )
