"""Parse CSV exports into typed records, validating every file and line.

The folder, table and archive readers all produce *chunks*: rows with complete lines of a file as
``text``, the ``first_line`` number, the file's ``path``, ``file_name`` and ``header`` line, and any
``problem`` that prevented reading the file. Each chunk can be parsed independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.columns import named, string_array_literal
from dispatchlens.functions.csv_fields import (
    TEXT_ID,
    field_text,
    parse_header,
    split_fields,
    cast_field,
    null_if_missing,
    strip_line_ending,
)
from dispatchlens.operators.skew import shuffle_partitions
from dispatchlens.sources.tables import TIME
from dispatchlens.storage.scratch import materialize

HEADER_LINE = 1

NOT_UTF8 = "not_utf8"
MISSING_COLUMN = "missing_column"
PROBLEM_COLUMNS = {
    "path": "string",
    "file_name": "string",
    "line_no": "bigint",
    "problem": "string",
    "detail": "string",
}


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV file: its name, timestamp column and other required columns' types.

    Records with a null ``id_column`` are invalid. Extra columns are ignored unless
    ``keeps_other_columns`` is set. ``time_formats`` lists additional accepted timestamp formats.
    """

    file_name: str
    time_column: str
    types: Mapping[str, str]
    id_column: str | None = None
    keeps_other_columns: bool = False
    time_formats: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """The types of all required columns."""
        return {**self.types, self.time_column: TIME}

    @property
    def table_name(self) -> str:
        """The name of the target table for files with this layout."""
        return self.file_name.removesuffix(".csv")


ORDERS_CSV = CsvLayout(
    "orders.csv",
    "order_creation_time",
    {"order_id": "bigint", "device_id": "bigint"},
    id_column="order_id",
    keeps_other_columns=True,
)
POLLING_CSV = CsvLayout(
    "polling.csv",
    "creation_time",
    {"device_id": "bigint", "status_code": "int", "error_code": "string"},
)
STATUS_CSV = CsvLayout(
    "connectivity_status.csv",
    "creation_time",
    {"device_id": "bigint", "status": "string"},
)
EXPORT_LAYOUTS = (ORDERS_CSV, POLLING_CSV, STATUS_CSV)

# Problem codes for failed casts, in order of precedence.
_TYPE_PROBLEMS = {"int": "bad_integer", "bigint": "bad_integer", TIME: "bad_time"}


def export_layouts(
    text_ids: bool = False, time_formats: Sequence[str] = ()
) -> list[CsvLayout]:
    """Adapt the three layouts to other systems' exports with string ids or other time formats."""
    id_types = dict.fromkeys(("order_id", "device_id") if text_ids else (), TEXT_ID)
    return [
        replace(
            layout,
            types={
                name: id_types.get(name, dtype) for name, dtype in layout.types.items()
            },
            time_formats=tuple(time_formats),
        )
        for layout in EXPORT_LAYOUTS
    ]


@dataclass(frozen=True)
class CsvLines:
    """Parsed CSV files, with one row per header and per record.

    ``source`` identifies a row's file or archive and is the sort key for files. ``problem`` is null
    for valid rows; otherwise it gives the reason the file (on header rows) or record is invalid,
    and ``detail`` holds the missing columns or the raw line.
    """

    rows: DataFrame

    def files(self) -> DataFrame:
        """Return one row per file, with a null ``problem`` if the file is valid."""
        return self.rows.where(F.col("line_no") == HEADER_LINE)

    def records(self) -> DataFrame:
        """Return all records from valid files, including invalid records."""
        return self.rows.where(F.col("line_no") > HEADER_LINE)

    def table(self, layout: CsvLayout) -> DataFrame:
        """Return the valid, typed records for ``layout``, with their ``source`` and ``line_no``."""
        is_valid = (F.col("file_name") == layout.file_name) & F.col("problem").isNull()
        extra_columns = ["other_columns"] if layout.keeps_other_columns else []
        columns = ["source", "line_no", *layout.columns, *extra_columns]
        return self.records().where(is_valid).select(*map(named, columns))

    def problems(self) -> DataFrame:
        """Return every incomplete archive, invalid file and invalid record, with its problem."""
        return self.rows.where(F.col("problem").isNotNull()).select(*PROBLEM_COLUMNS)

    def stored(self) -> CsvLines:
        """Materialize the lines without their raw fields, to avoid reparsing on repeated reads."""
        return CsvLines(
            materialize(self.rows.drop("names", "fields"), "csv-lines", ["file_name"])
        )

    @contextmanager
    def cached(self) -> Iterator[CsvLines]:
        """Like ``stored``, but persist temporarily and leave no files, which suits streaming."""
        cached_df = self.rows.drop("names", "fields").persist()
        try:
            yield CsvLines(cached_df)
        finally:
            cached_df.unpersist()


def by_layout(
    layouts: Sequence[CsvLayout], expr_fn: Callable[[CsvLayout], Column]
) -> Column:
    """Select the ``expr_fn`` expression for the layout that matches each row's ``file_name``."""
    cases = [
        F.when(F.col("file_name") == layout.file_name, expr_fn(layout))
        for layout in layouts
    ]
    return F.coalesce(*cases, F.lit(None))


def missing_columns(header_names: Column, layout: CsvLayout) -> Column:
    """Return the required columns that are missing from ``header_names``."""
    return F.array_except(string_array_literal(layout.columns), header_names)


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunks across all tasks, as Spark underestimates parsing cost from their size."""
    return chunks.repartition(
        shuffle_partitions(chunks.sparkSession), "path", "first_line"
    )


def parse_csv(
    chunks: DataFrame,
    layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS,
    source: Column | None = None,
) -> CsvLines:
    """Parse the chunks of all files that match one of ``layouts``, in one pass with no shuffle.

    Columns are resolved by header name. ``source`` defaults to the file's path. Besides the typed
    columns, rows keep their header's ``names`` and their own raw ``fields``.
    """
    types = {
        name: dtype for layout in layouts for name, dtype in layout.columns.items()
    }
    if any(
        types[name] != dtype
        for layout in layouts
        for name, dtype in layout.columns.items()
    ):
        raise ValueError(
            "layouts that are read together must agree on the type of each column"
        )
    chunks = chunks.withColumn("source", F.col("path") if source is None else source)
    lines = _split_lines(_read_headers(chunks, layouts, list(types)))
    return CsvLines(_cast_records(lines, layouts, types))


def _read_headers(
    chunks: DataFrame, layouts: Sequence[CsvLayout], columns: list[str]
) -> DataFrame:
    """Validate the file's header and resolve the index of each of ``columns``, once per chunk."""
    header_names = F.col("names")
    file_name = F.col("file_name")
    missing = by_layout(layouts, lambda layout: missing_columns(header_names, layout))

    def get_index(column: str) -> Column:
        is_required = file_name.isin(
            [layout.file_name for layout in layouts if column in layout.columns]
        )
        return F.when(is_required, F.array_position(header_names, column) - 1).cast(
            "int"
        )

    def get_extra_names(layout: CsvLayout) -> Column:
        return F.array_except(header_names, string_array_literal(["", *layout.columns]))

    layouts_with_extras = [layout for layout in layouts if layout.keeps_other_columns]
    is_readable = F.isnull("problem")
    has_missing = is_readable & (F.size(missing) > 0)
    return (
        chunks.where(
            file_name.isin([layout.file_name for layout in layouts]) | ~is_readable
        )
        .withColumn("names", parse_header(F.col("header")))
        .withColumns(
            {
                "_file_problem": F.coalesce(
                    "problem", F.when(has_missing, MISSING_COLUMN)
                ),
                "_missing": F.when(has_missing, F.array_join(missing, ",")),
                **{
                    f"_index_{index}": get_index(column)
                    for index, column in enumerate(columns)
                },
                "_other_names": by_layout(layouts_with_extras, get_extra_names).cast(
                    "array<string>"
                ),
            }
        )
    )


def _split_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per header and per non-empty line of a valid file."""
    is_record = F.col("_file_problem").isNull() & (F.col("_line") != "")
    return (
        chunks.select(
            "*", F.posexplode(F.split("text", "\n")).alias("_offset", "_line")
        )
        .withColumns(
            {
                "line_no": F.col("first_line") + F.col("_offset"),
                "_line": strip_line_ending(F.col("_line")),
            }
        )
        .where((F.col("line_no") == HEADER_LINE) | is_record)
        .withColumn("fields", split_fields(F.col("_line")))
    )


def _cast_records(
    lines: DataFrame, layouts: Sequence[CsvLayout], types: Mapping[str, str]
) -> DataFrame:
    raw_cols = {name: f"_text_{index}" for index, name in enumerate(types)}
    typed_cols = {name: f"_value_{index}" for index, name in enumerate(types)}
    formats = {layout.time_column: layout.time_formats for layout in layouts}
    lines = lines.withColumns(
        {
            raw_col: null_if_missing(F.get("fields", f"_index_{index}"))
            for index, raw_col in enumerate(raw_cols.values())
        }
    ).withColumns(
        {
            typed_cols[name]: cast_field(
                F.col(raw_cols[name]), dtype, formats.get(name, ())
            )
            for name, dtype in types.items()
        }
    )

    type_checks = sorted(
        (_TYPE_PROBLEMS.get(dtype, "bad_value"), name) for name, dtype in types.items()
    )
    record_problem = F.coalesce(
        F.when(~F.array_size("fields").eqNullSafe(F.size("names")), "bad_shape"),
        *[
            F.when(
                F.col(raw_cols[name]).isNotNull() & F.col(typed_cols[name]).isNull(),
                problem,
            )
            for problem, name in type_checks
        ],
        by_layout(
            [layout for layout in layouts if layout.id_column],
            lambda layout: F.when(
                F.col(typed_cols[layout.id_column]).isNull(), f"no_{layout.id_column}"
            ),
        ),
    )
    is_header = F.col("line_no") == HEADER_LINE
    problem = F.when(is_header, F.col("_file_problem")).otherwise(record_problem)
    parsed = F.struct(
        problem.alias("problem"), *[F.col(typed_cols[n]).alias(n) for n in types]
    )
    detail = F.when(is_header, F.col("_missing")).otherwise(F.col("_line"))
    # The explode blocks predicate pushdown, which could otherwise make Spark parse a line twice.
    return lines.select("*", F.explode(F.array(parsed)).alias("_parsed")).select(
        "source",
        "path",
        "file_name",
        "line_no",
        "names",
        "fields",
        "_parsed.*",
        F.when(F.col("_parsed.problem").isNotNull(), detail).alias("detail"),
        F.when(F.size("_other_names") > 0, _other_columns()).alias("other_columns"),
    )


def _other_columns() -> Column:
    def get_field_value(name: Column) -> Column:
        field = F.try_element_at("fields", F.array_position("names", name).cast("int"))
        return field_text(null_if_missing(field))

    return F.map_from_arrays(
        "_other_names", F.transform("_other_names", get_field_value)
    )
