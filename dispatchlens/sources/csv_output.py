"""Lossless CSV output with standard quoting, preserved whitespace and microsecond timestamps."""

from __future__ import annotations

import csv
import io
import uuid
from collections.abc import Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, TimestampNTZType

from dispatchlens.functions.columns import named
from dispatchlens.functions.time import format_timestamp
from dispatchlens.sources.folders import resolve_filesystem, qualify_path

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With this option's default value, the reader drops NUL characters in quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: str, *, single_file: bool = False) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as CSV, and return the output read back.

    Every file has a header. Nulls are written as empty fields and empty strings as ``""``.
    ``single_file`` writes through one task, so use it only when the output is known to be small.
    """
    output_df = df.repartition(1) if single_file else df
    output_df.write.options(**_DIALECT).mode("overwrite").csv(folder)
    return read_written_csv(df.sparkSession, folder, df.schema)


def write_wide_csv(df: DataFrame, headers: Sequence[str], folder: str) -> None:
    """Write CSV like ``write_csv``, expanding numeric arrays into one field per element.

    Spark's planning cost grows steeply with column count. Arrays allow any number of ``headers``.
    """
    buffer = io.StringIO()
    csv.writer(buffer).writerow(headers)
    header = F.lit(buffer.getvalue().removesuffix("\r\n"))
    # An id's lower 33 bits are the row index within its partition, and each partition is one file.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0
    line = F.concat_ws(",", *map(_format_csv_field, df.schema))
    lines = df.select(F.concat_ws("\n", F.when(is_first_row, header), line))
    # Spark writes a file for the first partition even if it is empty, so give it just the header.
    lines = df.sparkSession.range(1, numPartitions=1).select(header).union(lines)
    lines.write.option("maxRecordsPerFile", 0).mode("overwrite").format("text").save(
        folder
    )
    file_system, path = resolve_filesystem(qualify_path(df.sparkSession, folder))
    for file in file_system.get_file_info(fs.FileSelector(path)):
        if file.extension == "txt":
            file_system.move(file.path, file.path.removesuffix("txt") + "csv")


def _format_csv_field(column: StructField) -> Column:
    value = named(column.name)
    if isinstance(column.dataType, ArrayType):
        return F.when(F.size(value) > 0, F.array_join(value.cast("array<string>"), ","))
    is_timestamp = isinstance(column.dataType, TimestampNTZType)
    text = format_timestamp(value) if is_timestamp else value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(r'[",\r\n]|\A\z'), quoted), text, F.lit(""))


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``, supporting column names that differ only in case."""
    positional_schema = StructType(
        [
            StructField(f"_{index}", column.dataType, metadata=column.metadata)
            for index, column in enumerate(schema)
        ]
    )
    # Use a null sentinel that never occurs, so only unquoted empty fields are read as null.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.schema(positional_schema).csv(folder).toDF(*schema.names)
