"""Read CSV exports as chunks for ``parse_csv``, from folders or from a table of file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlens.sources.folders import is_hidden, list_files
from dispatchlens.sources.records import (
    EXPORT_LAYOUTS,
    HEADER_LINE,
    NOT_UTF8,
    CsvLayout,
    parse_csv,
    repartition_chunks,
)
from dispatchlens.storage.scratch import materialize

WHOLE_FILE_BYTES = 16 * 2**20
CHUNK_LINES = 2_000

HIDDEN_FOLDER = "hidden_folder"


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    layouts: Sequence[CsvLayout] = EXPORT_LAYOUTS,
    *,
    include_unread: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read chunks from all files under ``folder`` whose name matches one of ``layouts``.

    Files of up to ``whole_file_bytes`` are read as one chunk; larger ones are split across tasks.
    Spark skips empty files and folders that start with a dot or an underscore. Reporting those
    files requires a second listing, so jobs that only need records can disable ``include_unread``.
    """
    names = [layout.file_name for layout in layouts]

    def create_reader() -> DataFrameReader:
        return spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"{{{','.join(names)}}}"
        )

    files = create_reader().format("binaryFile").load(folder)
    is_small = F.col("length") <= whole_file_bytes
    small_files = files.where(is_small).select(
        "path", F.col("content").cast("string").alias("text")
    )
    chunks = _with_headers(small_files)
    if include_unread:
        hidden = is_hidden(spark, folder)
        skipped_files = (
            list_files(spark, folder).where(hidden | (F.col("size") == 0)).drop("size")
        )
        defaults = {
            "text": F.lit(""),
            "header": F.lit(""),
            "problem": F.when(hidden, HIDDEN_FOLDER),
        }
        chunks = chunks.unionByName(skipped_files.withColumns(defaults))
    chunks = chunks.withColumn("first_line", F.lit(HEADER_LINE).cast("bigint"))
    if files.where(~is_small).count():
        lines = create_reader().text(folder, lineSep="\n")
        large_file_lines = lines.where(F.col("_metadata.file_size") > whole_file_bytes)
        chunks = chunks.unionByName(_add_line_numbers(large_file_lines))
    chunks = chunks.withColumn("file_name", F.substring_index("path", "/", -1))
    return chunks.where(F.col("file_name").isin(names))


def scan_csv_files(
    spark: SparkSession, folder: str, layout: CsvLayout, *, source: Column | None = None
) -> DataFrame:
    """Read valid, typed records from all files under ``folder`` whose name matches ``layout``."""
    chunks = read_csv_folder(spark, folder, [layout], include_unread=False)
    return parse_csv(chunks, [layout], source).table(layout)


def read_csv_texts(files: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Read chunks from files stored as rows with ``path``, ``file_name`` and ``text`` columns.

    Files are split every ``chunk_lines`` lines, so that large ones are parsed in parallel.
    """
    blocks = F.regexp_extract_all(
        "text", F.lit(rf"(?:[^\n]*+\n?){{1,{chunk_lines}}}+"), 0
    )
    chunks = (
        _with_headers(files.fillna("", ["text"]))
        .select("*", F.posexplode(blocks).alias("_block", "_text"))
        .withColumn(
            "first_line", HEADER_LINE + F.col("_block").cast("bigint") * chunk_lines
        )
        .drop("text", "_block")
        .withColumnRenamed("_text", "text")
    )
    return repartition_chunks(chunks)


def _with_headers(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {
            "header": F.make_valid_utf8(F.substring_index("text", "\n", 1)),
            "problem": _problem_unless(F.is_valid_utf8("text"), NOT_UTF8),
        }
    )


def _problem_unless(condition: Column, problem: str) -> Column:
    return F.when(~condition, problem)


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of files that Spark reads in splits, returning one chunk per line.

    Generated ids are consecutive within a split, so a line's number is its offset from the split's
    first id plus the line count of preceding splits. Materializing the ids first keeps them stable.
    """
    unescaped_path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    lines = materialize(
        lines.select(
            unescaped_path.alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("text"),
        ),
        "csv-splits",
    )
    splits = lines.groupBy("path", "split").agg(
        F.count("*").alias("lines"),
        F.min("id").alias("first_id"),
        F.every(F.is_valid_utf8("text")).alias("is_utf8"),
    )
    headers = (
        lines.where(F.col("split") == 0)
        .groupBy("path")
        .agg(F.make_valid_utf8(F.min_by("text", "id")).alias("header"))
    )
    file_window = Window.partitionBy("path")
    preceding_lines = F.sum("lines").over(file_window.orderBy("split")) - F.col("lines")
    splits = splits.join(headers, "path").select(
        "path",
        "split",
        "header",
        _problem_unless(F.every("is_utf8").over(file_window), NOT_UTF8).alias(
            "problem"
        ),
        (HEADER_LINE + preceding_lines - F.col("first_id")).alias("shift"),
    )
    return lines.join(splits, ["path", "split"]).select(
        "path",
        "header",
        "problem",
        (F.col("id") + F.col("shift")).alias("first_line"),
        "text",
    )
