"""DataFrame helpers shared by several operators."""

from __future__ import annotations

import re
from contextlib import suppress
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlens.functions.columns import named

SEED = 42

# At two or three integers per row, broadcasting this many rows takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_source_path(df: DataFrame) -> str | None:
    """Return the source file or folder if ``df`` is provably a full, unmodified Parquet scan.

    Return None otherwise, including for empty tables and those with their own ``_metadata`` column.
    """
    if "_metadata" in map(str.lower, df.columns):
        return None
    # File metadata is only available for single-table scans, and an inferred path may not exist.
    with suppress(AnalysisException):
        for (file_path,) in df.select(df.metadataColumn("_metadata")["file_path"]).take(
            1
        ):
            if not file_path.endswith(".parquet"):
                return None
            table_uri = re.sub(r"/part-[^/]*$", "", unquote(file_path))
            # Spark treats two scans as equivalent only if their paths are written identically.
            for path in (table_uri, re.sub(r"^\w+:(//[^/]*)?", "", table_uri)):
                if df.sameSemantics(df.sparkSession.read.parquet(path)):
                    return path
    return None


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    With long texts, Spark's default batch size uses hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, replacing any column with the same name.

    Expanding the struct with a generator keeps the optimizer from recomputing it for each field.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    passthrough_cols = [
        named(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, F.inline_outer(F.array(struct_col)))


def in_sample(population: Column, sample_size: int) -> Column:
    """Return a filter sampling about ``sample_size`` of ``population`` rows by ``doc_id`` hash."""
    return (
        F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.greatest(population, F.lit(1)))
        < sample_size
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a small table of integer keys to avoid shuffling text, or else hint a merge join.

    Spark would only detect that the table is small after it starts shuffling the other side.
    """
    return (
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys.hint("merge")
    )
