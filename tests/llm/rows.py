"""Test data helpers for the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "two Words",
    "12345 !?",
    "ÉCOLE École école \u212a İ STRASSE straße",
    "emoji 😀 and 𝒜stral letters,\u00a0no-break\u2028separators and \x00 a null",
    "汉字没有空格。第二句！",
    "\u0301\u0301",
]

# Column names used internally by the operators, plus one that requires quoting.
INTERNAL_COLUMN_NAMES = """
    a.b cell col count digest doc draw file first_id hash key locator loser_id lost origin owner
    quota root row score text_hash token weight word _metadata _table_fingerprint
""".split()


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from Python rows, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect the rows of ``df``, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a string of ``num_words`` random synthetic words."""
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(num_words))
