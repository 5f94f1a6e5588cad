"""Row counts by category, in long or pivoted (wide) format."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DISCOVERED_COLUMNS = 10_000


class TooManyColumnsError(ValueError):
    """Raised when the number of distinct pivot values exceeds the column limit."""


def discover_columns(
    df: DataFrame, label: str, limit: int | None = MAX_DISCOVERED_COLUMNS
) -> pa.Table:
    """Collect the distinct rows of ``df`` in ascending order, for use as pivot columns."""
    if limit is None:
        return df.distinct().repartition(1).sortWithinPartitions(*df.columns).toArrow()
    distinct_values = df.distinct().orderBy(*df.columns).limit(limit + 1).toArrow()
    if len(distinct_values) > limit:
        raise TooManyColumnsError(
            f"the data calls for more than {limit:,} {label} columns"
        )
    return distinct_values


def count_by_category(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    count_col: str,
    *,
    keep_nulls: bool,
) -> DataFrame:
    """Count rows grouped by ``keys`` and ``category_col``, storing the result in ``count_col``."""
    if not keep_nulls:
        df = df.where(F.col(category_col).isNotNull())
    return df.groupBy(*keys, category_col).agg(F.count("*").alias(count_col))


def pivot_count(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    prefix: str,
    values: Sequence[int | str] | None = None,
    *,
    total: str = "rows",
) -> DataFrame:
    """Pivot each group's row counts into one zero-filled column per category, plus a ``total``.

    Passing ``values`` fixes the schema, and all remaining values are counted in ``<prefix>other``.
    Otherwise the values are discovered from the data. Nulls count only towards the total.
    """
    category = F.col(category_col)
    if values is None:
        distinct_values = discover_columns(
            df.select(category_col).dropna(), category_col
        )
        conditions = [
            (value, category == value) for value in distinct_values[0].to_pylist()
        ]
    else:
        conditions = [(declared, category == declared) for declared in values]
        conditions.append(
            ("other", category.isNotNull() & ~category.isin(list(values)))
        )
    return df.groupBy(*keys).agg(
        F.count("*").alias(total),
        *[
            F.count_if(condition).alias(f"{prefix}{label}")
            for label, condition in conditions
        ],
    )
