"""Frequent values (heavy hitters) using the mergeable Misra-Gries summary (Agarwal et al., 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.storage.scratch import materialize


def find_frequent_rows(df: DataFrame, share: float, error: float) -> DataFrame:
    """Return every distinct row that makes up over ``share`` of ``df``, with a count ``estimate``.

    An estimate never overcounts, and undercounts by less than ``error`` times the total row count.
    No row with a frequency below ``share - error`` is returned. Each task stores and emits at most
    ``ceil(1 / error)`` counters, regardless of input cardinality.
    """
    max_counters = math.ceil(1 / error)
    columns = df.columns

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary_batches, rows_seen = [], 0
        for batch in batches:
            rows_seen += len(batch)
            combined = pa.Table.from_batches([*summary_batches, batch])
            totals = combined.group_by(columns, use_threads=False).aggregate(
                [("estimate", "sum")]
            )
            counts = totals["estimate_sum"].to_numpy()
            if len(counts) > max_counters:
                counts = (
                    counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
                )
            summary = pa.table(
                [*[totals[name] for name in columns], counts], schema=batch.schema
            )
            summary_batches = summary.filter(pc.field("estimate") > 0).to_batches()
        yield from (
            batch.append_column("rows_seen", pa.repeat(0, len(batch)))
            for batch in summary_batches
        )
        if rows_seen:
            placeholder = pa.RecordBatch.from_pylist([{"estimate": 0}], combined.schema)
            yield placeholder.append_column("rows_seen", pa.array([rows_seen]))

    unit_counts = df.withColumn("estimate", F.lit(1).cast("long"))
    schema = unit_counts.schema.toNullable().add("rows_seen", "long")
    summaries = materialize(
        unit_counts.mapInArrow(summarize_partition, schema), "frequent-rows"
    )
    return (
        summaries.groupBy(*columns)
        .agg(F.sum("estimate").alias("estimate"))
        .where(
            F.col("estimate")
            > summaries.agg((share - error) * F.sum("rows_seen")).scalar()
        )
    )
