"""Reconstruct delivery batches from stored tables based on row arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlens.functions.time import timestamp_literal

DELIVERY_CUTOFF = "2024-03-10 00:00:00"


def split_deliveries(rows: DataFrame, cutoff: str = DELIVERY_CUTOFF) -> list[DataFrame]:
    """Split ``rows`` into two batches: those that arrived before ``cutoff``, and the rest.

    The arrival time is ``received_time`` for log rows and ``order_creation_time`` for orders.
    """
    arrival_col = (
        "received_time" if "received_time" in rows.columns else "order_creation_time"
    )
    is_before_cutoff = F.col(arrival_col) < timestamp_literal(cutoff)
    return [
        rows.where(is_before_cutoff),
        rows.where(~is_before_cutoff | F.col(arrival_col).isNull()),
    ]
