"""De-duplication of redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_rows(rows: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key``, for tables whose rows with equal keys are equal.
    The rows are scanned and shuffled once."""
    return rows.dropDuplicates([key])
