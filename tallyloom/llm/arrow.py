"""Run a numpy function over Arrow batches and add its results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PART_BYTES = 4 << 20  # rows of a batch that are handled and returned together


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that long texts do not pile up in one result."""
    rows = max(1, int(len(batch) * PART_BYTES / max(batch.nbytes, 1)))
    for first in range(0, len(batch), rows):
        yield batch.slice(first, rows)


def arrays_of(lists: pa.ListArray) -> list[np.ndarray | None]:
    """The numbers of each list, not copied; null for a null list."""
    values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
    return [values[a:b] if fine else None for a, b, fine in zip(ends[:-1], ends[1:], lists.is_valid().to_pylist(), strict=True)]


def add_columns(
    df: DataFrame, text: str, fields: list[StructField], compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of ``fields`` computed from the column ``text``.

    ``compute`` gets one batch of texts and returns one array per field. Columns
    of ``df`` that have the name of a new column are replaced, as with
    ``withColumn``; all others pass through unchanged.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in df.columns if c.lower() not in new]
    schema = StructType([f for f in df.schema if f.name in kept] + fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                values = compute(part.column(part.schema.get_field_index(text)))
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                yield pa.RecordBatch.from_arrays(columns + values, names=kept + [f.name for f in fields])

    return df.mapInArrow(run, schema)
