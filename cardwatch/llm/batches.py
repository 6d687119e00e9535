"""Arrow batches in Python tasks: bounded slices, and columns added to whatever a row carries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``max_bytes`` of the column, one row at least.

    Python objects made from a text take many times its size, so memory follows the
    slice and not Spark's batch, however long the texts are.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def extended(schema: StructType, fields: list[StructField]) -> StructType:
    """The schema with these fields: one that is there under the same name is replaced in its place."""
    new = {f.name: f for f in fields}
    kept = [new.pop(f.name, f) for f in schema.fields]
    return StructType(kept + list(new.values()))


def with_arrays(batch: pa.RecordBatch, arrays: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with these columns, in the order that ``extended`` gives."""
    columns = dict(zip(batch.schema.names, batch.columns, strict=True)) | arrays
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for each pair."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]
