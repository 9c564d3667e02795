"""Vectors as whole numbers, so that distances and means are exact in every task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(column: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    values = (F.col(column) if isinstance(column, str) else column).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite, F.lit(False))


def scaled_down(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component x, one row per vector.

    Numbers so large that a squared distance would leave 64 bits are cut off at the
    largest one that doesn't (for 64 components, 2**27).
    """
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    most = isqrt(2**62 // max(1, x.shape[1])) // 2
    with np.errstate(over="ignore"):
        return np.clip(np.floor(x * scale), -most, most).astype(np.int64)


def rows_as_binary(values: np.ndarray) -> pa.Array:
    """Every row's numbers as one binary value."""
    data = np.ascontiguousarray(values).reshape(len(values), -1)
    width = data.shape[1] * data.itemsize
    offsets = pa.py_buffer(np.arange(len(data) + 1, dtype=np.int32) * np.int32(width))
    return pa.Array.from_buffers(pa.binary(), len(data), [None, offsets, pa.py_buffer(data)])


def rows_from_binary(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    """The numbers written by ``rows_as_binary``, each row of the given shape."""
    first, last = (np.frombuffer(column.buffers()[1], np.int32)[column.offset + i] for i in (0, len(column)))
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[first:last]
    return data.view(dtype).reshape(len(column), *shape)


def summed(df: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Adds up arrays of ``size`` whole numbers that ``compute`` makes of each batch.

    Every task sends one partial sum.  The result holds Python's whole numbers, which
    have no upper end.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += compute(batch)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    parts = df.mapInArrow(run, "at long, value long")
    out = np.zeros(size, dtype=object)
    for at, value in parts.groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)"))).collect():
        out[at] = int(value)
    return out
