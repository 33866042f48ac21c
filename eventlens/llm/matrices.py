"""Vectors of whole numbers stored as bytes, for jobs that pass over them many times."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components reach up to this size, so that squared distances fit a 64-bit number for 512 components and more.
LARGEST = 2**26
#: Sums that may be sent to the driver as they are; more are first added up on the cluster.
DIRECT_SUMS = 64


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them given and none larger than ``LARGEST``."""
    fits = F.forall(vector, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    return F.coalesce((F.size(vector) > 0) & fits, F.lit(False))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of an Arrow column of equally long vectors."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def to_bytes(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of bytes."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def from_bytes(column: pa.Array, kind: str) -> np.ndarray:
    """The matrix that ``to_bytes`` was given."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(len(column), -1)


def total(table: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | int:
    """The sum of ``part(batch)`` over all batches of a table; 0 if it is empty.

    ``part`` gives arrays of one shape. Each task adds up its own, so what
    reaches the driver depends on the size of the cluster and not of the data.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batch(part(batch) for batch in batches if len(batch))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _as_batch(_as_array(row) for batch in batches for row in batch.to_pylist())

    schema = "kind string, shape array<long>, content binary"
    tasks = 4 * table.sparkSession.sparkContext.defaultParallelism
    sums = table.coalesce(tasks).mapInArrow(add, schema)
    if tasks > DIRECT_SUMS:
        sums = sums.repartition(DIRECT_SUMS).mapInArrow(merge, schema)
    return sum(_as_array(row.asDict()) for row in sums.collect())


def _as_batch(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found = None
    for part in parts:
        found = part if found is None else found + part
    if found is not None:
        columns = [pa.array([found.dtype.str]), pa.array([list(found.shape)], type=pa.list_(pa.int64())), pa.array([found.tobytes()])]
        yield pa.RecordBatch.from_arrays(columns, names=["kind", "shape", "content"])


def _as_array(row: dict) -> np.ndarray:
    return np.frombuffer(row["content"], dtype=row["kind"]).reshape(row["shape"])
