"""Exchange of many small values between blocks of texts and segments of a
hash range, as a few large cells.

A block sends each segment one cell with all it has for it, and the segment's
task answers every block the same way. A value that is frequent everywhere
costs one entry per block, so no key is hot, and the shuffled rows are as many
as blocks times segments, however many words they stand for.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: What one segment's task receives, in bytes, as far as hashes spread evenly.
SEGMENT_BYTES = 48 << 20


def segments_for(spark, total_bytes: int) -> int:
    """Number of segments so that each receives about ``SEGMENT_BYTES`` or less."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(total_bytes or 0) // SEGMENT_BYTES))


def segment_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Segment of each 64-bit hash: equal parts of the hash range, in its order."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def cells(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut ``values`` into binary cells of ``lengths`` items."""
    ends = np.concatenate(([0], np.cumsum(lengths))) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [
        None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def cell(values: np.ndarray) -> pa.Array:
    """All values as one cell."""
    return pa.array([values.tobytes()], pa.binary())


def lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Cut ``values`` into lists of ``lengths`` items."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), values)


def planes(values: np.ndarray) -> pa.Array:
    """Whole numbers below 2**32 as one cell, all lowest bytes first: small
    numbers then compress well."""
    return cell(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T))


def from_planes(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def content(row: pa.RecordBatch, name: str, dtype: str) -> np.ndarray:
    """The values of a batch's cells in column ``name``, one after another."""
    return np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x.as_py(), dtype) for x in row.column(name))])


def rows_of(batches):
    """Each row of the batches as a batch of its own: blocks are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1)


def sum_of(df: DataFrame, column: str) -> int:
    """Sum of a column; 0 for no rows."""
    return df.selectExpr(f"coalesce(sum({column}), 0) AS total").first()["total"]
