"""Convert feature vectors between Spark columns, Arrow arrays and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rows per block, large enough to amortise the overhead of NumPy calls.
BLOCK_ROWS = 40_000


def vector(expressions: Iterable[str], element_type: str = "double") -> Column:
    """Build an array column from zero or more column names or SQL expressions."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<{element_type}>)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View one or more equal-length arrays or byte strings as the rows of a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_binary(vectors.type) or pa.types.is_large_binary(vectors.type):
        vectors = vectors.cast(pa.large_binary())
        _, offsets, data = vectors.buffers()
        start, end = np.frombuffer(offsets, np.int64)[
            [vectors.offset, vectors.offset + len(vectors)]
        ]
        return np.frombuffer(data, np.uint8)[start:end].reshape(len(vectors), -1)
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def group_batches(
    batches: Iterable[pa.Array | pa.RecordBatch], min_rows: int = BLOCK_ROWS
) -> Iterator[list]:
    """Group consecutive batches into blocks of at least ``min_rows`` rows. The last block may be smaller."""
    block, row_count = [], 0
    for batch in batches:
        block.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield block
            block, row_count = [], 0
    if row_count:
        yield block


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to an Arrow binary array with one value per row."""
    num_rows, width = matrix.shape
    return pa.Array.from_buffers(
        pa.binary(width), num_rows, [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
