"""Utilities for processing Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_BATCH = 256


def make_row_udf(function: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF that converts at most `ROWS_PER_BATCH` rows to Python objects at a time.

    The UDF is marked non-deterministic only to stop Spark from inlining it into a filter and evaluating it twice.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), ROWS_PER_BATCH):
            arguments = (
                column.slice(start, ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(function, *arguments)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, spark_type).asNondeterministic()


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their boundary offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices whose offsets span at most `max_size`. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
