"""Helpers for running NumPy code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 1024 * 1024

_VARIABLE_WIDTH = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Map each batch to named columns. Columns in ``schema`` that ``func`` does not return are passed through."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches):
        for batch in _split_batches(batches, batch_bytes):
            outputs = func(batch)
            columns = [
                outputs[field.name] if field.name in outputs else batch[field.name]
                for field in arrow_schema
            ]
            yield pa.record_batch(
                list(map(_as_arrow, columns, arrow_schema.types)), schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema)


def sum_vectors(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Apply ``func`` to each partition's batches and sum the resulting vectors.

    The aggregation runs in Spark, so the driver collects at most ``size`` values regardless of the partition count.
    """

    def aggregate_partition(batches):
        vector = func(_split_batches(batches, batch_bytes))
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {
                "index": nonzero_indices,
                "value": vector[nonzero_indices].astype(np.float64),
            }
        )

    entries = df.mapInArrow(aggregate_partition, "index long, value double")
    sums = entries.groupBy("index").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["index"].to_numpy()] = sums["value"].to_numpy()
    return total


def train_and_average(
    df: DataFrame,
    state: np.ndarray,
    train_batch: Callable[[np.ndarray, pa.RecordBatch], int],
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Run one pass of iterative parameter mixing (McDonald, Hall and Mann, 2010).

    ``train_batch`` updates a partition-local copy of ``state`` in place and returns the number of examples
    in the batch. The copies are then averaged, weighted by example count.
    """
    broadcast_state = df.sparkSession.sparkContext.broadcast(state)

    def compute_weighted_delta(batches):
        local_state = broadcast_state.value.copy()
        example_count = sum(train_batch(local_state, batch) for batch in batches)
        return np.append(
            (local_state - broadcast_state.value).ravel() * example_count, example_count
        )

    sums = sum_vectors(df, compute_weighted_delta, state.size + 1, batch_bytes)
    broadcast_state.destroy()
    return (state + sums[:-1].reshape(state.shape) / max(sums[-1], 1)).astype(
        state.dtype
    )


def counts_to_offsets(counts) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(values, counts) -> pa.Array:
    """Build an Arrow list array in which row ``i`` holds the next ``counts[i]`` elements of ``values``."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32), _as_arrow(values)
    )


def pack_binary(values: np.ndarray, counts) -> pa.Array:
    """Like ``to_list_array``, but return a binary column, which Spark transfers without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack_binary(column, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``pack_binary`` into its values and counts."""
    values = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
    return (
        values,
        pc.binary_length(column).to_numpy().astype(np.int64) // values.itemsize,
    )


def _split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``batch_bytes`` of string and binary data, excluding its last row."""
    for batch in batches:
        row_bytes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        _, starts, counts = np.unique(
            counts_to_offsets(row_bytes)[:-1] // batch_bytes,
            return_index=True,
            return_counts=True,
        )
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)


def _as_arrow(values, data_type: pa.DataType | None = None) -> pa.Array:
    if isinstance(values, np.ndarray):
        # Spark has no unsigned types, so reinterpret uint64 hashes as int64.
        values = pa.array(
            values.view(np.int64) if values.dtype == np.uint64 else values
        )
    if not isinstance(values, pa.Array):
        return pa.array(values, data_type)
    return values if data_type is None else values.cast(data_type)
