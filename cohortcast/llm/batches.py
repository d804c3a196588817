"""Utilities for running NumPy kernels on Arrow batches of text columns inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each position in the flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal values in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items with total length at most ``max_size``; an oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets (the inverse of :func:`to_byte_buffer`)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def map_slices(
    column: Column,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a string or binary column in slices of bounded byte size.

    The column may also be a struct whose first field is a string or binary.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            payload = batch.field(0) if isinstance(batch, pa.StructArray) else batch
            for row_slice in iter_bounded_slices(
                to_byte_buffer(payload)[1], slice_bytes
            ):
                yield kernel(batch[row_slice])

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for filters on its result.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()(column)


def cache_per_worker[Source, Built](
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter for tasks that computes ``build(source)`` once per Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = build(broadcast_cache.value["source"])
        return broadcast_cache.value["built"]

    return get_or_build


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group is split across batches."""
    pending_batches = []
    for batch in batches:
        combined_batch = pa.concat_batches([*pending_batches, batch])
        last_group_start = find_run_offsets(
            *[combined_batch[key].to_numpy() for key in keys]
        )[-2]
        pending_batches = [combined_batch[last_group_start:]]
        if last_group_start:
            yield combined_batch[:last_group_start]
    yield from pending_batches
