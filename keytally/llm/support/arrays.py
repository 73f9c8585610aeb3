"""Arrow and NumPy helpers for code that runs on executors."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def prefetch_batches(
    batches: Iterable[pa.RecordBatch], limit_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, prefetching up to ``limit_bytes``.

    A task that writes a lot of output while its input is backed up can stall its socket to the JVM.
    """
    buffer, buffered_bytes = deque(), 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        while buffered_bytes > limit_bytes:
            buffered_bytes -= buffer[0].nbytes
            yield buffer.popleft()
    while buffer:
        yield buffer.popleft()


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into blocks, emitting each block once its total ``text`` size reaches ``block_bytes``."""
    buffer, remaining_bytes = [], block_bytes
    for batch in batches:
        while batch.num_rows:
            # Add a per-row overhead so that empty texts also count towards the block size.
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy() + 32
            )
            num_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffer.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - int(cumulative_bytes[num_rows - 1])
            if remaining_bytes <= 0:
                block = pa.concat_batches(buffer)
                buffer = []
                remaining_bytes = block_bytes
                yield block
                # Python workers are long-lived, and Arrow would otherwise retain its peak memory allocation.
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def gather_and_flatten(
    index_lists: pa.ListArray, lookup_table: pa.ListArray
) -> pa.ListArray:
    """Replace each index in ``index_lists`` with the elements of that row of ``lookup_table``."""
    gathered = lookup_table.take(index_lists.values)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(index_lists.offsets), gathered.values
    )


def unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    """Deserialize lists of token ids from little-endian 32-bit integers."""
    lengths = np.fromiter(map(len, packed), np.int32, len(packed)) // 4
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), "<i4")
    )


def id_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    return split_bytes(
        ids.values.to_numpy().astype("<i4", copy=False), ids.offsets.to_numpy() * 4
    )


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``data`` between consecutive byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Inverse of ``split_bytes``."""
    values = values.cast(pa.binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, values.offset * 4
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
