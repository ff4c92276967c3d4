"""Helpers for processing Arrow record batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_ROW_BYTES = 16


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Several copies of each batch exist outside the JVM heap, and the default limit is 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch],
    key_col: str,
    target_size: int,
    weight_col: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer key so that no key is split across batches.

    A batch ends at the first key boundary after ``target_size`` rows, or after ``weight_col`` sums to that size.
    """
    buffer, buffered_size, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        group_starts = np.flatnonzero(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        offsets = buffered_size + lengths_to_offsets(
            batch[weight_col].to_numpy() if weight_col else np.ones(len(keys), np.int64)
        )
        group_offsets = offsets[group_starts]
        emitted_rows = 0
        emitted_size = 0
        while (
            group_idx := np.searchsorted(group_offsets, emitted_size + target_size)
        ) < len(group_starts):
            yield pa.concat_batches(
                [*buffer, batch[emitted_rows : group_starts[group_idx]]]
            )
            buffer = []
            emitted_rows = group_starts[group_idx]
            emitted_size = group_offsets[group_idx]
        buffer.append(batch[emitted_rows:])
        buffered_size = offsets[-1] - emitted_size
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive row slices, each ending at the row where its cumulative size reaches ``target_size``."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)), len(sizes)
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split or combine batches so that each has about ``target_bytes`` of data in the given binary column."""
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = np.diff(get_bytes_and_offsets(batch[column])[1]) + _ROW_BYTES
        while len(sizes):
            stop = next(slice_by_size(sizes, remaining_bytes)).stop
            buffer.append(batch[:stop])
            remaining_bytes = remaining_bytes - sizes[:stop].sum()
            batch = batch[stop:]
            sizes = sizes[stop:]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's bytes, and its value offsets. The array must not contain nulls."""
    offset_type = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    _, offset_buf, data_buf = values.buffers()
    offsets = np.frombuffer(offset_buf, offset_type, values.offset + len(values) + 1)[
        values.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged
