"""Helpers for running vectorized code over text columns in Arrow batches of a few megabytes.

Anything captured by a function passed to :func:`apply_text_udf` or :func:`flat_map_texts` is broadcast with it, so it
must be bounded in size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vectorized code needs tens of bytes of memory per byte of text, so this limit bounds task memory.
MAX_SLICE_BYTES = 1 << 20
# Fixed per-row overhead added to the text size, which caps the number of very short rows in a slice.
ROW_BYTES = 256
# A task holds its Arrow batch in both the JVM and Python, so Spark's 64 MB default costs memory for no benefit here.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "8m"


def iter_slices(
    *columns: pa.Array, limit: int = MAX_SLICE_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``limit`` bytes or list elements. An oversized row gets its own slice."""
    column_lengths = (
        (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        for column in columns
    )
    row_sizes = sum(
        lengths.fill_null(0).to_numpy().astype(np.int64) for lengths in column_lengths
    )
    offsets = lengths_to_offsets(row_sizes + row_bytes)
    start = 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    limit: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, producing one ``return_type`` value per row."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, limit=limit):
                yield func(texts[row_slice])

    _configure_arrow_batch_size(SparkSession.active())
    return apply(text_col)


def flat_map_texts(
    func: Callable[[pa.RecordBatch], Iterator[dict]],
    df: DataFrame,
    schema: str,
    limit: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``, which must have a ``text`` column. ``func`` yields dicts of columns."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], limit=limit):
                yield from map(pa.record_batch, func(batch[row_slice]))

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless it is already configured for the session."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def concat_text_bytes(texts: pa.Array, prefix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each preceded by ``prefix``, and return the bytes and offsets. Nulls are treated as empty."""
    prefixed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), b""
    )
    offsets = lengths_to_offsets(pc.binary_length(prefixed).to_numpy())
    return (
        prefixed.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character in ``data``, followed by the total length."""
    return np.append(np.flatnonzero(data >> 6 != 0b10), len(data))


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from equal-length ``fields``."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )
