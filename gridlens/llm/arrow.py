"""Access to text columns inside Arrow batches, and columns computed from them batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 8 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows in one array, and the offsets of the rows (one more than rows). Null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]] if len(column) else flat[:0], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most `limit` bytes together; a longer row has a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def text_slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most `limit` bytes of text, so that long texts don't add up in memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.names.index(text))), 0).to_numpy(zero_copy_only=False)
    for first, last in row_slices(np.append(0, np.cumsum(sizes, dtype=np.int64)), limit):
        yield batch.slice(first, last - first)


def with_columns(
    frame: DataFrame,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.RecordBatch], Iterator[tuple[pa.RecordBatch, list[pa.Array]]]],
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """`frame` with columns that `compute` derives, part by part, from its batches.

    Existing columns of those names are replaced, those in `drop` left out, and all others pass unchanged.
    """
    gone = {n.lower() for n in (*drop, *(f.name for f in fields))}
    kept = [i for i, f in enumerate(frame.schema.fields) if f.name.lower() not in gone]
    schema = T.StructType([*(frame.schema.fields[i] for i in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for part, values in compute(batch):
                    yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *values], names=schema.names)

    return frame.mapInArrow(run, schema)


def with_text_column(
    frame: DataFrame,
    text: str,
    name: str,
    kind: T.DataType,
    compute: Callable[[np.ndarray, np.ndarray], np.ndarray],
    *,
    drop: Sequence[str] = (),
) -> DataFrame:
    """`frame` with a column that `compute(bytes, offsets)` derives from a text column, one value per row."""

    def run(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for part in text_slices(batch, text):
            yield part, [pa.array(compute(*text_bytes(part.column(part.schema.names.index(text)))))]

    return with_columns(frame, [T.StructField(name, kind)], run, drop=drop)
