"""Vectors as whole numbers, so that distances, sums and ties are exact on every machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components beyond this size could overflow a sum of squares.
LARGEST = 1 << 27


def is_finite(vector: str) -> Column:
    """Whether a vector is not null and neither are its components, all of them finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def integers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector. Shorter vectors end in zeros."""
    scaled = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must not exceed {LARGEST // scale}")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = scaled
    return out


def floored_means(
    frame: DataFrame, before: np.ndarray, placed: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
) -> np.ndarray:
    """`before` with each row replaced by the floor of its members' mean; rows without members stay.

    `placed` gives rows of whole numbers from a batch, and the place in `before` of each. They are summed within
    every task first, so no more than one row per task and place is shuffled, and one per place collected.
    """
    count, width = before.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            for rows, places in placed(batch):
                sizes += np.bincount(places, minlength=count)
                sums += np.stack([np.bincount(places, column, count) for column in rows.T], 1).astype(np.int64)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["place", "size", "sums"]
        )

    parts = frame.mapInArrow(run, "place long, size long, sums array<long>")
    totals = parts.groupBy("place").agg(F.sum("size").alias("size"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    after = before.copy()
    for place, size, sums in totals.collect():
        after[place] = np.array(sums, np.int64) // size
    return after
