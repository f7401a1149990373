"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds over all vectors. Distances from every part to a few fixed pivots are computed once
and stored. By the triangle inequality, the difference between the distances of a part and of an entry to a pivot is
a lower bound of the distance between the two. So entries are tried in the order of their bounds, and only as long
as a bound leaves room for a nearer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.integer_vectors import floored_means, integers, is_finite
from gridlens.sources.warehouse import ensure_checkpoint_dir

BLOCK = 4096


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row to every point."""
    return np.sqrt(np.stack([((rows - p) ** 2).sum(1) for p in points], 1))


def spread_pivots(entries: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different entries, each as far as possible from those before it."""
    chosen = entries[:1]
    while len(chosen) < min(count, len(entries)):
        away = distances(entries, chosen).min(1)
        if not away.any():
            break
        chosen = np.append(chosen, entries[away.argmax()][None], 0)
    return chosen


def nearest_entries(rows: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Number and squared distance of the entry nearest to each row, the smaller number on ties, and the distances computed."""
    of_entries = distances(entries, pivots)
    bounds = np.zeros((len(rows), len(entries)))
    for mine, theirs in zip(to_pivots.T, of_entries.T, strict=True):
        np.maximum(bounds, np.abs(mine[:, None] - theirs), out=bounds)
    # Roots are rounded, so a bound is lowered by more than their error.
    bounds = (bounds * (1 - 1e-6) - 1e-6).astype(np.float32)
    order = np.argsort(bounds, 1)
    bounds = np.take_along_axis(bounds, order, 1)
    best, found = np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), len(entries))
    going, tried = np.arange(len(rows)), 0
    for turn in range(len(entries)):
        going = going[bounds[going, turn] <= np.sqrt(best[going])]
        if not len(going):
            break
        entry = order[going, turn]
        apart = rows[going] - entries[entry]
        squared = np.einsum("ij,ij->i", apart, apart)
        nearer = (squared < best[going]) | ((squared == best[going]) & (entry < found[going]))
        best[going[nearer]], found[going[nearer]] = squared[nearer], entry[nearer]
        tried += len(going)
    return found, best, tried


def with_codes(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    pivots: int = 8,
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `code`, an entry number per part, instead of the vector, and `error`, its squared distance from
    what the code stands for; and the codebooks, by part, entry and position.

    Components count as floor(`scale` * x). A codebook starts as the parts of the vectors with the smallest keys and
    is refined in `rounds` rounds: every part goes to its nearest entry (the smaller number on ties), and each entry
    becomes the floor of its parts' mean, or stays if it has none. Rows whose vector is null or holds null or
    non-finite components are left out. Vectors shorter than the longest count as if they ended in zeros, and so does a
    length that `parts` doesn't divide. Repeated rows each count. Columns already called `code` or `error` are
    replaced, all others pass. No rows give an empty table and codebooks without entries. Components must stay
    below 2**27 / `scale`.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    others = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in (vector.lower(), "code", "error")]
    usable = vectors.where(is_finite(vector))
    rows = usable.select(F.struct(*others).alias("row"), F.col(vector).alias("v"))
    longest = rows.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return rows.select("row.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    width = max(-(-longest // parts), 1)
    first = usable.orderBy(F.asc_nulls_last(key), vector).limit(entries).select(F.col(vector)).collect()
    starts = integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), parts * width, scale)
    books = np.ascontiguousarray(starts.reshape(-1, parts, width).swapaxes(0, 1))
    fixed = [spread_pivots(book, pivots) for book in books]
    bounds = np.cumsum([0, *map(len, fixed)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = integers(batch.column(1), parts * width, scale)
                far = np.concatenate([distances(whole[:, n * width : (n + 1) * width], p) for n, p in enumerate(fixed)], 1)
                stored = [pa.array([r.tobytes() for r in values], pa.binary()) for values in (whole.astype(np.int32), far)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *stored], names=["row", "whole", "far"])

    row = rows.schema["row"]
    measured = rows.mapInArrow(measure, T.StructType([row]).add("whole", "binary").add("far", "binary")).checkpoint()

    def placed(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """First row, part, the rows' parts, and their nearest entries and squared distances."""
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            whole = np.frombuffer(b"".join(block.column("whole").to_pylist()), np.int32).reshape(-1, parts, width).astype(np.int64)
            far = np.frombuffer(b"".join(block.column("far").to_pylist())).reshape(len(whole), -1)
            for n in range(parts):
                found, squared, _ = nearest_entries(whole[:, n], far[:, bounds[n] : bounds[n + 1]], books[n], fixed[n])
                yield at, n, whole[:, n], found, squared

    count = books.shape[1]
    for _ in range(rounds):
        now = books

        def members(batch: pa.RecordBatch, now: np.ndarray = now) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for _, n, values, found, _ in placed(batch, now):
                yield values, found + n * count

        books = floored_means(measured.select("whole", "far"), books.reshape(-1, width), members).reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = np.zeros((batch.num_rows, parts), np.int32), np.zeros(batch.num_rows, np.int64)
                for at, n, values, found, squared in placed(batch, books):
                    codes[at : at + len(values), n] = found
                    errors[at : at + len(values)] += squared
                listed = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(errors)], names=["row", "code", "error"])

    coded = measured.mapInArrow(encode, T.StructType([row]).add("code", T.ArrayType(T.IntegerType())).add("error", "long"))
    return coded.select("row.*", "code", "error"), books
