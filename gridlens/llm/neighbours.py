"""Nearest neighbours by inner product, with an inverted multi-index.

Both halves of the vectors are quantised separately, so every pair of centroids is a cell of the index. A
query walks the cells in the order of its summed distance to the two centroids, with a heap, until the cells
hold enough vectors. How many are enough is measured on a sample. Vectors are stored by cell, and a query is sent
only to the shards whose cells it visits and compared only with the vectors of those cells.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.sources.warehouse import ensure_checkpoint_dir

SAMPLE = 20_000
#: Most vectors of one shard, which a task holds in memory.
SHARD = 40_000


def _usable(vector: str) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def centroids(rows: np.ndarray, count: int, *, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Centres of `count` clusters by k-means; rows without components have one."""
    if not rows.shape[1]:
        return rows[:1]
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(count, len(rows)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(rows, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.stack([np.bincount(nearest, column, len(centres)) for column in rows.T], 1)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (2 * rows @ centres.T - (centres**2).sum(1)).argmax(1)


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Marks the cells of least summed distance that together hold `wanted` vectors, if there are so many."""
    one, other = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    seen, found = np.zeros((len(first), len(second)), bool), 0
    heap = [(first[one[0]] + second[other[0]], 0, 0)]
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        seen[one[i], other[j]] = True
        found += sizes[one[i], other[j]]
        if i + 1 < len(one) and (j == 0 or seen[one[i + 1], other[j - 1]]):
            heapq.heappush(heap, (first[one[i + 1]] + second[other[j]], i + 1, j))
        if j + 1 < len(other) and (i == 0 or seen[one[i - 1], other[j + 1]]):
            heapq.heappush(heap, (first[one[i]] + second[other[j + 1]], i, j + 1))
    return seen.ravel()


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def share_needed(sample: np.ndarray, one: np.ndarray, other: np.ndarray, *, count: int, recall: float) -> float:
    """Share of all vectors that a walk must pass to find `recall` of the `count` nearest, measured on `sample`.

    The first 200 rows are the questions. A larger table has nearer neighbours than its sample, and those lie in
    cells visited earlier, so the share errs on the safe side.
    """
    half, asked = one.shape[1], sample[:200]
    cell = _nearest(sample[:, :half], one) * len(other) + _nearest(sample[:, half:], other)
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, 1, kind="stable")[:, : max(min(count, len(sample) - 1), 1)]
    gaps = (-asked[:, :half] @ one.T)[:, :, None] + (-asked[:, half:] @ other.T)[:, None, :]
    order = np.argsort(gaps.reshape(len(asked), -1), 1, kind="stable")
    passed = np.empty(order.shape)
    np.put_along_axis(passed, order, np.bincount(cell, minlength=order.shape[1])[order].cumsum(1) / len(sample), 1)
    return float(np.quantile(np.take_along_axis(passed, cell[near], 1), recall))


def shard_cells(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """The shards of every cell: small cells in a row share one, and a cell of over `most` vectors has several."""
    held, shard, room = [], 0, most
    for size in sizes.tolist():
        if size > most:
            held.append(np.arange(shard + 1, shard + 1 - (-size // most)))
            shard, room = int(held[-1][-1]), 0
            continue
        if size > room:
            shard, room = shard + 1, most
        held.append(np.array([shard]))
        room -= size
    return held


class _Shard:
    """Vectors of one shard, ordered by cell, that answers batches of queries."""

    def __init__(self, pieces: list[pa.RecordBatch]):
        stored = pa.Table.from_batches(pieces)
        self.vectors, self.ids = _matrix(stored["v"]), stored["id"].combine_chunks()
        names = self.ids.to_numpy(zero_copy_only=False)
        self.place = np.empty(len(names), np.int64)  # of each key among the sorted ones, for ties
        self.place[np.argsort(names, kind="stable")] = np.arange(len(names))
        self.rows: dict = {}
        for row, name in enumerate(names.tolist()):
            self.rows.setdefault(name, []).append(row)
        self.cells, starts = np.unique(stored["cell"].to_numpy(), return_index=True)
        self.bounds = [*starts.tolist(), len(names)]

    def answer(self, asked: pa.RecordBatch, count: int) -> Iterator[tuple[object, pa.Array, np.ndarray]]:
        """Key, nearest stored keys and their exact scores, for each query."""
        for at in range(0, asked.num_rows, 256):
            part = asked.slice(at, 256)
            questions = _matrix(part.column("v"))
            visited = np.stack([np.unpackbits(np.frombuffer(c, np.uint8))[self.cells] for c in part.column("cells").to_pylist()]) > 0
            scores = np.full((len(questions), len(self.vectors)), -np.inf)
            for n, (start, end) in enumerate(zip(self.bounds, self.bounds[1:], strict=False)):
                callers = np.flatnonzero(visited[:, n])
                scores[callers, start:end] = questions[callers] @ self.vectors[start:end].T
            for question, own, row in zip(questions, part.column("id").to_pylist(), scores, strict=True):
                row[self.rows.get(own, [])] = -np.inf
                least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
                near = np.flatnonzero((row > -np.inf) & (row >= (least - 1e-9 * abs(least) if np.isfinite(least) else least)))
                exact = (self.vectors[near] * question).sum(1)  # the same for equal vectors, wherever they stand
                best = np.lexsort((self.place[near], -exact))[:count]
                yield own, self.ids.take(pa.array(near[best])), exact[best]


def _search(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Answers of shards that follow one another, each with its vectors before the queries sent to it."""
    held, pieces, shard = None, [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        number, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(number * 2 + asks, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            if number[start] != held:
                held, pieces, shard = number[start], [], None
            piece = batch.slice(start, end - start)
            if not asks[start]:
                pieces.append(piece)
            elif pieces or shard:
                shard, pieces = shard or _Shard(pieces), []
                found = [f for f in shard.answer(piece, count) if len(f[1])]
                if found:
                    own = pa.array([f[0] for f in found], batch.schema.field("id").type)
                    own = own.take(pa.array(np.repeat(np.arange(len(found)), [len(f[1]) for f in found])))
                    yield pa.RecordBatch.from_arrays(
                        [own, pa.concat_arrays([f[1] for f in found]), pa.array(np.concatenate([f[2] for f in found]))],
                        names=["query_id", "id", "score"],
                    )


def nearest(
    vectors: DataFrame,
    queries: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    count: int = 20,
    cells: int = 32,
    recall: float = 0.95,
) -> DataFrame:
    """The `count` nearest other vectors found for every row that `queries` selects.

    Columns `query_id`, `rank` from 1, the key, and `score`, the inner product in double precision; equal
    scores go by the key. Each half has `cells` centroids, fitted on up to 20,000 rows. A query visits the share of
    all vectors that finds `recall` of the nearest in that sample, and at least twice `count`; with a `recall` of 1
    and one cell it visits all. Vectors without any direction (null, zero, or with null or non-finite components),
    those whose length is not the usual one, and rows without a key take no part. Rows that repeat exactly count
    once. Of equal vectors only those with the first `count` + 1 keys are kept, as no others can be in a result.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(_usable(vector) & F.col(key).isNotNull())
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("v"), F.coalesce(queries, F.lit(False)).alias("asks")).distinct()
    kind = vectors.schema[key].dataType.simpleString()
    sample = [r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()]
    if not sample:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    length = int(np.bincount([len(v) for v in sample]).argmax())
    rows = rows.where(F.size("v") == length)
    copies = Window.partitionBy("v").orderBy("id")
    kept = rows.select("id", "v").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).drop("copy")
    sample = np.array([v for v in sample if len(v) == length], np.float64)
    half = length // 2
    one, other = centroids(sample[:, :half], cells), centroids(sample[:, half:], cells)
    share = share_needed(sample, one, other, count=count, recall=recall)
    columns = f"id {kind}, v {rows.schema['v'].dataType.simpleString()}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1))
                cell = _nearest(v[:, :half], one) * len(other) + _nearest(v[:, half:], other)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["id", "v", "cell"])

    indexed = kept.mapInArrow(place, f"{columns}, cell int").checkpoint()
    sizes = np.zeros(len(one) * len(other), np.int64)
    for cell, size in indexed.groupBy("cell").count().collect():
        sizes[cell] = size
    total, table = int(sizes.sum()), sizes.reshape(len(one), -1)
    wanted = max(int(np.ceil(share * total)), 2 * count)
    shards = shard_cells(sizes, min(SHARD, -(-total // spark.sparkContext.defaultParallelism)))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1))
                marks = [walk(a, b, table, wanted) for a, b in zip(-v[:, :half] @ one.T, -v[:, half:] @ other.T, strict=True)]
                sent = [np.unique(np.concatenate([shards[c] for c in np.flatnonzero(m & (sizes > 0))])) for m in marks]
                visited = pa.array([np.packbits(m).tobytes() for m in marks], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, visited, pa.array(sent, pa.list_(pa.int64()))], names=["id", "v", "cells", "sent"])

    # One row per cell, so the join's small side is bounded by their number.
    homes = spark.createDataFrame([(n, int(s[0]), len(s)) for n, s in enumerate(shards)], "cell int, first long, parts int")
    stored = indexed.join(F.broadcast(homes), "cell").select(
        "id", "v", "cell", F.lit(None).cast("binary").alias("cells"), (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).alias("shard"), F.lit(False).alias("asks")
    )
    asked = rows.where("asks").select("id", "v").repartition(spark.sparkContext.defaultParallelism)
    asked = asked.mapInArrow(visit, f"{columns}, cells binary, sent array<long>").select(
        "id", "v", F.lit(None).cast("int").alias("cell"), "cells", F.explode("sent").alias("shard"), F.lit(True).alias("asks")
    )
    met = stored.unionByName(asked).repartitionById(int(shards[-1][-1]) + 1, F.col("shard").cast("int"))
    met = met.sortWithinPartitions("shard", "asks", "cell")
    near = met.mapInArrow(lambda batches: _search(batches, count), f"query_id {kind}, id {kind}, score double")
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")
