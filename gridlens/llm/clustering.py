"""Centroid clustering of vectors by a tournament between centroids.

The points that are equally far from two centroids form a plane. Its normal and threshold are whole numbers and are
computed once a round for every pair of centroids. One linear test then tells on which side of the plane a vector
lies, which eliminates the other centroid, so k - 1 tests leave the nearest of k. Only its distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.integer_vectors import floored_means, integers, is_finite

BLOCK = 2048


class Tournament:
    """Finds the nearest of some centroids, given as rows of whole numbers."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squares = (centroids**2).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, rows: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each row, the smaller number on ties."""
        winner = np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), BLOCK):
            block, best = rows[at : at + BLOCK], winner[at : at + BLOCK]
            for rival in range(1, len(self.centroids)):
                side = np.einsum("ij,ij->i", block, self.normals[best, rival]) - self.thresholds[best, rival]
                best[side > 0] = rival
        return winner

    def distances(self, rows: np.ndarray, winner: np.ndarray) -> np.ndarray:
        """Squared distance of each row from its centroid."""
        return ((rows - self.centroids[winner]) ** 2).sum(1)


def cluster(
    vectors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    width: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """`vectors` with the number of its `cluster` and its squared `distance` instead of the vector, and the centroids.

    Components count as floor(`scale` * x). Vectors that are null, have not exactly `width` components, or hold null
    or non-finite ones are left out. The first centroids are the vectors with the smallest SHA-256 of "seed:key". In
    each round every vector goes to its nearest centroid (the smaller number on ties), and each centroid becomes the
    floor of its members' mean, or stays if it has none; at the end vectors are assigned once more. Repeated rows each
    count. With fewer vectors than `clusters`, each is a centroid. Columns already called `cluster` or `distance` are
    replaced, all others pass. No rows give an empty table and no centroids. Components must stay below 2**27 /
    `scale`. Memory grows with the square of `clusters`.
    """
    others = [F.col(f"`{c}`") for c in vectors.columns if c.lower() not in (vector.lower(), "cluster", "distance")]
    usable = vectors.where(is_finite(vector) & (F.size(vector) == width))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = usable.orderBy(F.asc_nulls_last(drawn), vector).limit(clusters).select(F.col(vector)).collect()
    centroids = integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), width, scale)
    rows = usable.select(F.struct(*others).alias("row"), F.col(vector).alias("v"))
    if not first:
        return rows.select("row.*", F.lit(0).cast("long").alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):

        def members(batch: pa.RecordBatch, now: np.ndarray = centroids) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            whole = integers(batch.column(0), width, scale)
            yield whole, Tournament(now).winners(whole)

        centroids = floored_means(rows.select("v"), centroids, members)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                whole = integers(batch.column(1), width, scale)
                last = Tournament(centroids)
                winner = last.winners(whole)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(winner), pa.array(last.distances(whole, winner))], names=["row", "cluster", "distance"])

    return rows.mapInArrow(assign, T.StructType([rows.schema["row"]]).add("cluster", "long").add("distance", "long")).select("row.*", "cluster", "distance"), centroids
