"""Surrogate keys and newest-row selection that scale without one-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ID_BUCKETS = 64


def dense_ids(df: DataFrame, order_by: Sequence[str], start: int | Column = 1, id_col: str = "id",
              segment: str | None = None, buckets: int = ID_BUCKETS) -> DataFrame:
    """Number rows ``start, start+1, ...`` without a single-task global sort.

    Rows fall into ``segment`` groups (for example the snapshot in which a key
    first appeared) and, inside each, into hash buckets of ``order_by``.  The
    row count of every (segment, bucket) pair - a few small numbers - gives its
    offset; a ``row_number`` inside each pair finishes the numbering.

    All ids of a segment come after those of earlier segments and depend only
    on that segment's rows, so adding later segments never renumbers earlier
    rows.  Ids are deterministic whenever ``order_by`` identifies a row within
    its segment.  The bucket count is fixed so ids do not depend on session
    settings.
    """
    keys = [F.col(c) for c in order_by]
    tagged = df.withColumn("_segment", F.col(segment) if segment else F.lit(0)).withColumn(
        "_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    )
    counts = {(r["_segment"], r["_bucket"]): r["count"] for r in tagged.groupBy("_segment", "_bucket").count().collect()}
    segments = sorted({k[0] for k in counts})
    offsets, running = [], 0
    for seg in segments:
        for b in range(buckets):
            offsets.append(running)
            running += counts.get((seg, b), 0)
    if segments:
        rank = F.create_map(*[x for i, seg in enumerate(segments) for x in (F.lit(seg), F.lit(i))])
        index = F.element_at(rank, F.col("_segment")) * buckets + F.col("_bucket") + 1
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), index)
    else:
        offset = F.lit(0).cast("bigint")
    within = Window.partitionBy("_segment", "_bucket").orderBy(*[F.asc_nulls_first(c) for c in order_by])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.withColumn(id_col, (start_col + offset + F.row_number().over(within) - 1).cast("bigint"))
    return numbered.drop("_segment", "_bucket")


def row_ids(df: DataFrame, start: int | Column = 1, stride: int = 1, lane: int = 0,
            id_col: str = "id") -> DataFrame:
    """Distinct ids for rows that nothing else references, with no shuffle.

    ``monotonically_increasing_id`` is unique per row of one write; ``stride``
    and ``lane`` interleave several writes (for example the fact's slices) so
    that their ids never collide.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    return df.withColumn(
        id_col, (start_col + F.monotonically_increasing_id() * F.lit(stride) + F.lit(lane)).cast("bigint")
    )


def newest_rows(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Rows holding the greatest ``order_col`` of their key; ties all stay.

    Rows whose ``order_col`` is NULL are kept only when no row of the key has
    a value.  The greatest value per key comes from a partially aggregated
    ``groupBy`` and is joined back, so a hot key never sits in one window task.
    """
    best = df.groupBy(*keys).agg(F.max(order_col).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_best")
    joined = df.join(best, [df[k].eqNullSafe(best[f"_key{i}"]) for i, k in enumerate(keys)])
    keep = F.col("_best").isNull() | (F.col(order_col) == F.col("_best"))
    return joined.where(keep).select(*df.columns)
