"""Best-fit packing of token pieces into sequences of bounded length, as a tree of residual rounds.

Every partition packs its own pieces best-fit and emits the bins that are nearly full. The others become
items themselves: they are gathered into fewer groups and packed again, round after round, until one group
holds them all or a round no longer saves a bin. Only sizes and ids travel between rounds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.arrow import text_slices
from gridlens.llm.steps import kept
from gridlens.llm.vocabulary import encoding
from gridlens.sources.warehouse import ensure_checkpoint_dir

GROUP_ITEMS = 500_000
CACHED_CHUNKS = 400_000
WHITE = " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs of white space with the word after them. No token of the vocabularies crosses from a word into white space.
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class ChunkEncoder(dict):
    """Token ids of words, as little-endian 32-bit numbers, kept for the words that come first in a task."""

    def __init__(self, path: str) -> None:
        self.encoding = encoding(path)

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(chunk), "<u4").tobytes()
        if len(self) < CACHED_CHUNKS:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


def token_pieces(
    docs: DataFrame, vocabulary: str, *, capacity: int = 1024, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every whole text plus `end_id`, cut into pieces only where they exceed `capacity`.

    One row per piece: the key, `piece` from 0, `start` (ids of the text before it), `length`, and `ids` as
    little-endian unsigned 32-bit numbers. The first piece of a cut text may be shorter, the others are full.
    Null and empty texts have the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    kind = next(f for f in docs.schema.fields if f.name == key).dataType
    schema = T.StructType(
        [
            T.StructField(key, kind),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(vocabulary)
        for batch in batches:
            for part in text_slices(batch, text, 4 << 20):
                rows, piece, start, length, ids = [], [], [], [], []
                for row, value in enumerate(part.column(1).to_pylist()):
                    coded = encoder.encode(value or "") + end
                    total = len(coded) // 4
                    bounds = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [row] * (len(bounds) - 1)
                    piece += range(len(bounds) - 1)
                    start += bounds[:-1]
                    length += [b - a for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    ids += [coded[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = part.column(0).take(pa.array(rows, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=schema.names,
                )

    return docs.select(key, text).mapInArrow(run, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, largest items first, and how full each bin is.

    Bins are kept by free space, and the bits of one number tell which spaces occur, so the fullest bin
    that still fits is found at once.
    """
    bins, offsets, fills = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := free >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            found = by_space[space].pop()
            if not by_space[space]:
                free ^= 1 << space
        else:
            space, found = capacity, len(fills)
            fills.append(0)
        bins[item], offsets[item] = found, capacity - space
        fills[found] = capacity - space + size
        if rest := space - size:
            by_space[rest].append(found)
            free |= 1 << rest
    return bins, offsets, np.array(fills, np.int64)


def _packed(items: DataFrame, size: str, names: tuple[str, str, str], capacity: int, level: int) -> DataFrame:
    """`items` with the bin, offset and bin's fill that best-fit within each partition gives."""
    schema = T.StructType([*items.schema.fields, *(T.StructField(n, T.LongType()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), None) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        bins, offsets, fills = best_fit(table.column(size).to_numpy(), capacity)
        first = (level << 58) | (TaskContext.get().partitionId() << 34)
        for column, values in zip(names, (bins + first, offsets, fills[bins]), strict=True):
            table = table.append_column(column, pa.array(values))
        yield from table.to_batches(max_chunksize=50_000)

    return items.mapInArrow(run, schema)


def pack(pieces: DataFrame, *, capacity: int = 1024, nearly: float = 0.99, length: str = "length") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: which sequence each belongs to and where it stands in it.

    Offsets leave no gaps. Pieces must not be longer than `capacity`. All other columns pass unchanged, but
    columns already called `sequence_id` or `offset` are replaced. An empty table stays empty. The rounds are
    kept in `spark.checkpoint.dir`, so a lost executor repeats none of them. Underfull bins are merged until all of
    them were in one group, or until a round saves less than a twentieth of them.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    # The caller's columns travel in one, so their names can't clash with those used here.
    pieces = pieces.drop("sequence_id", "offset")
    pieces = pieces.select(F.struct(*(pieces[f"`{c}`"] for c in pieces.columns)).alias("_piece"), F.col(length).alias("_size"))
    placed = _packed(pieces, "_size", ("_bin", "_at", "_fill"), capacity, 0).checkpoint()
    open_bins = placed.where((F.col("_at") == 0) & (F.col("_fill") < capacity * nearly)).select(F.col("_bin").alias("_open"), "_fill")
    moves = None
    count, level = open_bins.count(), 1
    while count > 1:
        groups = -(-count // GROUP_ITEMS)
        merged = _packed(open_bins.repartition(groups, "_open"), "_fill", ("_to", "_shift", "_full"), capacity, level).checkpoint()
        step = merged.select("_open", "_to", "_shift")
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("_open").alias("_to"), F.col("_to").alias("_next"), F.col("_shift").alias("_more"))
            moves = moves.join(later, "_to", "left").select(
                "_open", F.coalesce("_next", "_to").alias("_to"), (F.col("_shift") + F.coalesce("_more", F.lit(0))).alias("_shift")
            )
        open_bins = merged.where((F.col("_shift") == 0) & (F.col("_full") < capacity * nearly)).select(
            F.col("_to").alias("_open"), F.col("_full").alias("_fill")
        )
        before, count = count, open_bins.count()
        level += 1
        if groups == 1 or count > 0.95 * before:
            break
    if moves is None:
        return placed.select("_piece.*", F.col("_bin").alias("sequence_id"), F.col("_at").alias("offset"))
    joined = placed.join(moves, placed["_bin"] == moves["_open"], "left")
    return joined.select(
        "_piece.*", F.coalesce("_to", "_bin").alias("sequence_id"), (F.col("_at") + F.coalesce("_shift", F.lit(0))).alias("offset")
    )


def pack_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Place of every text's token pieces in sequences of 1,024 tokens, with a checksum `ids_crc32` of each piece's ids.

    The pieces' sizes are stored before they are packed. Otherwise each task would need two Python workers at once, and
    executors keep those, with their memory, for all later work.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    return pack(kept(token_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")))
