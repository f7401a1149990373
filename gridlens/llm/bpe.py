"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short. Each part is encoded by itself, and neighbours are joined on
the way up: a window around their border is encoded anew and grows until both its ends are places where no
token can span, whatever stands beyond. All tokens outside that window are then final. Decoding halves the
ids and concatenates the bytes of the parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.arrow import text_slices, with_columns
from gridlens.llm.vocabulary import encoding

LEAF = 4096
WINDOW = 32


def _cut(text: str, first: int, last: int) -> int:
    """First place from `first` up to `last` where white space follows another character, or -1.

    The split pattern never lets a token cross such a place, and always starts one there.
    """
    while 0 <= (at := min((p for c in " \n" if (p := text.find(c, first, last)) >= 0), default=-1)):
        if at and not text[at - 1].isspace():
            return at
        first = at + 1
    return -1


def _last_cut(text: str, first: int, last: int) -> int:
    """As `_cut`, but the last such place."""
    while 0 <= (at := max(text.rfind(c, first, last) for c in " \n")):
        if at and not text[at - 1].isspace():
            return at
        last = at
    return -1


class TreeCodec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, path: str, leaf: int = LEAF) -> None:
        self.encoding, self.leaf = encoding(path), leaf
        self.sizes = [len(b) for b in self._tokens()]

    def _tokens(self) -> list[bytes]:
        table = [b""] * self.encoding.n_vocab
        for token in self.encoding.token_byte_values():
            table[self.encoding.encode_single_token(token)] = token
        return table

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, first: int, last: int) -> list[int]:
        if last - first <= self.leaf:
            return self.encoding.encode_ordinary(text[first:last])
        middle = (first + last) // 2
        return self._join(text, first, middle, last, self._encode(text, first, middle), self._encode(text, middle, last))

    def _join(self, text: str, first: int, middle: int, last: int, left: list[int], right: list[int]) -> list[int]:
        reach, start, end = WINDOW, -1, -1
        while start < 0 or end < 0:
            if start < 0:
                start = _last_cut(text, max(first + 1, middle - reach), middle)
                start = first if start < 0 and middle - reach <= first else start
            if end < 0:
                end = _cut(text, middle + 1, min(last, middle + reach))
                end = last if end < 0 and middle + reach >= last else end
            reach *= 2
        kept = self._count(left, len(text[start:middle].encode()), reverse=True)
        dropped = self._count(right, len(text[middle:end].encode()))
        return left[: len(left) - kept] + self.encoding.encode_ordinary(text[start:end]) + right[dropped:]

    def _count(self, ids: list[int], size: int, *, reverse: bool = False) -> int:
        """How many ids from one end make up `size` bytes."""
        count = 0
        while size > 0:
            size -= self.sizes[ids[-1 - count if reverse else count]]
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def with_token_ids(docs: DataFrame, vocabulary: str, *, text: str = "text", name: str = "ids") -> DataFrame:
    """`docs` without its text but with the token ids of each whole text; null and empty texts have none.

    `vocabulary` is the path of a rank file or tokenizer JSON file that every executor can open. A column
    already called `name` is replaced.
    """

    def run(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        codec = TreeCodec(vocabulary)
        for part in text_slices(batch, text):
            ids = [np.array(codec.encode(t or ""), np.int32) for t in part.column(part.schema.names.index(text)).to_pylist()]
            bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield part, [pa.ListArray.from_arrays(bounds, np.concatenate(ids))]

    return with_columns(docs, [T.StructField(name, T.ArrayType(T.IntegerType()))], run, drop=[text])


def with_decoded_bytes(encoded: DataFrame, vocabulary: str, *, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """`encoded` with the bytes that each row's token ids stand for; null ids decode to no bytes."""

    def run(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        codec = TreeCodec(vocabulary)
        values = batch.column(batch.schema.names.index(ids))
        bounds, flat = values.offsets.to_numpy(), values.values.to_numpy(zero_copy_only=False)
        yield batch, [pa.array([codec.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())]

    return with_columns(encoded, [T.StructField(name, T.BinaryType())], run)
