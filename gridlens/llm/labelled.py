"""Bounded training samples for the text classifiers."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of a key, written as text, leaves the remainder `fold`."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    usable: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    rows: tuple[int, int] = (1000, 1000),
    max_chars: int = 3000,
) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of usable labelled rows: at most `rows[0]` of label 0 and `rows[1]` of label 1.

    Rows are taken in the order of a hash of their key, so the sample is the same on every run. Texts
    over `max_chars` are left out of the fit (never out of scoring), which bounds what reaches the
    driver. Labels other than 0 and 1, null texts and keys without a document are ignored.
    """
    marked = labels.where(usable & F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("_label"))
    chosen = None
    for value, count in enumerate(rows):
        part = marked.where(F.col("_label") == value).orderBy(F.xxhash64(key), key).limit(count)
        chosen = part if chosen is None else chosen.union(part)
    short = docs.where(F.length(text) <= max_chars).select(key, F.col(text).alias("_text"))
    found = short.join(F.broadcast(chosen), key).dropDuplicates([key]).collect()
    found.sort(key=lambda r: zlib.crc32(str(r[key]).encode()))
    return [r["_text"] for r in found], np.array([r["_label"] for r in found], np.float32)
