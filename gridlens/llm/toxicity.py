"""Toxicity scores from subword embeddings: a passage is the mean of its character n-gram vectors.

Every word contributes the n-grams of its bytes, with its borders marked. The n-gram vectors are averaged
over overlapping passages that together cover the whole document, and each mean feeds a linear softmax;
vectors and softmax are trained jointly. A document is as toxic as its most toxic passage, so a few words
count as much in a long text as in a short one. A misspelt or inflected word never seen in training still
shares most of its n-grams with the words that were.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from gridlens.llm.arrow import row_slices, with_text_column

SIZES = (3, 4, 5, 6)
SLICE = 1 << 18
BORDER = 32
PASSAGE, STEP = 256, 128
# A passage with fewer n-grams is averaged as if neutral ones filled it up.
LEAST_NGRAMS = 400


def _letters() -> np.ndarray:
    """Byte table: letters lower-cased, digits and non-ASCII bytes kept, everything else a word border."""
    table = np.full(256, BORDER, np.uint8)
    table[128:] = np.arange(128, 256)
    table[48:58] = np.arange(48, 58)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


LETTERS = _letters()


def bordered(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' bytes with a border before and after each row, and the offsets of the rows in them."""
    places = np.stack([offsets[:-1], offsets[1:]], 1).ravel()
    return np.insert(flat, places, BORDER), offsets + 2 * np.arange(len(offsets))


def subwords(spelt: np.ndarray, rows: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram at every byte and whether it counts.

    `spelt` has borders around every row, `rows` their offsets. An n-gram counts if it lies within one word and its
    borders and does not repeat the row's previous word at the same place; a word repeated over and over would
    otherwise make up the whole mean.
    """
    n = len(spelt)
    spelt = np.concatenate([LETTERS[spelt], np.full(max(SIZES), BORDER, np.uint8)])
    letter = spelt != BORDER
    code = spelt[:n].astype(np.uint32)
    within = np.ones(n, bool)
    # A word's n-grams start at the border before it.
    starts = np.flatnonzero(letter[1:n] & ~letter[: n - 1])
    first = np.isin(np.arange(len(starts)), np.searchsorted(starts, rows[:-1]))
    for size in range(2, max(SIZES) + 1):
        code = code * np.uint32(0x01000193) + spelt[size - 1 : size - 1 + n]
        if size > 2:
            within &= letter[size - 2 : size - 2 + n]
        if size == 3 and len(starts) > 1:
            here = np.arange(starts[1], n)
            sizes = np.diff(np.append(starts[1:], n))
            within[here] &= np.repeat(first[1:], sizes) | (code[here] != code[here - np.repeat(np.diff(starts), sizes)])
        if size in SIZES:
            mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size)
            yield mixed >> np.uint32(32 - bits), within


def passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every passage, and the first passage of each row; a short row is one passage."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-(lengths - PASSAGE) // STEP), 0) + 1
    first = np.cumsum(counts) - counts
    within = np.arange(counts.sum()) - np.repeat(first, counts)
    ends = np.repeat(offsets[1:], counts)
    starts = np.minimum(np.repeat(offsets[:-1], counts) + within * STEP, np.maximum(ends - PASSAGE, np.repeat(offsets[:-1], counts)))
    return starts, np.minimum(starts + PASSAGE, ends), first


@dataclass(frozen=True)
class ToxicityModel:
    """Score of each n-gram bucket (its vector times the softmax weights) and the bias."""

    weights: np.ndarray
    bias: float

    @property
    def bits(self) -> int:
        return int(len(self.weights)).bit_length() - 1

    def probabilities(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each row, from its own text alone; rows without any n-gram get that of the bias alone."""
        out = np.full(len(offsets) - 1, -np.inf)
        for first, last in row_slices(offsets, SLICE):
            # A row longer than the slice is read in parts, so memory stays bounded.
            for at in range(offsets[first], max(offsets[last], offsets[first] + 1), SLICE):
                bounds = np.clip(offsets[first : last + 1], at, at + SLICE) - at
                part, bounds = bordered(flat[at : at + bounds[-1]], bounds)
                starts, ends, rows = passages(bounds)
                total, count = np.zeros(len(part) + 1), np.zeros(len(part) + 1, np.int64)
                for bucket, within in subwords(part, bounds, self.bits):
                    total[1:] += np.where(within, self.weights[bucket], 0)
                    count[1:] += within
                total, count = np.cumsum(total), np.cumsum(count)
                mean = (total[ends] - total[starts]) / np.maximum(count[ends] - count[starts], LEAST_NGRAMS)
                out[first:last] = np.maximum(out[first:last], np.maximum.reduceat(mean, rows))
        # Sums over many rows are rounded; the last digits would depend on the other rows.
        return np.round(1 / (1 + np.exp(-np.clip(out + self.bias, -60, 60))), 6)


def _grams(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets at every byte of all texts by size (-1 where none counts), start and end of all passages,
    each text's first passage, and the number of texts that hold each n-gram."""
    coded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    places = np.cumsum([0, *map(len, coded)])
    offsets = places + 2 * np.arange(len(places))
    grams = np.full((offsets[-1], len(SIZES)), -1, np.int32)
    # N-grams never cross texts, so a slice of them at a time gives the same and takes little memory.
    for first, last in row_slices(places, SLICE):
        spelt, rows = bordered(np.concatenate(coded[first:last]), places[first : last + 1] - places[first])
        for column, (bucket, within) in enumerate(subwords(spelt, rows, bits)):
            grams[offsets[first] : offsets[last], column][within] = bucket[within]
    texts_with = np.zeros(1 << bits, np.int32)
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        found = np.unique(grams[start:end])
        texts_with[found[found >= 0]] += 1
    return grams, *passages(offsets), texts_with


def fit(
    texts: list[str],
    labels: np.ndarray,
    *,
    bits: int = 19,
    width: int = 8,
    steps: int = 600,
    rate: float = 0.1,
    seed: int = 7,
) -> ToxicityModel:
    """Train n-gram vectors and softmax together by gradient descent over mini-batches of passages.

    The first epochs take every passage under its document's label; the later ones take from each document
    the passage that the model so far finds most toxic. N-grams found in too few texts (6, or fewer in a
    small sample) keep a zero vector, as their weight would be chance. Without rows of both classes the model returns the share
    of label 1 for every text.
    """
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
        return ToxicityModel(np.zeros(1 << bits, np.float32), float(np.log(share / (1 - share))))
    grams, starts, ends, firsts, texts_with = _grams(texts, bits)
    known = np.flatnonzero(texts_with >= min(max(len(texts) // 600, 2), 6))
    # Places after the known n-grams: one for all rare ones, and one, reached by -1, for those that don't count.
    place = np.full((1 << bits) + 1, len(known), np.int32)
    place[known], place[-1] = np.arange(len(known)), len(known) + 1
    for column in grams.T:
        column[:] = place[column]
    per_text = np.diff(np.append(firsts, len(starts)))
    label = np.repeat(labels, per_text)
    counted = np.zeros(len(grams) + 1, np.int32)
    for column in grams.T:
        counted[1:] += column <= len(known)
    np.cumsum(counted, out=counted)
    sizes_of = counted[ends] - counted[starts]
    rng = np.random.default_rng(seed)
    spare = rng.random(len(labels)) < 0.25  # not trained on, but used to set the range of the scores
    # The last vector stands for all rare n-grams and stays zero.
    vectors = np.append(rng.normal(0, 0.01, (len(known), width)), np.zeros((1, width)), 0).astype(np.float32)
    softmax = rng.normal(0, 1, width).astype(np.float32)
    softmax_seen, bias, bias_seen = np.full(width, 1e-6), 0.0, 1e-6
    scale = 200.0  # a few telling words among dozens must still move the mean

    def strongest() -> tuple[np.ndarray, np.ndarray]:
        """The most toxic passage of each text, and its mean times the softmax."""
        weights, total = np.append(vectors @ softmax * scale, np.float32(0)), np.zeros(len(grams) + 1)
        for column in grams.T:
            total[1:] += weights[column]
        np.cumsum(total, out=total)
        mean = (total[ends] - total[starts]) / np.maximum(sizes_of, LEAST_NGRAMS)
        best = np.array([f + mean[f : f + n].argmax() for f, n in zip(firsts, per_text, strict=True)])
        return best, mean[best]

    for epoch in range(max(8, steps * 64 // len(texts))):
        order = rng.permutation(strongest()[0][~spare] if epoch > 1 else np.flatnonzero(~np.repeat(spare, per_text)))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            sizes = sizes_of[rows]
            bags = np.concatenate([grams[starts[r] : ends[r]].ravel() for r in rows])
            found, used = np.unique(bags[bags <= len(known)], return_inverse=True)
            now = vectors[found]
            owner = np.repeat(np.arange(len(rows)), sizes)
            share = scale / np.maximum(sizes, LEAST_NGRAMS)
            mean = np.stack([np.bincount(owner, now[used, k], len(rows)) for k in range(width)], 1) * share[:, None]
            error = 1 / (1 + np.exp(-np.clip(mean @ softmax + bias, -30, 30))) - label[rows]
            pull = np.bincount(used, (error * share)[owner], len(found)).astype(np.float32)
            slope = mean.T @ error / len(rows)
            vectors[found] = now - (rate * pull)[:, None] * softmax
            vectors[-1] = 0
            softmax_seen += slope**2
            softmax -= (0.05 * slope / np.sqrt(softmax_seen)).astype(np.float32)
            bias_seen += error.mean() ** 2
            bias -= 0.1 * error.mean() / np.sqrt(bias_seen)
    # A logistic fit on the spared texts gives the scores the range of probabilities.
    if len(set(labels[spare].tolist())) < 2:
        spare[:] = True
    value, slope, truth = strongest()[1][spare], 1.0, labels[spare]
    for _ in range(30):
        share = 1 / (1 + np.exp(-np.clip(value * slope + bias, -30, 30)))
        inputs, spread = np.stack([value, np.ones_like(value)]), share * (1 - share) + 1e-6
        change = np.linalg.solve((inputs * spread) @ inputs.T + 1e-3 * np.eye(2), inputs @ (truth - share))
        slope, bias = slope + np.clip(change[0], -1, 1), bias + np.clip(change[1], -1, 1)
    weights = np.zeros(1 << bits, np.float32)
    weights[known] = vectors[:-1] @ softmax * scale * slope
    return ToxicityModel(weights, float(bias))


def score(docs: DataFrame, model: ToxicityModel, *, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
    """`docs` with the probability, from 0 to 1, that each whole text is toxic.

    A score depends on the row's text alone. Null and empty texts get the model's base probability, long texts are read
    to their end. A column already called `name` is replaced, all others pass, and repeated rows stay.
    """
    return with_text_column(docs, text, name, T.DoubleType(), model.probabilities, drop=[] if keep_text else [text])
