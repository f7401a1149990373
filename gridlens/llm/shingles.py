"""Word shingles of whole texts as sorted 64-bit numbers, computed on flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from gridlens.llm.arrow import row_slices

WORDS = 5
SLICE = 1 << 18
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit number scattered over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * PLACES[0]
    values = (values ^ (values >> np.uint64(27))) * PLACES[1]
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    """A number for each byte: the same for A-Z and a-z, and 0 for the bytes that separate words."""
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    numbers = mixed(lower + np.uint64(1))
    numbers[[32, *range(9, 14)]] = 0
    return numbers


LETTERS = _letters()


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, m, np.uint64)), dtype=np.uint64) for m in (MULTIPLIER, inverse))


def _spelt(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of some short rows, a number of its letters in order, its length, and where the rows begin."""
    codes = np.insert(LETTERS[flat], offsets[1:], 0)
    letter = np.concatenate([[False], codes != 0, [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers(1 << (len(codes)).bit_length())
    total = np.append(np.uint64(0), np.cumsum(codes * powers[: len(codes)], dtype=np.uint64))
    return (total[ends] - total[starts]) * inverses[starts], (ends - starts).astype(np.uint64), np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _long_row(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As `_spelt` for one long row, read in parts. A word that crosses their border is put together again."""
    spelt, sizes = [], []
    for at in range(0, len(flat), SLICE):
        part = flat[at : at + SLICE]
        words, lengths, _ = _spelt(part, np.array([0, len(part)]))
        if at and LETTERS[flat[at - 1]] and LETTERS[part[0]]:
            spelt[-1][-1:] += words[:1] * np.uint64(pow(int(MULTIPLIER), int(sizes[-1][-1]), 1 << 64))
            sizes[-1][-1:] += lengths[:1]
            words, lengths = words[1:], lengths[1:]
        if len(words):
            spelt.append(words)
            sizes.append(lengths)
    return (np.concatenate(spelt), np.concatenate(sizes)) if spelt else (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the offsets of the rows in them. Rows are divided as if by white space.

    Working memory is bounded by `SLICE`, however long a row or a word is.
    """
    found, rows, passed = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for first, last in row_slices(offsets, SLICE):
        part, bounds = flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        if len(part) > SLICE:
            words, lengths = _long_row(part)
            places = np.array([0, len(words)])
        else:
            words, lengths, places = _spelt(part, bounds)
        found.append(mixed(words + lengths))
        rows.append(places[1:] + passed)
        passed += len(words)
    return np.concatenate(found), np.concatenate(rows)


def shingle_sets(flat: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each row, the hashes of its shingles of `words` words, with repeats and in no order.

    A row with fewer words has them all as one shingle, a row without words has none.
    """
    for first, last in row_slices(offsets, SLICE):
        found, rows = word_hashes(flat[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        whole = np.zeros(max(len(found) - words + 1, 0), np.uint64)
        for place in range(words):
            whole += found[place : place + len(whole)] * PLACES[place % 5] * np.uint64(2 * place + 1)
        whole = mixed(whole)
        for start, end in zip(rows[:-1], rows[1:], strict=True):
            if end - start >= words:
                yield whole[start : end - words + 1]
            else:
                few = found[start:end] * PLACES[: end - start]
                yield mixed(few.sum(keepdims=True) + np.uint64(end - start)) if len(few) else few
