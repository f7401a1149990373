"""Token counts for sentence-piece BPE vocabularies, merging the symbols of many words at once.

A text falls into pre-tokens that no token can cross. They stand together as one ragged array of symbols. In each
step every sequence merges its own best-ranked pair, all sequences at the same time, until no pair of neighbours
is a piece of the vocabulary. What survives is counted; the ids themselves are never needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from gridlens.llm.arrow import text_slices, with_columns

SPACE = "▁"
#: A run of spaces with the word after it.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_START = re.compile("(?<=[^ ▁])[ ▁]")
PART = 1 << 20
CACHED_WORDS, CACHED_LENGTH = 300_000, 64
#: Characters that are merged as one array; a longer word has an array of its own.
BATCH = 1 << 20
NONE = np.int32(np.iinfo(np.int32).max)


class MergeTable:
    """Merges of one vocabulary. A piece's number is its rank: of two possible merges the smaller number goes first."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        probe = " a  ▁b ﬁ ①\n "
        if model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError(f"{path}: only vocabularies that leave texts as they are can be counted")
        special = (model.is_unknown, model.is_control, model.is_byte, model.is_unused)
        scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not any(kind(i) for kind in special)}
        runs = {p: scores.pop(p) for p in list(scores) if len(p) > 1 and not p.strip(SPACE)}
        merged = sorted((p for p in scores if len(p) > 1), key=scores.get, reverse=True)
        if len({scores[p] for p in merged}) < len(merged) or any(SPACE in p[1:] for p in merged):
            raise ValueError(f"{path}: pieces of equal rank, or with spaces inside words")
        # Runs of spaces share a rank behind all others, so the tokens of a run follow from its length.
        if len({*runs.values()}) > 1 or (merged and any(r >= scores[merged[-1]] for r in runs.values())):
            raise ValueError(f"{path}: runs of spaces do not merge last")
        self.runs = _run_tokens({len(p) for p in runs})
        numbers = {p: n for n, p in enumerate(merged)}
        letters = sorted({c for p in scores for c in p})
        for letter in letters:
            numbers.setdefault(letter, len(numbers))
        self.unknown = len(numbers)
        self.space = numbers[SPACE]
        #: The number of each character; one without a piece has the number `unknown` plus its UTF-8 length.
        self.letters = self.unknown + 1 + (np.arange(0x110000) > 0x7F) + (np.arange(0x110000) > 0x7FF) + (np.arange(0x110000) > 0xFFFF)
        self.letters = self.letters.astype(np.int32)
        self.letters[[ord(c) for c in letters]] = [numbers[c] for c in letters]
        splits = {(numbers[p[:i]], numbers[p[i:]]): n for p, n in numbers.items() for i in range(1, len(p)) if p[:i] in numbers and p[i:] in numbers}
        keys = np.array([a * (self.unknown + 5) + b for a, b in splits], np.int64)
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], np.array(list(splits.values()), np.int32)[order]
        borders = {(numbers[p[i - 1]], numbers[p[i]]) for p in numbers for i in range(1, len(p))}
        self.borders = np.sort(np.array([a * (self.unknown + 5) + b for a, b in borders], np.int64))

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Number of the piece that each pair of symbols makes, or `NONE`."""
        keys = left.astype(np.int64) * (self.unknown + 5) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], NONE)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether any piece holds these two characters next to each other. Elsewhere no merge can cross."""
        keys = left.astype(np.int64) * (self.unknown + 5) + right
        return self.borders[np.minimum(np.searchsorted(self.borders, keys), len(self.borders) - 1)] == keys

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word. Words begin with their spaces, written as in the vocabulary."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")]
        word = np.repeat(np.arange(len(words)), lengths)
        totals, spaces = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        # Sequences end with their word and wherever no piece could span two characters.
        ends = np.append((word[1:] != word[:-1]) | ~self.joined(symbols[:-1], symbols[1:]), True)
        ranks = np.where(ends[:-1], NONE, self.pairs(symbols[:-1], symbols[1:]))
        ranks = np.append(ranks, NONE)
        while True:
            starts = np.flatnonzero(np.append(True, ends[:-1]))
            lowest = np.minimum.reduceat(ranks, starts) if len(starts) else ranks
            sizes = np.diff(np.append(starts, len(symbols)))
            going = np.repeat(lowest != NONE, sizes)
            done = symbols[~going]
            # A token each, a token a byte for unknown characters, and the spaces left before a word as one run.
            totals += np.bincount(word[~going], np.maximum(done - self.unknown, 1) * (done != self.space), len(words)).astype(np.int64)
            spaces += np.bincount(word[~going], done == self.space, len(words)).astype(np.int64)
            if not going.any():
                return totals + spaces // (len(self.runs) - 1) + self.runs[spaces % (len(self.runs) - 1)]
            symbols, word, ends, ranks = symbols[going], word[going], ends[going], ranks[going]
            sizes, lowest = sizes[lowest != NONE], lowest[lowest != NONE]
            chosen = self._chosen(symbols, ends, ranks, np.repeat(np.arange(len(sizes)), sizes), np.repeat(lowest, sizes))
            symbols[chosen], ends[chosen] = ranks[chosen], ends[chosen + 1]
            kept = np.ones(len(symbols), bool)
            kept[chosen + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[chosen] = True
            symbols, word, ends, ranks, changed = symbols[kept], word[kept], ends[kept], ranks[kept], changed[kept]
            again = np.flatnonzero(changed | np.append(changed[1:], False))
            ranks[again] = NONE
            again = again[~ends[again]]
            ranks[again] = self.pairs(symbols[again], symbols[again + 1])

    def _chosen(self, symbols: np.ndarray, ends: np.ndarray, ranks: np.ndarray, owner: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        """Places of the pairs that each sequence merges in this step.

        These are all its pairs of the lowest rank, from the left and without overlaps. If one of them makes a pair
        that would have to go before the rest, only the sequence's first one is merged.
        """
        found = np.flatnonzero(ranks == lowest)
        first = np.append(True, found[1:] != found[:-1] + 1)
        run = np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))
        chosen = found[(np.arange(len(found)) - run) % 2 == 0]
        of = owner[chosen]
        again = np.append(False, of[1:] == of[:-1])
        if not again.any():
            return chosen
        several = chosen[again | np.append(again[1:], False)]
        made = ranks[several]
        inner = (several > 0) & ~ends[several - 1]
        before = np.where(inner, self.pairs(symbols[several - 1], made), NONE)
        # The symbol before may be what the same step has just merged.
        twins = np.append(False, several[1:] == several[:-1] + 2) & inner
        before = np.where(twins, np.minimum(before, self.pairs(made, made)), before)
        after = np.where(ends[several + 1], NONE, self.pairs(made, symbols[np.minimum(several + 2, len(symbols) - 1)]))
        early = np.unique(owner[several[np.minimum(before, after) <= made]])
        return chosen[~(again & np.isin(of, early))]


def _run_tokens(lengths: set[int]) -> np.ndarray:
    """Tokens of runs of 0, 1, ... spaces up to the longest piece, whose neighbours merge from the left."""
    tokens = []
    for count in range(max(lengths, default=1) + 1):
        run = [1] * count
        while (at := next((i for i in range(len(run) - 1) if run[i] + run[i + 1] in lengths), None)) is not None:
            run[at : at + 2] = [run[at] + run[at + 1]]
        tokens.append(len(run))
    return np.array(tokens)


@lru_cache(maxsize=2)
def merge_table(path: str) -> MergeTable:
    return MergeTable(path)


def _parts(text: str) -> Iterator[str]:
    """The text as the vocabulary writes it, in parts of about `PART` characters that end with a word."""
    start = 0
    while start < len(text):
        border = WORD_START.search(text, start + PART) if start + PART < len(text) else None
        end = border.start() if border else len(text)
        yield (SPACE if start == 0 else "") + text[start:end].replace(" ", SPACE)
        start = end


class TokenCounter(dict):
    """Token counts of words, kept from one text to the next and forgotten when there are too many."""

    def __init__(self, path: str) -> None:
        self.table = merge_table(path)

    def _learn(self, words: Iterable[str]) -> dict[str, int]:
        """Counts of words that are not known yet, found in arrays of bounded size."""
        counts: dict[str, int] = {}
        batch: list[str] = []
        size = 0
        for word in [*words, None]:
            if batch and (word is None or size + len(word) > BATCH):
                counts.update(zip(batch, self.table.count(batch).tolist(), strict=True))
                batch, size = [], 0
            if word is not None:
                batch.append(word)
                size += len(word)
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each whole text."""
        totals = []
        held: list[tuple[int, Counter[str]]] = []
        waiting = 0
        for row, text in enumerate(texts):
            totals.append(0)
            for part in _parts(text or ""):
                held.append((row, Counter(WORDS.findall(part))))
                waiting += len(part)
                if waiting > PART:
                    self._settle(held, totals)
                    waiting = 0
        self._settle(held, totals)
        return totals

    def _settle(self, held: list[tuple[int, Counter[str]]], totals: list[int]) -> None:
        new = self._learn({w for _, words in held for w in words if w not in self})
        self.update(new)
        for row, words in held:
            totals[row] += sum(map(mul, words.values(), map(self.__getitem__, words)))
        held.clear()
        for word in [w for w in new if len(w) > CACHED_LENGTH]:
            del self[word]
        if len(self) > CACHED_WORDS:
            self.clear()


def with_token_counts(docs: DataFrame, vocabulary: str, *, text: str = "text", name: str = "n_tokens", keep_text: bool = True) -> DataFrame:
    """`docs` with the number of tokens of each whole text, without begin or end tokens.

    `vocabulary` is the path of a sentence-piece BPE model with byte fallback that every executor can open. Null and
    empty texts have no tokens; strings of special tokens are ordinary text. A column already called `name` is
    replaced, all others pass unchanged, and repeated rows stay. Long texts are read in parts that end with a word.
    """

    def run(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        counter = TokenCounter(vocabulary)
        for part in text_slices(batch, text):
            yield part, [pa.array(counter.count(part.column(part.schema.names.index(text)).to_pylist()), pa.int64())]

    return with_columns(docs, [T.StructField(name, T.LongType())], run, drop=[] if keep_text else [text])
