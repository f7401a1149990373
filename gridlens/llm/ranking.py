"""Exact BM25 search over whole texts, with block-max pruning.

Every task indexes its own documents as shards and answers all queries on them, many queries at a time. Few
documents hold a query's rare words, so these are added up from an inverted index. Frequent words are in most
documents and most queries, so their scores are one product of matrices. Documents stand in blocks, and each
frequent word keeps its greatest weight per block: a block is skipped where this and the rare words can't reach
the worst of a query's best results so far. Document frequencies and lengths are counted over the whole corpus,
so the shards' results have common scores and merge exactly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.arrow import text_bytes, text_slices
from gridlens.llm.shingles import word_hashes
from gridlens.sources.warehouse import ensure_checkpoint_dir

BLOCK_DOCS = 64
SHARD_POSTINGS = 1_000_000
#: Query words that one pass over the corpus answers; more queries take more passes.
PASS_WORDS = 4_000_000
#: A word is frequent if more than this share of the queries hold it.
FREQUENT = 0.05
MOST_FREQUENT = 1000
#: Scores of queries and documents that are held at once.
SCORES = 1 << 19


def _counted(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Distinct word hashes, their counts and the number of words, for each text."""
    words, rows = word_hashes(*text_bytes(part.column(1)))
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        yield *np.unique(words[start:end], return_counts=True), int(end - start)


def _postings(texts: DataFrame) -> DataFrame:
    """Each text's id, number of words, distinct words and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = list(_counted(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for *_, n in found], pa.int64()), pa.array([w.view(np.int64) for w, *_ in found], pa.list_(pa.int64())), pa.array([c for _, c, _ in found], pa.list_(pa.int64()))],
                    names=["id", "length", "words", "counts"],
                )

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, length long, words array<long>, counts array<long>")


def _frequencies(texts: DataFrame) -> DataFrame:
    """Documents that hold each word, counted within tasks first; under word null the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = list(_counted(part))
                words, docs = np.unique(np.concatenate([w for w, *_ in found]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": pa.array([*words.view(np.int64).tolist(), None], pa.int64()), "docs": pa.array([*docs.tolist(), sum(n for *_, n in found)], pa.int64())})

    return texts.mapInArrow(run, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))


class Questions:
    """Words of some queries: by place in their common vocabulary, each with its factor, one query after another."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("id")
        self.vocabulary, places = np.unique(table["word"].to_numpy(), return_inverse=True)
        self.places, self.factors = places.astype(np.int32), table["factor"].to_numpy()
        ids, starts = np.unique(table["id"].to_numpy(), return_index=True)
        self.ids, self.starts = ids.tolist(), np.append(starts, len(places))
        held = np.bincount(self.places)
        often = np.argsort(-held, kind="stable")[:MOST_FREQUENT]
        often = often[held[often] > FREQUENT * len(ids)]
        #: Column of each frequent word, -1 for the others.
        self.columns = np.full(len(held), -1, np.int32)
        self.columns[often] = np.arange(len(often))
        self.frequent = len(often)


class Shard:
    """Weights of the queries' words in some documents, which stand in the order of their ids."""

    def __init__(self, asked: Questions, ids: list, lengths: list[int], words: list[np.ndarray], counts: list[np.ndarray], mean: float, k1: float, b: float) -> None:
        order = sorted(range(len(ids)), key=ids.__getitem__)
        self.asked, self.ids = asked, [ids[n] for n in order]
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), [len(words[n]) for n in order])
        tf = np.concatenate([counts[n] for n in order]).astype(np.float64)
        weights = tf * (k1 + 1) / (tf + k1 * (1 - b + b * np.array(lengths)[order][docs] / mean))
        places = np.concatenate([words[n] for n in order])
        columns = asked.columns[places]
        often = columns >= 0
        self.frequent = np.zeros((len(ids), asked.frequent))
        self.frequent[docs[often], columns[often]] = weights[often]
        self.blocks = np.arange(0, len(ids), BLOCK_DOCS)
        self.greatest = np.maximum.reduceat(self.frequent, self.blocks, axis=0)
        places, docs, weights = places[~often], docs[~often], weights[~often]
        order = np.argsort(places, kind="stable")
        self.docs, self.weights = docs[order], weights[order]
        self.ends = np.cumsum(np.bincount(places, minlength=len(asked.columns)), dtype=np.int32)

    def top(self, first: int, last: int, least: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The best documents for a range of queries, where they reach a query's `least` score: query, rank from 0, document, score."""
        asked, queries, size = self.asked, last - first, len(self.ids)
        start, end = asked.starts[first], asked.starts[last]
        query = np.repeat(np.arange(queries), np.diff(asked.starts[first : last + 1]))
        places, factors = asked.places[start:end], asked.factors[start:end]
        columns = asked.columns[places]
        often = columns >= 0
        wanted = np.bincount(query[often] * asked.frequent + columns[often], factors[often], queries * asked.frequent).reshape(queries, -1)

        ends = self.ends[places]
        starts = np.where(places > 0, self.ends[places - 1], 0)
        rare = ~often & (starts < ends)
        starts, ends = starts[rare], ends[rare]
        at, sizes = _ranges(starts, ends), ends - starts
        scores = np.bincount(np.repeat(query[rare] * size, sizes) + self.docs[at], self.weights[at] * np.repeat(factors[rare], sizes), queries * size).reshape(queries, size)

        # Equal scores can differ in their last digits.
        bounds = np.maximum.reduceat(scores, self.blocks, axis=1) + wanted @ self.greatest.T
        near = np.flatnonzero(np.repeat((bounds >= least[:, None] - 1e-8).any(axis=0), BLOCK_DOCS)[:size])
        scores = scores[:, near] + wanted @ self.frequent[near].T
        for n in range(queries):
            own = bisect_left(self.ids, asked.ids[first + n]), bisect_right(self.ids, asked.ids[first + n])
            if own[0] < own[1]:
                scores[n, (near >= own[0]) & (near < own[1])] = 0
        found = (scores > 0) & (scores >= least[:, None] - 1e-8)
        many = np.flatnonzero(found.sum(axis=1) > 4 * count)
        if len(many):
            found[many] &= scores[many] >= np.partition(scores[many], -count, axis=1)[:, -count, None] - 1e-8
        query, doc = np.nonzero(found)
        score = scores[query, doc]
        order = np.lexsort((doc, -np.round(score, 9), query))
        query, doc, score = query[order], near[doc[order]], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < count
        return query[best], rank[best], doc[best], score[best]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after another."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def search(docs: DataFrame, queries: Column, *, key: str = "doc_id", text: str = "text", count: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The `count` best other documents for the whole text of every document that `queries` selects.

    Columns `query_id`, `rank` from 1, the key, and `score`. Words are divided by ASCII white space, with A-Z in
    lower case. Equal scores (to nine decimals) go by the key. Documents that share no word with the query are
    no results, and null or empty texts neither find nor are found.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)
    asked = _postings(docs.where(queries).select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.length("text") > 0)).checkpoint()
    frequencies = _frequencies(texts).checkpoint()
    total, mean = texts.count(), 1.0
    if words := frequencies.where("word is null").first():
        mean = max(words["docs"] / max(total, 1), 1.0)
    words = asked.select("id", F.explode(F.arrays_zip("words", "counts")).alias("w")).select("id", F.col("w.words").alias("word"), F.col("w.counts").alias("times"))
    idf = F.log(1 + (total - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    factors = words.join(frequencies, "word").select("id", "word", (F.col("times") * idf).alias("factor")).checkpoint()
    passes = -(-factors.count() // PASS_WORDS)
    found = None
    for number in range(passes):
        asked = Questions(factors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow())
        if not asked.ids:
            continue
        results = _answered(texts, asked, count, mean, k1, b).checkpoint()
        found = results if found is None else found.union(results)
    kind = docs.schema[key].dataType.simpleString()
    if found is None:
        return docs.sparkSession.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 9)), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(key), "score")


def _answered(texts: DataFrame, asked: Questions, count: int, mean: float, k1: float, b: float) -> DataFrame:
    """The best documents of every task for the queries in `asked`. Tasks are few, so that their results are, too."""
    context = texts.sparkSession.sparkContext
    questions = context.broadcast(asked)
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = questions.value
        vocabulary, best = asked.vocabulary, np.zeros((len(asked.ids), count))
        held: tuple[list, list, list, list] = ([], [], [], [])

        found: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []

        def answer(key: pa.DataType) -> None:
            shard = Shard(asked, *held, mean, k1, b)
            step = max(SCORES // len(shard.ids), 1)
            for first in range(0, len(best), step):
                known = best[first : first + step]
                query, rank, doc, score = shard.top(first, first + len(known), known[:, -1], count)
                more = np.zeros(known.shape)
                more[query, rank] = score
                best[first : first + step] = np.sort(np.hstack([known, more]), axis=1)[:, : count - 1 : -1]
                found.append((query + first, pa.array([shard.ids[n] for n in doc.tolist()], key), score))
            for values in held:
                values.clear()

        size = 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                for own, (words, times, length) in zip(part.column(0).to_pylist(), _counted(part), strict=True):
                    at = np.minimum(np.searchsorted(vocabulary, words.view(np.int64)), len(vocabulary) - 1)
                    known = vocabulary[at] == words.view(np.int64)
                    for values, value in zip(held, (own, length, at[known], times[known]), strict=True):
                        values.append(value)
                    size += int(known.sum())
                    if size > SHARD_POSTINGS:
                        answer(batch.schema.field(0).type)
                        size = 0
        if held[0]:
            answer(batch.schema.field(0).type)
        if found:
            query, ids, score = (np.concatenate([f[0] for f in found]), pa.concat_arrays([f[1] for f in found]), np.concatenate([f[2] for f in found]))
            still = np.flatnonzero(score >= best[query, -1] - 1e-8)
            yield pa.RecordBatch.from_arrays([pa.array(asked.ids, ids.type).take(pa.array(query[still])), ids.take(pa.array(still)), pa.array(score[still])], names=["query_id", "id", "score"])

    return texts.coalesce(2 * context.defaultParallelism).mapInArrow(run, f"query_id {kind}, id {kind}, score double")
