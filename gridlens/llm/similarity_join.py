"""Exact Jaccard join of documents on word shingles, by a grouped prefix join.

Shingles have one order over the whole corpus, rare ones first. Two sets that are similar enough must then
share a shingle among their first few, the prefix. Documents with the same size and prefix form a group,
and groups that share a prefix shingle are candidates; only then are groups expanded to their different
sets, and those compared in full.

Large families of near copies would give a candidate for each pair of members. So the sets that hold a
shingle are first compared only with a hub among them, which joins a family into few components, and the
second pass compares only sets that share a shingle but not a component. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrow import text_bytes, text_slices
from gridlens.llm.components import components
from gridlens.llm.shingles import WORDS, mixed, shingle_sets
from gridlens.llm.steps import kept
from gridlens.sources.warehouse import ensure_checkpoint_dir

#: Sizes of the two summaries that reach all tasks: shingle counts by hash, and marks of wanted hashes.
COUNT_BITS, MARK_BITS = 21, 26
CHUNKS = 256
#: At first a set is compared with up to so many others that stand for all holders of its shingles.
HUBS = 8
#: Text that is hashed at once.
PART_BYTES = 2 << 20
#: Shingles of all sets in one block, on average. Two blocks at a time are compared.
BLOCK_SHINGLES = 1_000_000


def _summed(parts: DataFrame, size: int, kind: type) -> np.ndarray:
    """One array of `size` numbers from tables of (chunk, values), added chunk by chunk in parallel."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(values, kind)
                totals[chunk] = (totals[chunk] | part if kind is np.uint8 else totals[chunk] + part) if chunk in totals else part
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(totals, pa.int32()), "part": pa.array([v.tobytes() for v in totals.values()], pa.binary())})

    out = np.zeros(size, kind).reshape(CHUNKS, -1)
    for chunk, values in parts.repartition("chunk").mapInArrow(add, "chunk int, part binary").collect():
        out[chunk] |= np.frombuffer(values, kind)
    return out.reshape(-1)


def _chunks(values: np.ndarray) -> pa.RecordBatch:
    parts = values.reshape(CHUNKS, -1)
    used = [n for n in range(CHUNKS) if parts[n].any()]
    return pa.RecordBatch.from_pydict({"chunk": pa.array(used, pa.int32()), "part": pa.array([parts[n].tobytes() for n in used], pa.binary())})


def _marks(hashes: DataFrame) -> np.ndarray:
    """Bits set for the hashes of a one-column table. Others may share a bit, so a mark only rules out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
        for batch in batches:
            place = _place(batch.column(0).to_numpy().view(np.uint64))
            np.bitwise_or.at(marks, place >> 3, np.uint8(1) << (place & 7).astype(np.uint8))
        yield _chunks(marks)

    return _summed(hashes.mapInArrow(run, "chunk int, part binary"), 1 << (MARK_BITS - 3), np.uint8)


def _place(hashes: np.ndarray) -> np.ndarray:
    return (mixed(hashes) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = _place(hashes)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def _stored(shingles: np.ndarray) -> bytes:
    """A set for comparison in full, with six bytes for each shingle."""
    return shingles.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _restored(stored: pa.Buffer) -> np.ndarray:
    out = np.zeros((stored.size // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _parities(shingles: np.ndarray) -> bytes:
    """For each part of the hash range whether an odd number of shingles is there, as bits: two to four for each shingle."""
    size = max(2 << len(shingles).bit_length(), 8)
    places = mixed(shingles) >> np.uint64(64 - size.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=size) & 1).tobytes() if len(shingles) else b""


def _differing(one: pa.Buffer, other: pa.Buffer) -> int:
    """A number of shingles that two sets differ in at least, from their parities: each odd part holds one of them."""
    one, other = sorted((np.unpackbits(np.frombuffer(b, np.uint8)) for b in (one, other)), key=len)
    return int((one ^ np.bitwise_xor.reduce(other.reshape(len(one), -1), 1)).sum())


def _hopeful(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """`pairs` without those whose parities already show that they differ too much."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parities").alias(f"of_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            apart = np.array([_differing(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column(4), batch.column(5), strict=True)], np.int64)
            # Of `total` shingles in both sets, `apart` are in one only: the others are counted twice.
            yield batch.select([0, 1]).filter(pa.array(100 * (total - apart) >= percent * (total + apart), pa.bool_()))

    return pairs.select("a", "b", "n_a", "n_b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _ordered(shingles: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """A set of shingles, rare ones first: the class of its count comes first in a shingle's number."""
    first = classes[(shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    return np.unique(first | (shingles >> np.uint64(8)))


def _prefix(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set: one of them at least is in every set that is similar enough."""
    return shingles[: len(shingles) - -(-len(shingles) * percent // 100) + 1]


def row_hash(key: str, text: str) -> F.Column:
    """Identity of a row by its key and text."""
    return F.xxhash64(key, text)


class SimilarityJoin:
    """Links documents whose shingle sets have a Jaccard similarity of `percent` or more."""

    def __init__(self, docs: DataFrame, *, key: str, text: str, words: int, percent: int) -> None:
        self.docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), row_hash(key, text).alias("row"))
        self.words, self.percent = words, percent
        self.spark = docs.sparkSession
        # One byte for each part of the hash range is all that a task needs to know of the counts.
        self.classes = self.spark.sparkContext.broadcast(np.minimum(8 * np.log2(self._counts() + 1.0), 255).astype(np.uint8))

    def _map(self, each: Callable[[pa.RecordBatch, list[np.ndarray], set[int]], pa.RecordBatch], schema: str, rows: Broadcast | None = None) -> DataFrame:
        """Rows that `each` makes of parts of the documents, or of those marked in `rows`, and their ordered shingle sets."""
        words, classes = self.words, self.classes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                for part in text_slices(batch, "text", PART_BYTES):
                    if rows is not None:
                        part = part.filter(pa.array(_marked(rows.value, part.column(2).to_numpy().view(np.uint64)), pa.bool_()))
                    yield each(part, [_ordered(s, classes.value) for s in shingle_sets(*text_bytes(part.column(1)), words)], seen)

        return self.docs.mapInArrow(run, schema)

    def _counts(self) -> np.ndarray:
        """How many shingles of the whole corpus fall on each part of the hash range."""
        words = self.words

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(1 << COUNT_BITS, np.uint32)
            for batch in batches:
                for part in text_slices(batch, "text", PART_BYTES):
                    for s in shingle_sets(*text_bytes(part.column(1)), words):
                        np.add.at(counts, (s >> np.uint64(64 - COUNT_BITS)).astype(np.int64), np.uint32(1))
            yield _chunks(counts)

        return _summed(self.docs.mapInArrow(run, "chunk int, part binary"), 1 << COUNT_BITS, np.uint32)

    def signatures(self) -> DataFrame:
        """Each document's key and `row` hash, and of its set the size `n`, a hash `id`, the `parities`, and a hash `grp` of size and prefix."""
        kind, percent = self.docs.schema["key"].dataType.simpleString(), self.percent

        def each(part: pa.RecordBatch, sets: list[np.ndarray], _: set[int]) -> pa.RecordBatch:
            ids = np.array([_identity(s) for s in sets], np.int64)
            groups = np.array([_identity(_prefix(s, percent), len(s)) if len(s) else 0 for s in sets], np.int64)
            columns = [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids), pa.array(groups), pa.array([_parities(s) for s in sets], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=["key", "row", "n", "id", "grp", "parities"])

        return self._map(each, f"key {kind}, row long, n long, id long, grp long, parities binary")

    def prefixes(self, marks: np.ndarray | None = None) -> DataFrame:
        """A row (`token`, `grp`) for each prefix shingle of each group, and its place `at` there, or only for those that `marks` has."""
        percent, wanted = self.percent, None if marks is None else self.spark.sparkContext.broadcast(marks)

        def each(_: pa.RecordBatch, sets: list[np.ndarray], seen: set[int]) -> pa.RecordBatch:
            tokens, groups, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for s in sets:
                first = _prefix(s, percent)
                if len(s) and (group := _identity(first, len(s))) not in seen:
                    seen.add(group)
                    at = np.arange(len(first)) if wanted is None else np.flatnonzero(_marked(wanted.value, first))
                    tokens.append(first[at])
                    groups.append(np.full(len(at), group, np.int64))
                    places.append(at)
            columns = np.concatenate(tokens).view(np.int64), np.concatenate(groups), np.concatenate(places)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["token", "grp", "at"])

        return self._map(each, "token long, grp long, at long")

    def links(self, pairs: DataFrame, holders: DataFrame) -> DataFrame:
        """Links (`a`, `b`) that connect the same sets as all similar ones among `pairs` of sets (`a`, `b`), compared in full.

        Sets that are compared together and connected are each linked with the least of them, which leaves little to do
        for finding components. `holders` names a `row` and the `parities` for each `id`.
        """
        pairs = kept(_hopeful(pairs, holders, self.percent))
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        wanted = kept(holders.join(ids, "id").select("row", "n"))
        rows = self.spark.sparkContext.broadcast(_marks(wanted.select("row")))

        def each(_: pa.RecordBatch, sets: list[np.ndarray], seen: set[int]) -> pa.RecordBatch:
            ids = [_identity(s) for s in sets]
            new = [n for n, i in enumerate(ids) if len(sets[n]) and not (i in seen or seen.add(i))]
            return pa.RecordBatch.from_arrays([pa.array([ids[n] for n in new], pa.int64()), pa.array([_stored(sets[n]) for n in new], pa.binary())], names=["id", "shingles"])

        sets = self._map(each, "id long, shingles binary", rows).dropDuplicates(["id"])
        percent = self.percent

        def compare(_: tuple, pairs: pa.Table, sets: pa.Table) -> pa.Table:
            stored = {i: _restored(s.as_buffer()) for i, s in zip(sets.column("id").to_pylist(), sets.column("shingles"), strict=True)}
            above = {i: i for i in stored}

            def top(i: int) -> int:
                while above[i] != i:
                    above[i] = i = above[above[i]]
                return i

            for a, b in zip(pairs.column("a").to_pylist(), pairs.column("b").to_pylist(), strict=True):
                one, other = top(a), top(b)
                if one != other:
                    both = np.sort(np.concatenate([stored[a], stored[b]]))
                    shared = int((both[1:] == both[:-1]).sum())
                    if 100 * shared >= percent * (len(both) - shared):
                        above[max(one, other)] = min(one, other)
            linked = [i for i in stored if above[i] != i]
            return pa.table([pa.array(linked, pa.int64()), pa.array([top(i) for i in linked], pa.int64())], names=["a", "b"])

        # Sets meet in pairs of blocks, so one that has many partners is sent once per block and not once per partner.
        blocks = -(-(wanted.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES)
        pairs = pairs.select(*(F.pmod(F.xxhash64(side), F.lit(blocks)).alias(f"block_{side}") for side in ("a", "b")), "a", "b")
        keys = [F.col("block_a").alias("to_a"), F.col("block_b").alias("to_b")]
        sent = pairs.select(*keys, F.col("a").alias("id")).union(pairs.select(*keys, "b")).distinct().join(sets, "id")
        return pairs.groupBy("block_a", "block_b").cogroup(sent.groupBy("to_a", "to_b")).applyInArrow(compare, "a long, b long")


def _identity(shingles: np.ndarray, more: int = 0) -> int:
    """A 64-bit number for a sorted set and its size."""
    with np.errstate(over="ignore"):
        total = mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles)) * PLACE + np.uint64(more)
    return int(mixed(total).view(np.int64)[0])


PLACE = np.uint64(0xFF51AFD7ED558CCD)


def _fits(percent: int) -> F.Column:
    """Whether two sizes allow the similarity at all."""
    return 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _needed(percent: int, one: F.Column, other: F.Column) -> F.Column:
    """How many shingles the prefixes of two similar sets of these sizes share at least.

    Beyond the prefixes the sets can share no more than what the larger one has left there.
    """
    return F.ceil(percent * (one + other) / (100 + percent)) - F.ceil(percent * F.greatest(one, other) / 100) + 1


def _with_hubs(holders: DataFrame, hubs: int, percent: int) -> DataFrame:
    """Pairs of a set with the few sets that stand for all holders of its shingles.

    For half of the shingles that is the holder with the fewest rarer ones before it. In a family it has the fewest
    changes of its own, so most members are similar to it. For the others it is one of some holders taken by hash.
    """
    turn = F.pmod("token", F.lit(hubs))
    turn = F.struct(F.when(turn < hubs // 2, F.col("at")).otherwise(0), F.xxhash64("id", turn), "id", "n")
    chosen = holders.groupBy("token").agg(F.min(turn).alias("hub")).select("token", F.col("hub.id").alias("a"), F.col("hub.n").alias("n_a"))
    around = holders.withColumnsRenamed({"id": "b", "n": "n_b"}).join(chosen, "token").where((F.col("a") != F.col("b")) & _fits(percent))
    shared = around.groupBy("a", "b", "n_a", "n_b").agg(F.sum("weight").alias("shared"))
    return shared.where(hubs * F.col("shared") >= _needed(percent, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _apart(holders: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that may be similar, as far as their prefixes tell, but are in different parts.

    Of the shingles that two similar sets share, the first one has all others behind it in both. So `room`, what a set
    has from that shingle on, must hold as many as sets of these sizes share at least:
    `percent` * (n_a + n_b) / (100 + `percent`). Frequent shingles come last and have little room, so they give few
    pairs. Sets first meet parts, by their members of about one size, and then the members of those that have room.
    """
    room = 100 * F.col("n") - (100 + percent) * F.col("at")
    holders = holders.select("token", "part", "id", "n", room.alias("room"), F.floor(F.log("n") * 20).alias("band"))
    held = holders.groupBy("token", "part", "band").agg(F.min("n").alias("low"), F.max("room").alias("most"))
    split = held.groupBy("token").agg(F.min("part").alias("least"), F.max("part").alias("last")).where("least < last").select("token")
    held = held.join(split, "token").withColumnRenamed("part", "other")
    mine = holders.select("token", "part", F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("room").alias("room_b"))
    fitting = (percent * F.col("n_b") <= F.col("most")) & (percent * F.col("low") <= F.col("room_b"))
    reach = mine.join(held, "token").where((F.col("other") < F.col("part")) & fitting).select("token", "other", "band", "b", "n_b", "room_b")
    theirs = holders.select("token", F.col("part").alias("other"), "band", F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("room").alias("room_a"))
    both = (percent * F.col("n_b") <= F.col("room_a")) & (percent * F.col("n_a") <= F.col("room_b"))
    return reach.join(theirs, ["token", "other", "band"]).where(both).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = 75, rows: bool = False) -> DataFrame:
    """One row per document: the key, `n_shingles`, and `component_id`, the least key it is linked with over any steps.

    Words are divided by ASCII white space, with A-Z in lower case. Documents link when their sets of
    `words`-word shingles have a Jaccard similarity of `percent` hundredths or more. A text with fewer words
    is one shingle; null, empty and blank texts have no shingles and link with nothing. Rows that repeat a key
    each give a row. Sets are told apart by 64-bit hashes. Steps are kept in
    `spark.checkpoint.dir`.

    With `rows` there are also `row`, the `row_hash` of key and text, and `first_row`, that of the one row which
    stands for the component: of its least key, the least hash. Unlike the key it tells apart rows that repeat a
    key with other texts. It is the row's own where nothing is linked, and null where no linked row has a key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    join = SimilarityJoin(docs, key=key, text=text, words=words, percent=percent)
    signed = kept(join.signatures())
    sets = kept(signed.where("n > 0").groupBy("id", "grp", "n").agg(F.min("row").alias("row"), F.min("parities").alias("parities")))
    groups = sets.groupBy("grp").agg(F.min("n").alias("n"), F.min("id").alias("id"), F.count("id").alias("sets"))
    shared = kept(join.prefixes().groupBy("token").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("grp").alias("held")).where("low < high"))

    # All holders of a shingle that more than two sets have; a group with several sets counts as such a shingle.
    crowded = groups.where("sets > 1").select("grp")
    ends = shared.where("held = 2").select("token", F.explode(F.array("low", "high")).alias("grp"))
    tokens = shared.where("held > 2").select("token").union(ends.join(crowded, "grp", "left_semi").select("token"))
    wide = join.prefixes(_marks(tokens)).distinct().withColumn("weight", F.lit(1))
    alike = crowded.select(F.col("grp").alias("token"), "grp", F.lit(0).alias("at"), F.lit(1 << 40).alias("weight"))
    holders = kept(wide.union(alike).join(sets.drop("row", "parities"), "grp").select("token", "weight", "at", "id", "n"))

    # A shingle of two single sets gives their pair. The others first compare each set with hubs among the holders.
    low, high = (groups.select(F.col("grp").alias(g), F.col("id").alias(i), F.col("n").alias(f"n_{i}")) for g, i in (("low", "a"), ("high", "b")))
    pairs = shared.select("low", "high").distinct().join(low, "low").join(high, "high").where(_fits(percent)).select("a", "b")
    found = kept(join.links(_with_hubs(holders, HUBS, percent).union(pairs).distinct(), sets))
    labels = kept(components(found))

    # Then all that share a shingle but no component are compared with each other.
    parted = kept(holders.join(labels, F.col("id") == F.col("node"), "left").select("token", "weight", "at", "id", "n", F.coalesce("label", "id").alias("part")))
    labels = components(join.links(_apart(parted, percent), sets).union(labels))

    placed = signed.join(labels, signed["id"] == labels["node"], "left").select("key", "row", "n", F.when(F.col("n") > 0, F.coalesce("label", "id")).alias("label"))
    placed = kept(placed)
    least = placed.where("label is not null and key is not null").groupBy("label").agg(F.min(F.struct("key", "row")).alias("least"))
    first = F.when(F.col("label").isNull(), F.col("row")).otherwise(F.col("least.row"))
    more = [F.col("row"), first.alias("first_row")] if rows else []
    return placed.join(least, "label", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least.key", "key").alias("component_id"), *more)
