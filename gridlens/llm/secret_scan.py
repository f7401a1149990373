"""Credentials in texts, told apart from copied examples by how many owners share them.

Patterns find candidates together with their places. The hashes of their values are then counted over the
whole corpus by distinct repositories and owners: a value that many owners publish is an example from some
manual, while one that stays with its owner and looks random is probably live. Only built-in functions are
used, and only the rows of found candidates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the value, and the least length of a value. The first three are the base kinds.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("bare", r"(?<![\w+/=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
)
BASE = ("assign", "access", "hex")


def _order() -> Column:
    """Place of a span's kind in the list of patterns."""
    return F.array_position(F.array(*(F.lit(kind) for kind, *_ in PATTERNS)), F.col("kind"))


def _print(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _same_row(key: str) -> Column:
    return F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) & (F.col("a._print") == F.col("b._print"))


def _candidates(docs: DataFrame, key: str, text: str, owner: str, repository: Sequence[str]) -> DataFrame:
    """One row per match of a pattern, with the length of the text between it and the match before."""
    value = F.col(text)
    kinds = [
        F.when(
            value.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(least).alias("least"),
                F.arrays_zip(
                    F.transform(F.split(value, pattern, -1), F.length).alias("gap"),
                    F.transform(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)), F.length).alias("size"),
                    F.regexp_extract_all(value, F.lit(pattern), F.lit(group)).alias("value"),
                ).alias("found"),
            ),
        )
        for kind, pattern, group, least in PATTERNS
    ]
    rows = docs.select(
        F.col(key),
        _print(text).alias("_print"),
        F.col(owner).cast("string").alias("_owner"),
        F.xxhash64(*repository).alias("_repository"),
        F.explode(F.filter(F.array(*kinds), lambda k: k.isNotNull())).alias("_kind"),
    )
    return rows.select(key, "_print", "_owner", "_repository", "_kind.kind", "_kind.least", F.posexplode("_kind.found").alias("_nth", "_match")).where(
        F.col("_match.size").isNotNull()
    )


def secret_spans(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: Sequence[str] = ("source", "lang"),
    most_owners: int = 3,
) -> DataFrame:
    """One row per secret-like span of every whole text.

    Columns: the key, `_print` (hash of the text, which tells rows with one key apart), `kind`, `start` and
    `end` in code points, `value`, `owners` and `repositories` (how many distinct ones hold the value), and
    `live`: at most `most_owners` owners hold it and it has a digit and eight or more different characters.
    Spans of the kind `bare` are given only where they are live and touch no span of the base kinds. Null and
    empty texts have no spans; rows that repeat exactly count once.
    """
    found = _candidates(docs, key, text, owner, repository).dropDuplicates([key, "_print", "kind", "_nth", "_owner", "_repository"])
    row = [F.col(key), F.col("_print"), F.col("_owner"), F.col("_repository")]
    so_far = Window.partitionBy(*row, "kind").orderBy("_nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("_match.gap") + F.col("_match.size")).over(so_far)
    placed = (
        found.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("_match.size"))
        .withColumn("value", F.col("_match.value"))
        .where(F.length("value") >= F.col("least"))
    )
    based = F.col("kind").isin(*BASE)
    by_start = Window.partitionBy(*row).orderBy("start", "end")
    before = F.max(F.when(based, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(based, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing))
    touches = (F.coalesce(before, F.lit(-1)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    placed = placed.withColumn("_touches", touches).where(based | ~F.col("_touches")).withColumn("_hash", F.sha2("value", 256))
    # Counted in steps that each aggregate before the shuffle, so a value found everywhere is no hot group.
    owners = (
        placed.groupBy("_hash", "_owner", "_repository")
        .agg(F.lit(1).alias("n"))
        .groupBy("_hash", "_owner")
        .agg(F.count("n").alias("n"))
        .groupBy("_hash")
        .agg(F.count("n").alias("owners"), F.sum("n").alias("repositories"))
    )
    random = F.col("value").rlike("[0-9]") & (F.size(F.array_distinct(F.split("value", ""))) >= 8)
    return (
        placed.join(owners, "_hash")
        .withColumn("live", (F.col("owners") <= most_owners) & random)
        .where(based | F.col("live"))
        .select(key, "_print", "kind", "start", "end", "value", "owners", "repositories", "live")
        .dropDuplicates([key, "_print", "kind", "start"])
    )


def secret_report(docs: DataFrame, *, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: its key, `found` (spans in order of start, then kind) and `live` (number of live ones).

    `found` holds structs of kind, start, end, owners and live; it is empty where there are none. Options
    are those of `secret_spans`.
    """
    spans = secret_spans(docs, key=key, text=text, **options)
    per_text = spans.groupBy(key, "_print").agg(
        F.sort_array(F.collect_list(F.struct("start", _order().alias("nth"), "kind", "end", "owners", "live"))).alias("found")
    )
    found = F.coalesce("b.found", F.array().cast(per_text.schema["found"].dataType))
    rows = docs.select(key, _print(text).alias("_print")).alias("a").join(per_text.alias("b"), _same_row(key), "left")
    return rows.select(F.col(f"a.{key}"), found.alias("found")).withColumn("live", F.size(F.filter("found", lambda s: s["live"])))


def redact(docs: DataFrame, *, key: str = "doc_id", text: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """`docs` with every live secret replaced by `mask`; copied examples and all other text stay.

    Only texts in which some pattern matches are joined with their secrets; all others pass without a shuffle.
    """
    live = secret_spans(docs, key=key, text=text, **options).where("live")
    values = live.groupBy(key, "_print").agg(F.collect_set("value").alias("_values"))
    longest_first = F.array_sort("_values", lambda x, y: F.length(y) - F.length(x))
    suspect = F.coalesce(F.col(text).rlike("|".join(p for _, p, *_ in PATTERNS[1:]) + "|" + PATTERNS[0][1]), F.lit(False))
    # The caller's columns travel in one, so their names can't clash with those used here.
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_document")
    joined = docs.where(suspect).select(whole, key, _print(text).alias("_print")).alias("a").join(values.alias("b"), _same_row(key), "left")
    masked = F.aggregate(F.coalesce(longest_first, F.array().cast("array<string>")), F.col("_document")[text], lambda t, v: F.replace(t, v, F.lit(mask)))
    columns = [masked.alias(text) if c == text else F.col("_document")[c].alias(c) for c in docs.columns]
    return docs.where(~suspect).unionByName(joined.select(*columns))
