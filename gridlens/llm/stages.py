"""Stages of the corpus pipeline. Each takes the session, the documents so far and the folder of all tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import quality, toxicity
from gridlens.llm.jobs import THRESHOLD, quality_model, tokenizer, toxicity_model
from gridlens.llm.packing import pack_texts
from gridlens.llm.secret_scan import redact
from gridlens.llm.similarity_join import near_duplicates, row_hash


def unused(docs: DataFrame, name: str) -> str:
    """`name`, with more underscores if `docs` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    name = unused(docs, "score")
    return toxicity.score(docs, toxicity_model(spark, folder), name=name).where(F.col(name) < THRESHOLD).select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    name = unused(docs, "score")
    return quality.score(docs, quality_model(spark, folder), name=name).where(F.col(name) >= THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the least id.

    Documents without an id all stay. Rows that repeat an id are judged each by its own text; of those that repeat
    the text too, one stays.
    """
    row = unused(docs, "row")
    own = ["doc_id", row]
    linked = near_duplicates(docs, rows=True).where("doc_id is not null").withColumnRenamed("row", row).checkpoint()
    copies = linked.where(F.col(row) != F.col("first_row")).select(own).distinct()
    repeated = linked.where(F.col(row) == F.col("first_row")).groupBy(own).count().where("count > 1").select(own)
    docs_by_row = docs.withColumn(row, row_hash("doc_id", "text"))
    single = docs_by_row.join(copies.union(repeated), own, "left_anti")
    return single.unionByName(docs_by_row.join(repeated, own, "left_semi").dropDuplicates(own)).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials that look live masked."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 1,024 tokens."""
    return pack_texts(docs, tokenizer("byte_bpe_50k.json"))
