"""Jobs over a folder of corpus tables, one per operator. Each takes the session and the folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import quality, toxicity
from gridlens.llm.bpe import with_decoded_bytes, with_token_ids
from gridlens.llm.clustering import cluster
from gridlens.llm.labelled import in_fold, training_sample
from gridlens.llm.licences import scan_licences
from gridlens.llm.neighbours import nearest
from gridlens.llm.packing import pack_texts
from gridlens.llm.ranking import search
from gridlens.llm.secret_scan import BASE, secret_report
from gridlens.llm.similarity_join import near_duplicates
from gridlens.llm.token_counts import with_token_counts
from gridlens.llm.vector_codes import with_codes
from gridlens.sources.warehouse import ensure_checkpoint_dir

THRESHOLD = 0.7
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Network trained on labelled rows outside the held-out quarter."""
    texts, labels = training_sample(
        table(spark, folder, "documents"),
        table(spark, folder, "labels"),
        "quality",
        ~in_fold("doc_id", 4, 2),
        rows=(1500, 1500),
        max_chars=3000,
    )
    return quality.fit(texts, labels)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Embeddings trained on labelled rows outside the held-out third."""
    texts, labels = training_sample(
        table(spark, folder, "documents"),
        table(spark, folder, "labels"),
        "toxic",
        ~in_fold("doc_id", 3, 1),
        rows=(5000, 2000),
        max_chars=2500,
    )
    return toxicity.fit(texts, labels)


def _scored(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select(
        "doc_id", in_fold("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _scored(quality.score(docs, quality_model(spark, folder), keep_text=False), 4, 2)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return _scored(toxicity.score(docs, toxicity_model(spark, folder), keep_text=False), 3, 1)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's token ids, and the digest of what they decode to."""
    vocabulary = tokenizer("byte_bpe_50k.tiktoken")
    encoded = with_token_ids(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = with_decoded_bytes(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's token pieces in sequences of 1,024 tokens."""
    return pack_texts(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secret-like spans of every document, counted by kind and listed in full."""
    report = secret_report(table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    return report.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"), F.col("live").alias("n_live"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best other documents for every hundredth document, by BM25 on whole texts."""
    return search(table(spark, folder, "documents"), F.col("doc_id") % 100 == 0)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def recognise_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states, with the sentences by which they were recognised."""
    return scan_licences(table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every vector, its error, and the error of all vectors with the same label."""
    coded, books = with_codes(table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    coded = coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), "error").checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, coded["label"].eqNullSafe(totals["of"])).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, its distance from the centroid, and these distances summed by cluster and over all."""
    ensure_checkpoint_dir(spark)
    placed, centroids = cluster(table(spark, folder, "embeddings"))
    placed = placed.select("vec_id", "cluster", "distance").checkpoint()
    sums = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(n, sums.get(n, 0), sum(sums.values()), digest) for n, digest in enumerate(digests)]
    # One row per centroid, so the join's small side is bounded by their number.
    details = spark.createDataFrame(rows, "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(details), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the length of a training sequence."""
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
    counted = with_token_counts(sized, tokenizer("piece_bpe_32k.model"), keep_text=False)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
