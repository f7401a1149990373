"""From raw documents to packed training sequences: filter, deduplicate, mask secrets, pack.

Each stage's result is written as Parquet and read again by the next, so a lost executor repeats at most one
stage's tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import stages
from gridlens.sources.warehouse import ensure_checkpoint_dir, shared_root

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("quality classifier", stages.keep_quality),
    ("n-gram Jaccard join", stages.drop_near_duplicates),
    ("secret scans", stages.mask_secrets),
    ("best-fit packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; their results stay in the session's shared folder."""
    ensure_checkpoint_dir(spark)
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
