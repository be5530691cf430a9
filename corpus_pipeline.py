"""Prepare a document collection for language-model training.

Poor documents go, one document of each group of near copies stays, documents
with benchmark passages go, secrets are blacked out, and the rest is encoded
and decoded again.
Each stage reads what the one before wrote. A stage takes the session, the
documents and the folder of the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm import decontaminate, nearcopies, pieces, quality, secrets
from changewatch.llm.texts import packed, unpacked
from changewatch.session import job_dir

#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score(packed(docs, "text"), model, keep=["text", "rest"])
    return unpacked(scored.where(F.col("score") >= LEAST_QUALITY), docs.columns, "text")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id. Documents without an id stay.

    Unrelated texts that share an id all stay; equal rows are one document.
    """
    name = "copy"
    while name in docs.columns:
        name += "_"
    rows = docs.withColumn(name, F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("mark"))))
    found = nearcopies.near_copies(rows, key=name)
    kept = found.where(F.col(name) == F.col("group")).select(name).distinct()
    return rows.join(kept, name).dropDuplicates([name]).select(*docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = decontaminate.find_passages(packed(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=["text", "rest"])
    return unpacked(found.where("n_hit = 0"), docs.columns, "text")


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret; ``n_chars`` follows the text."""
    found = secrets.find_secrets(packed(docs, "text"), keep=["text", "rest"])
    clean = unpacked(found.withColumn("text", secrets.redacted(F.col("text"), F.col("secrets"))), docs.columns, "text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The subword ids of each document, where each piece ends in its text, and the text that the ids decode to."""
    return pieces.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", black_out_secrets),
    ("subword encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
