"""The operators applied to whole tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changewatch.llm import centroids, decontaminate, interactions, language, licenses, nearcopies, pieces, quality, search, secrets, shards, toxicity


def _held_out(parts: int, remainder: int) -> Column:
    """True for documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.fit(documents.where(~_held_out(5, 0)))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and of which items."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    found = decontaminate.find_passages(documents, benchmark)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labels of four fifths of the table."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = quality.score(documents, quality.fit(documents, labels.where(~_held_out(5, 0))))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by kind, all spans, and a digest of those of the basic kinds."""
    found = secrets.find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    basic = [rule.kind for rule in secrets.BASE_RULES]
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in basic], F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document, learned from the labels of two thirds of the table."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    found = toxicity.score(documents, toxicity.fit(documents, labels.where(~_held_out(3, 1))))
    return found.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "terms")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    found = pieces.encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.coalesce(F.array_max("ends"), F.lit(0)).alias("n_bytes"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and its number of links."""
    return nearcopies.near_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, by whole-number inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", search.whole_numbers(F.col("embedding")).alias("vector"))
    return search.top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document states, and the sentences that say so."""
    return licenses.find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document among 24 shards that are alike in language, source and length."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = documents.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + F.lit(8).cast("bigint")).alias("size"), F.crc32(text).alias("text_crc32"))
    found = shards.curve_shards(slim, ["lang", "source", "n_chars"], 24, ties=["text_crc32", "doc_id"])
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each vector after five rounds with 40 centroids, and how tight the clusters are."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", search.whole_numbers(F.col("embedding"), 256).alias("vector"))
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(vectors, size=64, clusters=40, rounds=5, start=first)
    clusters = found.centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return found.members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each source, in every order of the filters."""
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    failed = interactions.failed_filters(documents.select("doc_id", "source", "text"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marks = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    return interactions.filter_interactions(failed.join(known, "doc_id", "left"), "source", interactions.FILTERS, marks)
