"""Bounded samples of labelled documents, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id", most: int = 20_000) -> DataFrame:
    """``key``, ``text`` and ``label`` of about ``most`` labelled documents at most, chosen by a hash of the key.

    Null labels and null keys are left out, and of several labels of one key the
    greatest counts. The chosen keys are few enough to broadcast, so documents
    aren't shuffled.
    """
    known = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label")).where("key is not null and label is not null")
    known = known.groupBy("key").agg(F.max("label").alias("label"))
    share = most / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).join(F.broadcast(chosen), "key")
