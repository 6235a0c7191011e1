"""Which labelled documents a text model learns from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer texts are not learned from, so that the chosen rows have a known size. They are scored like any other.
LONGEST_TEXT = 1 << 16


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_documents: int, max_bytes: int = LONGEST_TEXT) -> DataFrame:
    """(doc_id, text, ``label``) of up to ``max_documents`` labelled documents, chosen by a hash of the id.

    Only ids are joined to choose them. The chosen ones, at most ``max_documents``, are then
    sent to the scan of the texts, so no other text moves. Null labels and texts over
    ``max_bytes`` are left out; of rows with one id, the greatest text and label count.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias(label))
    chosen = (known.join(docs.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(
        F.coalesce(F.octet_length("text"), F.lit(0)) <= max_bytes)
    rows = texts.join(F.broadcast(chosen), "doc_id")
    return rows.groupBy("doc_id").agg(F.max("text").alias("text"), F.max(label).alias(label))
