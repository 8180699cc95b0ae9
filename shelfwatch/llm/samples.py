"""Bounded samples of labelled documents, and held-out splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, text: str = "text") -> DataFrame:
    """(doc_id, label, text) of at most ``rows`` documents of each label, chosen by a hash.

    ``labels`` has doc_id and label (0 or 1).  Rows without a doc_id or label are left
    out, and of repeated labels the smallest counts.  The ids are few enough to
    broadcast, so the texts of other documents never move.
    """
    one = (labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
           .groupBy("doc_id").agg(F.min("label").cast("int").alias("label")))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = [one.where(F.col("label") == k).orderBy(*order).limit(rows) for k in (0, 1)]
    chosen = picked[0].union(picked[1]).select(F.col("doc_id").alias("_id"), "label")
    return (docs.select("doc_id", text).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "label", text))
