"""Exact deduplication by recipes of content-defined chunks.

Each text, without whitespace, is cut where its own content says so.  Chunks are
known by short identifiers, verified against a strong digest over the whole
corpus; documents are equal when their ordered identifier lists are.  Only
identifiers are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

WHITESPACE = " \t\n\x0b\x0c\r"
# A chunk ends after one of these characters, once it is MIN long, and at MAX at
# the latest.  Equal texts are cut alike, and so are passages that texts share.
CHUNK = r"(?s).{256,2047}?[qxzQXZ.?!|]|.{1,2048}"


def chunk_recipes(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, length in code points, SHA-256 of the normalised text, and its chunks.

    Each entry of ``chunks`` holds the short identifier and the strong digest.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    cut = F.regexp_extract_all("_text", F.lit(CHUNK), F.lit(0))
    return (docs.select("doc_id", F.length(whole).alias("n_chars"),
                        F.translate(whole, WHITESPACE, "").alias("_text"))
            .select("doc_id", "n_chars", F.sha2("_text", 256).alias("text_sha256"),
                    F.transform(cut, lambda c: F.struct(
                        F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest")))
                    .alias("chunks")))


def ambiguous_chunks(recipes: DataFrame) -> DataFrame:
    """Short identifiers that stand for more than one chunk (next to none)."""
    return (recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.digest")
            .groupBy("id").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
            .where("low <> high").select("id"))


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Groups of documents that are equal but for whitespace.

    Returns, per input row: doc_id, keep_id (the row of the group with the most
    code points, then the smallest doc_id), group_size, kept, text_sha256.  Null
    texts count as empty, and all empty texts are equal.  Rows that repeat a
    doc_id with the same text share their fate; a null doc_id is kept only if
    its whole group has none.  Other columns are ignored.
    """
    recipes = stored(chunk_recipes(docs, text), "chunk-recipes")
    # Where a short identifier is ambiguous, the digests of all chunks of the
    # documents concerned take part in the comparison.
    doubtful = (recipes.select("text_sha256", F.explode("chunks.id").alias("id"))
                .join(ambiguous_chunks(recipes), "id", "left_semi")
                .select(F.col("text_sha256").alias("_doubtful")).distinct())
    known = (recipes.join(doubtful, F.col("text_sha256") == F.col("_doubtful"), "left")
             .select("doc_id", "n_chars", "text_sha256", F.col("chunks.id").alias("ids"),
                     F.when(F.col("_doubtful").isNotNull(), F.col("chunks.digest"))
                     .otherwise(F.array().cast("array<binary>")).alias("digests")))
    best = F.min(F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").isNull().alias("unknown"), "doc_id"))
    groups = (known.groupBy(F.col("ids").alias("_ids"), F.col("digests").alias("_digests"))
              .agg(best.alias("best"), F.count("*").alias("group_size"))
              .select("_ids", "_digests", F.col("best.doc_id").alias("keep_id"), "group_size"))
    return (known.join(groups, (F.col("ids") == F.col("_ids"))
                       & (F.col("digests") == F.col("_digests")))
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
