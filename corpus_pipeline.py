"""Turns raw documents into an ordered training corpus.

Low-quality texts, exact copies, near copies and texts with benchmark passages go; what is left is
mixed by source and put in training order.  Each stage works on what the one before it kept.

Every row counts as a text of its own: ids may repeat or be missing.  The first stage numbers the
rows in the column ROW, by which later stages drop them; the last stage removes it.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import chunk_dedup, decontaminate, mixing, near_dedup, quality
from shelfwatch.llm.storage import stored, table

MIN_QUALITY = 0.3
ROW = "_corpus_row"
# Lists of dropped rows up to this length are broadcast, so that the texts stay in place.
BROADCAST_ROWS = 2_000_000
# Above every row number and every doc_id.
BEYOND = Decimal(2 ** 63)


def _numbered(docs: DataFrame) -> DataFrame:
    """Number the rows.  The numbers hold once the result is written."""
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def _without(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` less the rows that ``dropped`` lists by doc_id.

    It is given the documents with a doc_id that no two rows share: the row number behind the
    document's own id.  So the smallest id still goes first, and a missing one last.
    """
    if ROW not in docs.columns:
        docs = stored(_numbered(docs), "corpus-rows")
    own = F.coalesce(F.col("doc_id").cast("decimal(19,0)"), F.lit(BEYOND))
    rows = dropped(docs.withColumn("doc_id", (own * F.lit(BEYOND) + F.col(ROW)).cast("decimal(38,0)")))
    rows = stored(rows.select(F.pmod("doc_id", F.lit(BEYOND)).cast("bigint").alias("_dropped")), "dropped")
    rows = F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
    return docs.join(rows, F.col(ROW) == F.col("_dropped"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that a classifier, fitted on the quality labels, rejects."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(docs, labels)
    # The score gets a row of its own beside the document, whatever its columns are called.
    rows = _numbered(docs).select(F.struct("*").alias("row"), "text")
    return quality.score_quality(rows, model).where(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for whitespace."""
    return _without(docs, lambda rows: chunk_dedup.exact_duplicates(rows).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class linked by similar shingles."""
    return _without(docs, lambda rows: near_dedup.near_duplicates(rows).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    benchmark = table(spark, data_dir, "benchmark")
    return _without(docs, lambda rows: decontaminate.contaminated(rows, benchmark).where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row per copy that the source mix takes, in training order."""
    return mixing.training_order(mixing.mix(docs.drop(ROW)))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
