"""Jobs over the tables of a data folder; each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (bpe, chunk_dedup, decontaminate, mixing, near_dedup, quality, samples, secrets,
                            suffix_dedup, toxicity, url_rules, warc)
from shelfwatch.llm.storage import table
from shelfwatch.session import run_folder

# Host, path prefix and verdict of the crawl's standing rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"),
             ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with revisit records for repeated payloads, and list the records."""
    path = run_folder(spark, "warc")
    archive_id = warc.write_archive(table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path, archive_id).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents equal but for whitespace, and the one of each that stays."""
    return chunk_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix takes from each document, and its places in the order of training."""
    return mixing.with_places(mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as ``kind:start:end``."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS],
        F.sha2(joined(of_kind(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def _labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return table(spark, data_dir, "labels").select("doc_id", F.col(column).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; each fifth of the labels is held out of the fit."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(
        docs, _labels(spark, data_dir, "quality").where(samples.fold("doc_id", 5) != 0))
    return quality.score_quality(docs, model).select(
        "doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, with the examples it rests on; each fourth is held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    index = toxicity.build_index(
        docs, _labels(spark, data_dir, "toxic").where(samples.fold("doc_id", 4) != 2))
    return toxicity.score_toxicity(docs, index).select(
        "doc_id", (samples.fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat passages of the benchmark, and the items met."""
    found = decontaminate.contaminated(table(spark, data_dir, "documents"),
                                       table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier in the documents."""
    left = suffix_dedup.remove_repeats(table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to, as digests."""
    vocabulary = bpe.read_vocabulary()
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id", bpe.token_count().alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
