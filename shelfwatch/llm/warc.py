"""WARC archives in which repeated payloads are revisit records.

Page headers are shuffled by payload digest to find the original response of
each group of equal payloads; only groups with copies are joined back to the
pages.  Archives are written and read with Spark's text source, using the record
terminator as line separator, so any file system Spark knows will do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD_END = CRLF + CRLF
MIN_REVISIT_BYTES = 1000


def _originals(headers: DataFrame, min_bytes: int) -> DataFrame:
    """Digest and largest page_id of each group of equal payloads."""
    return (headers.where(F.col("payload_bytes") >= min_bytes)
            .groupBy(F.col("payload_digest").alias("_digest"))
            .agg(F.max("page_id").alias("_original"), F.count("*").alias("_copies"))
            .where("_copies > 1 AND _original IS NOT NULL").drop("_copies"))


def _record_id(page_id: Column, archive_id: str) -> Column:
    tail = F.substring(F.sha2(F.coalesce(page_id.cast("string"), F.lit("")), 256), 1, 20)
    return F.concat(F.lit(archive_id), F.substring(tail, 1, 4), F.lit("-"),
                    F.substring(tail, 5, 4), F.lit("-"), F.substring(tail, 9, 12))


def write_archive(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Write one WARC record per page (page_id, url, html) below ``path``.

    Among equal payloads of at least ``min_bytes`` the one with the largest
    page_id is the response and the others are revisit records of it.  Rows that
    repeat that page_id are responses too; payloads whose pages all lack a
    page_id stay responses.  Other columns of ``pages`` are not archived.

    Returns the archive id, the random head of every record id, with which
    :func:`read_archive` finds record boundaries.  A null html is an empty
    payload, a null url an empty target.  Revisit records carry no payload but
    keep the digest and, in ``X-Payload-Length``, the length of the full one.
    """
    archive_id = f"{uuid.uuid4().hex[:8]}-{uuid.uuid4().hex[:4]}-"
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"),
                         F.sha1(payload.cast("binary")).alias("payload_digest"),
                         F.octet_length(payload).cast("long").alias("payload_bytes"))
    originals = _originals(pages.select("page_id", "payload_digest", "payload_bytes"), min_bytes)
    revisit = F.col("_original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_original"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    target = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", " ")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    record = F.concat(
        F.lit("WARC/1.1" + CRLF + "WARC-Record-ID: <urn:uuid:"),
        _record_id(F.col("page_id"), archive_id), F.lit(">" + CRLF),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", target),
        line("X-Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit(
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"),
                                            _record_id(F.col("_original"), archive_id),
                                            F.lit(">"))),
            line("X-Refers-To-Page", F.col("_original").cast("string")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(RECORD_END), body)
    (pages.join(originals, F.col("payload_digest") == F.col("_digest"), "left")
     .select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))
    return archive_id


def read_archive(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """Records of an archive: page_id, url, record_type, refers_to, digest, lengths, payload.

    ``payload`` is binary and empty for revisits; ``payload_bytes`` and
    ``payload_digest`` describe the full payload.  Those of a response are
    computed from the bytes read, those of a revisit come from its header.
    """
    boundary = "WARC/1.1" + CRLF + "WARC-Record-ID: <urn:uuid:" + archive_id
    head = F.substring_index("value", RECORD_END, 1)

    def field(name: str) -> Column:
        found = F.substring_index(F.substring_index(head, f"{CRLF}{name}: ", -1), CRLF, 1)
        return F.when(F.instr(head, f"{CRLF}{name}: ") > 0, found)

    length = field("Content-Length").cast("int")
    raw = F.col("value").cast("binary")
    records = (spark.read.option("lineSep", boundary).text(path)
               .where(F.length("value") > 0)
               .select(field("X-Page-ID").try_cast("long").alias("page_id"),
                       field("WARC-Target-URI").alias("url"),
                       field("WARC-Type").alias("record_type"),
                       field("X-Refers-To-Page").cast("long").alias("refers_to"),
                       field("WARC-Payload-Digest").alias("_digest"),
                       field("X-Payload-Length").cast("long").alias("_bytes"),
                       F.substring(raw, F.octet_length(head) + len(RECORD_END) + 1, length)
                       .alias("payload")))
    full = F.col("record_type") == "response"
    return records.select(
        "page_id", "url", "record_type", "refers_to",
        F.when(full, F.sha1("payload"))
        .otherwise(F.substring_index("_digest", ":", -1)).alias("payload_digest"),
        F.when(full, F.octet_length("payload").cast("long")).otherwise(F.col("_bytes"))
        .alias("payload_bytes"), "payload")
