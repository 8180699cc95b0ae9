"""Finds benchmark passages in training text by winnowing.

Every text is a row of words, hashed in runs of GRAM.  Of each sliding window of
WINDOW hashes the smallest is a fingerprint, so a shared span of SPAN words has one at
the same place on both sides.  Fingerprints are joined, and each hit is extended word
by word.  Only Spark's own expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Fingerprints of the benchmark set bits of a fixed table that training text is first held
# against; larger benchmarks fill it and sift less, with the same result.
BITS = 1 << 16
BROADCAST_ROWS = 200_000


def _word_hashes(df: DataFrame, text: str) -> DataFrame:
    """Add ``_h``, the hashes of the words of a text, A-Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return (df.withColumn("_h", F.transform(F.filter(F.split(lower, NO_WORD), lambda w: w != ""),
                                            lambda w: F.xxhash64(w)))
            .withColumn("_n", F.size("_h")))


def _positions(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _runs(length: int) -> Column:
    """Hash of the ``length`` words from each position on."""
    return F.transform(_positions(F.col("_n") - length + 1),
                       lambda i: F.xxhash64(*[F.get("_h", i + j) for j in range(length)]))


def _smallest_of_a_window(i: Column) -> Column:
    """Whether the hash at ``i`` is the smallest of some full window around it.

    That is so when the run of hashes around it that are no smaller is long enough.
    """
    here = F.get("_g", i)

    def reach(step: int) -> Column:
        """Hashes in a row, going one way, that are no smaller."""
        stop = F.lit(WINDOW - 1)
        for j in range(WINDOW - 1, 0, -1):
            stop = F.when(F.coalesce(F.get("_g", i + step * j) >= here, F.lit(False)), stop).otherwise(j - 1)
        return stop

    return reach(-1) + reach(1) + 1 >= WINDOW


def _context(i: Column) -> Column:
    """Word hashes from WINDOW - 1 words before a run to as many after it; null beyond the text."""
    return F.array(*[F.get("_h", i + j) for j in range(1 - WINDOW, SPAN)])


def _fingerprints(df: DataFrame, lengths: list[int], known: Column | None) -> DataFrame:
    """Add ``_f``: position, length, hash and context of the fingerprints of a text.

    ``lengths`` are those of whole items shorter than SPAN, which are looked up in full.
    ``known`` is the bit table; without it everything is listed.
    """
    def sift(fp: Column) -> Column:
        if known is None:
            return F.lit(True)
        place = F.pmod(fp, F.lit(BITS)).cast("int")
        return F.getbit(F.get(known, F.shiftright(place, 6)), place.bitwiseAND(F.lit(63))) == 1

    df = df.withColumn("_g", _runs(GRAM))
    found = [F.transform(
        F.filter(_positions(F.size("_g")), lambda i: sift(F.get("_g", i)) & _smallest_of_a_window(i)),
        lambda i: F.struct(i.alias("at"), F.lit(SPAN).alias("length"), F.get("_g", i).alias("fp"),
                           _context(i).alias("near")))]
    for m in lengths:
        whole = F.transform(_runs(m), lambda fp, i: F.struct(
            i.cast("int").alias("at"), F.lit(m).alias("length"), (fp + m).alias("fp"),
            F.array().cast("array<bigint>").alias("near")))
        found.append(F.filter(whole, lambda s: sift(s.fp)))
    return df.withColumn("_f", F.concat(*found) if len(found) > 1 else found[0])


def _extension() -> tuple[Column, Column]:
    """Words equal before and after a fingerprint that document and item share."""
    def count(places: list[int]) -> Column:
        run = F.lit(len(places))
        for k in range(len(places) - 1, -1, -1):
            same = F.get("near", F.lit(places[k])) == F.get("item_near", F.lit(places[k]))
            run = F.when(F.coalesce(same, F.lit(False)), run).otherwise(k)
        return run

    side = WINDOW - 1
    return count(list(range(side - 1, -1, -1))), count(list(range(side + GRAM, side + GRAM + side)))


def contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Words of each document that lie in passages of the benchmark.

    ``benchmark`` has item_id and text.  A passage is SPAN words in a row of an item, or
    the whole of a shorter item.  Returns, per input row: doc_id, n_words, n_hit (words
    inside any passage), items (sorted ids, as text, of the items met) and contaminated.
    Null texts have no words; items without words or id meet nothing.  Other columns are
    ignored, and rows that repeat a doc_id are judged by their own text.
    """
    # Written before they are exploded: the optimiser would else repeat the hashing in
    # filters that it derives from the explode.
    items = stored(_word_hashes(benchmark.where("item_id IS NOT NULL").select(
        F.col("item_id").cast("string").alias("item_id"), text), text).drop(text), "benchmark-words")
    short = items.where(F.col("_n").between(1, SPAN - 1))
    lengths = sorted(r._n for r in short.select("_n").distinct().collect())
    long_ = stored(_fingerprints(items.where(F.col("_n") >= SPAN), [], None).select("item_id", "_f"),
                   "benchmark-windows")
    prints = long_.select("item_id", F.explode("_f").alias("f")).select(
        "item_id", F.col("f.length").alias("_length"), F.col("f.fp").alias("_fp"),
        F.col("f.near").alias("item_near"))
    for m in lengths:
        prints = prints.union(short.where(F.col("_n") == m).select(
            "item_id", F.lit(m), F.get(_runs(m), F.lit(0)) + m, F.array().cast("array<bigint>")))
    prints = stored(prints.distinct(), "benchmark-fingerprints")

    table = [0] * (BITS // 64)
    for (place,) in prints.select(F.pmod("_fp", F.lit(BITS))).distinct().collect():
        table[place // 64] |= 1 << place % 64
    known = F.lit([bits - (bits >> 63 << 64) for bits in table]).cast("array<bigint>")

    seen = _fingerprints(_word_hashes(docs.select("doc_id", text), text), lengths, known)
    seen = stored(seen.select("doc_id", F.xxhash64(text, "doc_id").alias("_row"),
                              F.col("_n").cast("long").alias("n_words"), "_f"), "document-fingerprints")
    if prints.count() <= BROADCAST_ROWS:
        prints = F.broadcast(prints)
    before, after = _extension()
    whole = F.col("length") < SPAN
    hits = (seen.select("doc_id", "_row", F.explode("_f").alias("f"))
            .select("doc_id", "_row", "f.*")
            .join(prints, (F.col("fp") == F.col("_fp")) & (F.col("length") == F.col("_length")))
            .withColumn("before", F.when(whole, 0).otherwise(before))
            .withColumn("after", F.when(whole, F.col("length") - GRAM).otherwise(after))
            .where(whole | (F.col("before") + F.col("after") + GRAM >= SPAN))
            .select("doc_id", "_row", "item_id",
                    F.struct((F.col("at") - F.col("before")).alias("start"),
                             (F.col("at") + GRAM + F.col("after")).alias("end")).alias("span")))
    covered = F.aggregate(
        F.array_sort(F.collect_set("span")),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda total, s: F.struct(
            (total.words + F.greatest(s.end - F.greatest(s.start, total.upto), F.lit(0))).alias("words"),
            F.greatest(s.end, total.upto).alias("upto")),
        lambda total: total.words.cast("long"))
    by_row = (hits.groupBy(F.col("doc_id").alias("_doc"), F.col("_row").alias("_key"))
              .agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    return (seen.drop("_f")
            .join(by_row, (F.col("_row") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))
