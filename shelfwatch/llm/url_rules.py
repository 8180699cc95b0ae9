"""Allow and block rules for URLs, matched by a sort-merge range join.

A host is written with its labels reversed, so that a rule (a host with its
subdomains, and a path prefix) covers one interval of the sorted keys.  Such
intervals are nested or apart, never overlapping, so one sweep over sorted keys
with a stack of the open rules finds the longest rule of each key.  Keys and rules are
dealt out by ranges of keys, and each range also gets the rules that are open where it starts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

# Rules that one pass over a range of keys meets, about; longer lists are cut into more ranges.
RULES_PER_PASS = 200_000
# Keys drawn for each range to find where ranges start.  Results do not depend on the draw.
DRAWN = 50
FOUND = "_host string, _path string, _labels int, _rule string, _verdict string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` and ``path``; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(F.col(url), F.lit(""))
    return (urls.withColumn("host", F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(text, parts, 2)))


def canonical_key(labels: Column, path: Column) -> Column:
    """Reversed host labels, then the path: ``[org, a]`` + ``/x`` -> ``org.a NUL /x``."""
    return F.concat(F.array_join(labels, "."), F.lit("\0"), path)


def _reversed_labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def key_range(key: str, starts: list[str], turn: int) -> int:
    """The range of a URL's key.  A key so common that several ranges start with it takes turns."""
    low, high = bisect_left(starts, key), bisect_right(starts, key)
    return low if low == high else low + 1 + turn % (high - low)


def rule_ranges(key: str, starts: list[str]) -> list[int]:
    """The range in which a rule starts, and those at whose start it is still open."""
    last = first = bisect_left(starts, key)
    while last < len(starts) and starts[last].startswith(key):
        last += 1
    return list(range(first, last + 1))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest rule of each URL key, from rules and keys sorted by range and key."""
    open_rules, here = [], None
    for batch in batches:
        found = []
        for part, key, is_url, host, path, labels, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if part != here:
                open_rules, here = [], part
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_url:
                open_rules.append((key, rule, verdict))
            elif open_rules:
                found.append((host, path, labels, *open_rules[-1][1:]))
        columns = list(zip(*found)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int32() if i == 2 else pa.string()) for i, c in enumerate(columns)],
            names=["_host", "_path", "_labels", "_rule", "_verdict"])


def filter_urls(urls: DataFrame, rules: DataFrame, default: str = "allow",
                url: str = "url") -> DataFrame:
    """Judge each URL by its longest fitting rule.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains where the path starts with the rule's.  Adds host, path, rule
    (host + path, null if none fits) and verdict (``default`` if none fits).
    Columns of ``urls`` with these names are replaced.  Null URLs and those
    without ``://`` have an empty host and fit no rule; rules with a null or
    empty host fit nothing; of rules with equal host and path, block wins.

    Rules and the distinct hosts and paths meet in tasks by range of keys, so a task holds only
    the rules that are open at one key, however long the list is.
    """
    spark = urls.sparkSession
    listed = stored(rules.where("host <> ''")
                    .groupBy(F.translate("host", UPPER, LOWER).alias("host"),
                             F.coalesce("path", F.lit("")).alias("path"))
                    .agg(F.max("verdict").alias("verdict"))
                    .select(canonical_key(_reversed_labels("host"), F.col("path")).alias("key"),
                            F.concat("host", "path").alias("rule"), "verdict"), "url-rules")
    judged = host_and_path(urls, url)
    # A rule of a host also fits its subdomains, so a URL has a key for each domain above it.
    keys = stored(judged.where("host <> ''").select("host", "path").distinct()
                  .withColumn("reversed", _reversed_labels("host"))
                  .withColumn("labels", F.explode(F.sequence(F.lit(1), F.size("reversed"))))
                  .select(canonical_key(F.slice("reversed", F.lit(1), F.col("labels")), F.col("path")).alias("key"),
                          "host", "path", "labels"), "url-keys")

    n_rules, n_keys = listed.count(), keys.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rules // RULES_PER_PASS))
    everything = keys.select("key").union(listed.select("key"))
    drawn = sorted(r.key for r in everything.sample(min(1.0, DRAWN * ranges / max(n_keys + n_rules, 1)), 1).collect())
    starts = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []

    @F.arrow_udf("int")
    def of_key(key: pa.Array) -> pa.Array:
        return pa.array([key_range(k, starts, turn) for turn, k in enumerate(key.to_pylist())], pa.int32())

    @F.arrow_udf("array<int>")
    def of_rule(key: pa.Array) -> pa.Array:
        return pa.array([rule_ranges(k, starts) for k in key.to_pylist()], pa.list_(pa.int32()))

    none = F.lit(None).cast("string")
    met = (keys.select(of_key("key").alias("range"), "key", F.lit(True).alias("is_url"), "host", "path", "labels",
                       none.alias("rule"), none.alias("verdict"))
           .union(listed.select(F.explode(of_rule("key")), "key", F.lit(False), none, none, F.lit(None).cast("int"),
                                "rule", "verdict"))
           .repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
           .mapInArrow(_sweep, FOUND))
    # Of rules equally long, the one of the higher domain counts.
    best = stored(met.groupBy("_host", "_path").agg(
        F.max(F.struct(F.length("_rule").alias("length"), (-F.col("_labels")).alias("above"), "_rule", "_verdict"))
        .alias("_best")), "url-verdicts")
    return (judged.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
            .withColumn("rule", F.col("_best._rule"))
            .withColumn("verdict", F.coalesce("_best._verdict", F.lit(default)))
            .drop("_host", "_path", "_best"))
