"""Near-duplicates by HyperMinHash sketches, confirmed on full shingle sets.

A sketch deals the shingle hashes of a document into buckets and keeps of each
bucket's minimum the count of leading zeros and a few mantissa bits: 16 bits
where a plain minimum takes 64.  Bands of registers find candidates, estimated
similarity thins them out, and the full sets decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import tokens
from shelfwatch.llm.components import components
from shelfwatch.llm.storage import stored

# 32 bands of 4 registers, a band being one 64-bit value.  Two sets of similarity 0.8
# share no band with a chance of (1 - 0.8^4)^32, about 5 in 100 million.
BANDS, LANES, MANTISSA_BITS = 32, 4, 10
REGISTERS = BANDS * LANES
# Where an untouched register looks for a value: from a place of its own in odd steps, which
# visits every register.  Small sets then agree register by register as large ones do.
_DRAW = np.random.default_rng(5)
FIRST_LOOK, STEP = _DRAW.integers(0, REGISTERS, REGISTERS), 2 * _DRAW.integers(0, REGISTERS // 2, REGISTERS) + 1
# Chance that different minima of one bucket share a register.
COLLISION = 0.17 / 2 ** MANTISSA_BITS
# Estimates below the threshold by this much (five standard errors) are dropped.
MARGIN = 0.177
# Sets up to this size are too small for a sketch to judge.  They also meet by their least
# hashes: of two similar sets, so few differ that one of the least is common to both.
SMALL = 32
# Shingles that one comparison of a crowded bucket holds at about most, twice over.
BLOCK_SHINGLES = 500_000
# A broadcast of candidate ids takes 8 bytes a row in the plan, some 40 in memory.
BROADCAST_IDS = 2_000_000


def registers(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Registers of each row; ``hashes`` ascend within a row.

    Untouched registers borrow from others; those of a row without hashes are 65535.
    """
    bucket = rows * REGISTERS + (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    # The double nearest to the rest of the minimum holds both parts; the low
    # bits go first, lest rounding carries over.
    rest = ((hashes[first] << np.uint64(7)) & ~np.uint64(0x7FF)).astype(np.float64)
    bits = rest.view(np.uint64)
    zeros = np.minimum(1086 - (bits >> np.uint64(52)).astype(np.int64), 62)
    mantissa = (bits >> np.uint64(52 - MANTISSA_BITS)).astype(np.int64) & (2 ** MANTISSA_BITS - 1)
    found = np.full(n_rows * REGISTERS, 65535, np.uint16)
    found[bucket[first]] = zeros * 2 ** MANTISSA_BITS + mantissa
    found = found.reshape(n_rows, REGISTERS)
    touched = found != 65535
    row, register = np.nonzero(~touched & touched.any(axis=1)[:, None])
    for look in range(REGISTERS):
        source = (FIRST_LOOK[register] + look * STEP[register]) % REGISTERS
        hit = touched[row, source]
        found[row[hit], register[hit]] = found[row[hit], source[hit]]
        row, register = row[~hit], register[~hit]
        if not len(row):
            break
    return found


def _sets(column: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct shingle hashes of every row, piece by piece."""
    for _, data, offsets in tokens.pieces(column):
        row, hashed = tokens.shingles(tokens.words(data, offsets), size)
        cuts = np.searchsorted(row, np.arange(1, len(offsets) - 1))
        yield [np.unique(part) for part in np.split(hashed, cuts)]


def _set_id(shingle_set: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest() if len(shingle_set) else None


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def _least(shingle_set: np.ndarray, threshold: float) -> np.ndarray:
    """The hashes of a small set of which any similar set has at least one among its own."""
    n = len(shingle_set)
    return shingle_set[:n - math.ceil(threshold * n - 1e-9) + 1 if 0 < n <= SMALL else 0]


def _sketch(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for sets in _sets(batch.column(1), size):
            lengths = np.array([len(s) for s in sets])
            least = [_least(s, threshold) for s in sets]
            bands = registers(np.repeat(np.arange(len(sets)), lengths), np.concatenate(sets), len(sets))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(done, len(sets)), pa.array(lengths),
                pa.array([_set_id(s) for s in sets], pa.binary()),
                _lists(bands.view(np.int64).ravel(), np.full(len(sets), BANDS)),
                _lists(np.concatenate(least).view(np.int64), np.array([len(s) for s in least]))],
                names=["doc_id", "n_shingles", "set_id", "bands", "least"])
            done += len(sets)


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in _sets(batch.column(0), size):
            yield pa.RecordBatch.from_arrays([
                pa.array([_set_id(s) for s in sets], pa.binary()),
                _lists(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]))],
                names=["set_id", "shingles"])


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sketches, less the registers expected to agree by chance."""
    def equal_lanes(x: Column, y: Column) -> Column:
        different = x.bitwiseXOR(y)
        return sum(((F.shiftrightunsigned(different, 16 * lane).bitwiseAND(F.lit(65535)) == 0).cast("int")
                    for lane in range(LANES)), F.lit(0))

    agree = F.aggregate(F.zip_with(a, b, equal_lanes), F.lit(0), lambda total, n: total + n)
    return (agree / REGISTERS - COLLISION) / (1 - COLLISION)


def similar(x: Column, y: Column, threshold: float) -> Column:
    """Whether two shingle sets are at least so similar."""
    common = F.size(F.array_intersect(x, y))
    return common * 100 >= (F.size(x) + F.size(y) - common) * round(threshold * 100)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each cell, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and end > start and held[0].column("cell")[0].as_py() != cell[start]:
                yield pa.Table.from_batches(held)
                held = []
            if end > start:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def joining_links(sketches: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, part: np.ndarray,
                  side: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Links between sets of different parts, as many as it takes to join all parts that are linked.

    ``shingles`` holds the sets one after another.  Where there are two sides, only sets of
    different sides are compared.
    """
    m, part, links = len(sizes), part.copy(), []
    _, code, spread = np.unique(shingles, return_inverse=True, return_counts=True)
    holder = np.repeat(np.arange(m), sizes)[np.argsort(code, kind="stable")]
    first, ends = np.cumsum(spread) - spread, np.cumsum(sizes)
    two_sides, percent = side.min() != side.max(), round(threshold * 100)
    for x in range(m):
        others = part != part[x]
        if not others.any():
            break
        others[:x] = False
        if two_sides:
            others &= side != side[x]
        others &= np.minimum(sizes, sizes[x]) * 100 >= np.maximum(sizes, sizes[x]) * percent
        y = np.flatnonzero(others)
        agree = (sketches[y] == sketches[x]).mean(axis=1)
        y = y[((agree - COLLISION) / (1 - COLLISION) >= threshold - MARGIN)
              | (np.minimum(sizes[y], sizes[x]) <= SMALL)]
        if not len(y):
            continue
        own = code[ends[x] - sizes[x]:ends[x]]
        counts = spread[own]
        places = np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)
        common = np.bincount(holder[places], minlength=m)[y]
        y = y[common * 100 >= (sizes[y] + sizes[x] - common) * percent]
        for other in y[np.unique(part[y], return_index=True)[1]]:
            links.append((x, int(other)))
            part[part == part[other]] = part[x]
    return links


def _joined(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for cell in _cells(batches):
        cell = cell.combine_chunks()
        sets = cell.column("shingles").combine_chunks()
        links = joining_links(
            cell.column("bands").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS),
            sets.flatten().to_numpy(), pc.list_value_length(sets).to_numpy().astype(np.int64),
            cell.column("part").combine_chunks().dictionary_encode().indices.to_numpy(),
            cell.column("side").to_numpy(), threshold)
        if links:
            a, b = np.array(links).T
            ids = cell.column("set_id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], names=["a", "b"])


def _shingle_sets(nodes: DataFrame, docs: DataFrame, text: str, size: int) -> DataFrame:
    """(_set, shingles) of the nodes, read from the texts of their first documents."""
    ids = stored(nodes.select(F.col("first_doc").alias("_id")).distinct(), "near-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return stored(docs.select("doc_id", text).join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
                  .select(text).mapInArrow(lambda it: _full_sets(it, size), "_set binary, shingles array<bigint>")
                  .where("_set IS NOT NULL"), "near-sets").dropDuplicates(["_set"])


def _links_to_leaders(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text: str, size: int,
                      threshold: float) -> DataFrame:
    """The pairs (a, b) of set ids whose full shingle sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(f"{c}_{name}") for c in ("set_id", "n", "bands", "first_doc")])

    likely = stored(
        pairs.join(side("a"), F.col("a") == F.col("set_id_a")).join(side("b"), F.col("b") == F.col("set_id_b"))
        .where((F.least("n_a", "n_b") <= SMALL)
               | (estimated_similarity(F.col("bands_a"), F.col("bands_b")) >= threshold - MARGIN))
        .select("a", "b", "first_doc_a", "first_doc_b"), "near-pairs")
    full = _shingle_sets(likely.select(F.col("first_doc_a").alias("first_doc")).union(likely.select("first_doc_b")),
                         docs, text, size)
    return stored(likely.join(full.toDF("_a", "x"), F.col("a") == F.col("_a"))
                  .join(full.toDF("_b", "y"), F.col("b") == F.col("_b"))
                  .where(similar(F.col("x"), F.col("y"), threshold))
                  .select("a", "b"), "near-links")


def _links_between_parts(crowd: DataFrame, roots: DataFrame, sets: DataFrame, docs: DataFrame, text: str,
                         size: int, threshold: float) -> DataFrame:
    """Links that join the components which still share a bucket.

    A bucket is cut into blocks, and each two blocks are compared in one place, so memory is
    bounded.  Only links that join components leave it, fewer than it has sets.
    """
    placed = (crowd.join(roots, F.col("set_id") == F.col("node"), "left")
              .select("bucket", "set_id", "n", F.coalesce("root", "set_id").alias("part")))
    mixed = (placed.groupBy(F.col("bucket").alias("_bucket"))
             .agg(F.min("part").alias("low"), F.max("part").alias("high"),
                  F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
             .where("low <> high").select("_bucket", "blocks"))
    placed = stored(placed.join(mixed, F.col("bucket") == F.col("_bucket"))
                    .select("bucket", "set_id", "part", "blocks",
                            F.pmod(F.xxhash64("set_id"), "blocks").cast("int").alias("side")), "near-mixed")
    nodes = sets.join(placed.select("set_id").distinct(), "set_id", "left_semi")
    full = _shingle_sets(nodes, docs, text, size).join(nodes.select("set_id", "bands"), F.col("_set") == F.col("set_id"))
    cells = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("bucket", F.least("side", "other"), F.greatest("side", "other")).alias("cell"),
                     "side", "part", F.col("set_id").alias("_id")))
    return stored(cells.join(full, F.col("_id") == F.col("_set"))
                  .select("cell", "side", "set_id", "part", "bands", "shingles")
                  .repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(lambda it: _joined(it, threshold), "a binary, b binary"), "near-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                    text: str = "text") -> DataFrame:
    """Classes of documents linked by similar shingle sets.

    Returns, per input row: doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is the row's own).  Words are
    lower-cased runs without whitespace; a text with fewer words than a shingle
    takes is one shingle.  Texts without words are linked with nothing.  Rows that
    repeat a doc_id count as separate texts; a text known only by rows without a doc_id
    is linked with equal sets alone.  Other columns are ignored.

    Documents with equal sets are one node, so copies never form pairs.  Within a
    band's bucket, nodes are first compared with its smallest node only.  Where a bucket still
    holds several components afterwards, its nodes are compared block by block, and only
    links that join components come out.  No bucket is capped.
    """
    sketches = stored(docs.select("doc_id", text).mapInArrow(
        lambda it: _sketch(it, shingle_words, threshold),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, "
        "set_id binary, bands array<bigint>, least array<bigint>"), "near-sketches")
    sets = stored(sketches.where("set_id IS NOT NULL").groupBy("set_id")
                  .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n"),
                       F.first("bands").alias("bands"), F.first("least").alias("least")), "near-nodes")

    members = (sets.select("set_id", "n", F.posexplode(F.concat("bands", "least")).alias("band", "value"))
               .select("set_id", "n", F.xxhash64(F.least("band", F.lit(BANDS)), "value").alias("bucket")))
    shared = (members.groupBy("bucket").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("_last"))
              .where("leader <> _last").select(F.col("bucket").alias("_bucket"), "leader"))
    crowd = stored(members.join(shared, F.col("bucket") == F.col("_bucket")).drop("_bucket"), "near-buckets")

    first = crowd.where("leader <> set_id").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    links = _links_to_leaders(first, sets, docs, text, shingle_words, threshold)
    rest = _links_between_parts(crowd, components(links), sets, docs, text, shingle_words, threshold)
    roots = components(links.union(rest))

    nodes = (sets.select("set_id", "first_doc")
             .join(roots, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "first_doc", F.coalesce("root", "set_id").alias("part")))
    classes = nodes.groupBy(F.col("part").alias("_part")).agg(F.min("first_doc").alias("component_id"))
    classes = (nodes.join(classes, F.col("part") == F.col("_part"))
               .select(F.col("set_id").alias("_set"), "component_id"))
    return (sketches.join(classes, F.col("set_id") == F.col("_set"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
