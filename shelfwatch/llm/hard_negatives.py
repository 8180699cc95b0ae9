"""Hard negatives for contrastive training: close vectors of another label, but not too close.

Vectors are searched through an inverted multi-index.  A codebook for each half of the components
puts every vector into a cell, named by its two nearest centroids.  An anchor's inner product with
a vector is at most the sum, over both halves, of its product with the centroid and of its length
times the cell's radius; a heap visits cells by that bound, highest first, and the search ends
once no cell left can change the result.  So the result is exact, whatever the codebooks.

The index lies in shards of bounded size, and anchors in blocks; each task searches one shard for
one block, and the best finds of all shards are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.storage import stored

# Vectors that the codebooks are fitted on at most; the index holds all of them.
SAMPLE_ROWS = 20_000
CENTROIDS = 16
FIT_STEPS = 8
# Rows of a shard and of a block of anchors.
SHARD_ROWS = 1 << 16
# Rows that a search looks at together.
VISIT_ROWS = 1024
SCALE = 256

FOUND = "anchor bigint, place int, vec_id bigint, row bigint, score bigint"


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, and the vector as whole numbers: ``floor(256 * x)`` for each component x.

    Rows without an id, a label or a vector, and those with a missing or infinite component, go.
    Repeated rows stay, each told apart by ``row``.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(usable)
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.col("label").cast("string").alias("label"), scaled.alias("vector")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return out


def fit_codebooks(sample: np.ndarray, centroids: int = CENTROIDS) -> list[np.ndarray]:
    """Centroids of each half of the components, by k-means."""
    books = []
    for half in np.array_split(sample.astype(float), 2, axis=1):
        book = half[np.linspace(0, len(half) - 1, min(centroids, len(half))).astype(int)]
        for _ in range(FIT_STEPS):
            nearest = _nearest(half, book)
            book = np.array([half[nearest == k].mean(0) if (nearest == k).any() else book[k] for k in range(len(book))])
        books.append(book)
    return books


def _nearest(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book ** 2).sum(1) - 2 * half @ book.T, axis=1)


class Shard:
    """A part of the index: rows sorted by cell, with the radius of each half cell."""

    def __init__(self, rows: pa.Table, books: list[np.ndarray], width: int):
        vectors = _matrix(rows["vector"], width)
        halves = np.array_split(vectors.astype(float), 2, axis=1)
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        self.books, self.size = books, len(books[1])
        self.radii = []
        for half, book, code in zip(halves, books, codes):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * self.size + codes[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * self.size + 1))
        # Products of doubles are exact while every sum stays below 2**53.
        largest = float(np.abs(vectors).max(initial=0))
        self.exact = largest ** 2 * width < 2 ** 53
        self.largest = largest * np.sqrt(width)
        self.vectors = (vectors.astype(float) if self.exact else vectors)[order]
        self.row, self.vec_id = (rows[c].to_numpy()[order] for c in ("row", "vec_id"))
        self.label = np.array(rows["label"].to_pylist(), object)[order]

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Row numbers of cells by their bound, highest first, each with the bound of what is left."""
        bounds, orders = [], []
        for half, book, radius in zip(np.array_split(anchor.astype(float), 2), self.books, self.radii):
            bound = book @ half + np.linalg.norm(half) * radius
            orders.append(np.argsort(-bound, kind="stable").tolist())
            bounds.append(np.sort(bound)[::-1].tolist())
        # Rounding may put a bound slightly too low.
        slack = 1e-9 * (1 + np.linalg.norm(anchor.astype(float)) * self.largest)
        first, second = bounds
        heap, seen = [(-first[0] - second[0], 0, 0)], 0
        waiting: list[np.ndarray] = []
        while heap:
            _, i, j = heapq.heappop(heap)
            # Each pair of ranks is reached once: down the first column, then along its row.
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            cell = orders[0][i] * self.size + orders[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if start < end:
                waiting.append(np.arange(start, end))
                seen += end - start
            if waiting and (seen >= VISIT_ROWS or not heap):
                yield (-heap[0][0] + slack if heap else -np.inf), np.concatenate(waiting)
                waiting, seen = [], 0


class Goal(NamedTuple):
    """The best ``count`` rows with a score from ``low`` to ``high``."""

    count: int
    low: float
    high: float


def search(shard: Shard, anchor: np.ndarray, usable: np.ndarray, goals: list[Goal]) -> list[list[tuple[int, int]]]:
    """(score, row number) of the best usable rows for each goal, ties by the smaller vec_id."""
    anchor = anchor.astype(float) if shard.exact and (
        float(np.abs(anchor).max(initial=0)) * shard.largest * np.sqrt(len(anchor)) < 2 ** 53) else anchor
    vectors = shard.vectors if anchor.dtype == shard.vectors.dtype else shard.vectors.astype(np.int64)
    best = [(np.zeros(0, vectors.dtype), np.zeros(0, np.int64)) for _ in goals]
    open_goals = set(range(len(goals)))
    for bound, rows in shard.visit(anchor):
        rows = rows[usable[rows]]
        scores = vectors[rows] @ anchor
        for k in list(open_goals):
            goal, (held, places) = goals[k], best[k]
            floor = max(goal.low, held[-1]) if len(held) == goal.count else goal.low
            fits = (scores >= floor) & (scores <= goal.high)
            if fits.any():
                held, places = np.concatenate([held, scores[fits]]), np.concatenate([places, rows[fits]])
                order = np.lexsort((shard.row[places], shard.vec_id[places], -held))[:goal.count]
                best[k] = held, places = held[order], places[order]
            if bound < goal.low or len(held) == goal.count and held[-1] > bound:
                open_goals.discard(k)
        if not open_goals:
            break
    return [[(int(s), int(p)) for s, p in zip(*found)] for found in best]


def _search_shards(index: DataFrame, anchors: DataFrame, shards: int, blocks: int, books: list[np.ndarray],
                   width: int, goals, same_label: bool) -> DataFrame:
    """Finds of each anchor in each shard; ``goals`` tells what to look for from an anchor's row."""
    def find(rows: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(rows) and len(block):
            shard = Shard(rows, books, width)
            alike = {label: shard.label == label for label in set(block["label"].to_pylist())}
            vectors = _matrix(block["vector"], width)
            for vector, anchor in zip(vectors, block.drop_columns("vector").to_pylist()):
                usable = alike[anchor["label"]] if same_label else ~alike[anchor["label"]]
                if same_label:
                    usable = usable & (shard.row != anchor["row"])
                for place, hits in enumerate(search(shard, vector, usable, goals(anchor))):
                    found += [(anchor["row"], place, shard.vec_id[p], shard.row[p], score) for score, p in hits]
        columns = list(zip(*found)) or [[]] * 5
        return pa.table({name: pa.array(column, kind) for name, column, kind in zip(
            ("anchor", "place", "vec_id", "row", "score"), columns,
            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))})

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    return (dealt(index, "_shard", shards, "_block", blocks).groupBy("_shard", "_block")
            .cogroup(dealt(anchors, "_block", blocks, "_shard", shards).groupBy("_shard", "_block"))
            .applyInArrow(find, FOUND))


def _best(found: DataFrame, count: int) -> DataFrame:
    """The best finds of all shards, ranked from 1, for each anchor and place."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.  Scores are
    inner products of the vectors scaled to whole numbers (``scaled_vectors``, which also tells which
    rows take no part); higher ones come first, and ties go by the smaller vec_id.  Positives are an
    anchor's first other rows of its label.  The negatives for a positive are the first rows of other
    labels whose score is between the given percentages of the positive's.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.  Anchors
    without positives, and positives without negatives, have no rows.  Shorter vectors are filled up
    with zeros.  Scores must fit into 64 bits.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    index = stored(scaled_vectors(vectors), "vector-index")
    size = index.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width"),
                     F.count_if(is_anchor).alias("anchors")).first()
    width = max(size["width"] or 0, 2)
    shards = max(spark.sparkContext.defaultParallelism, -(-size["rows"] // SHARD_ROWS))
    blocks = max(1, -(-size["anchors"] // SHARD_ROWS))
    sample = index.orderBy(F.xxhash64("row"), "row").limit(SAMPLE_ROWS).select("vector").toArrow()
    books = fit_codebooks(_matrix(sample["vector"], width) if len(sample) else np.zeros((1, width), np.int64))
    anchors = index.where(is_anchor)

    def nearest(anchor: dict) -> list[Goal]:
        return [Goal(positives, -np.inf, np.inf)]

    def windows(anchor: dict) -> list[Goal]:
        return [Goal(negatives, -(-low_percent * p["score"] // 100), high_percent * p["score"] // 100)
                for p in anchor["positives"]]

    alike = _best(_search_shards(index, anchors, shards, blocks, books, width, nearest, True), positives)
    chosen = alike.groupBy(F.col("anchor").alias("row")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
    chosen = stored(anchors.join(chosen, "row"), "anchors")
    unlike = _best(_search_shards(index, chosen, shards, blocks, books, width, windows, False), negatives)
    pairs = chosen.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"), F.posexplode("positives"))
    return (unlike.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            .join(pairs.withColumnRenamed("pos", "place"), ["anchor", "place"])
            .select("anchor_id", F.col("col.vec_id").alias("positive_id"), "rank", "negative_id",
                    F.col("col.score").alias("positive_score"), "negative_score"))
