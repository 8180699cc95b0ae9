"""Toxicity by the nearest labelled examples under TF-IDF cosine.

All terms of a text count, each more the closer it goes with the label.  The examples
stand in an inverted index cut into blocks.  The largest weight of each term in each
block bounds the cosine any example of the block can reach, so most blocks are passed
over while the nearest examples found are exact.  How the votes of near examples turn
into chances is learned from the examples' votes on each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import tokens
from shelfwatch.llm.quality import fit_line
from shelfwatch.llm.samples import labelled_sample

# Labelled documents of each class that the index holds at most.
SAMPLE_ROWS = 2000
# Terms weigh by the square of x / (x + CHANCE), x being their chi-squared against the label, and
# LEAST_TIE more, so that terms without a tie, or that no example has, count a little too.
CHANCE, LEAST_TIE = 10.0, 0.01
BLOCK, NEAREST = 128, 15
# Blocks that are read first, to learn how near the others must be.
FIRST_BLOCKS = 2
# Terms that more than this share of the examples has stand in a matrix, not in postings.
COMMON_TERM = 0.1
# Rows of texts whose common terms are multiplied together.
ROWS = 256
# Besides whole words, their first bytes are terms: inflected forms then count together.
STEMS = (4, 6)


class ToxicityIndex(NamedTuple):
    """Terms of the examples by place, and the examples in an order that puts similar ones together.

    ``terms`` ascend, ``buckets`` leads to them by their first bits, and ``weights`` goes with them;
    ``unknown`` is the weight of any other term.  ``common`` gives a common term's row in ``matrix``,
    which holds its share of each example's vector, and is -1 for other terms.  For these, ``tops``
    are the blocks of examples that have the term, from ``top_starts``, with the largest share there
    and the start of the block's postings.  ``votes`` weighs each example so that the classes count
    as in all labels, ``prior`` is the share of toxic ones, and ``slope`` and ``offset`` turn votes
    into chances.
    """

    terms: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    unknown: float
    common: np.ndarray
    matrix: np.ndarray
    top_starts: np.ndarray
    top_blocks: np.ndarray
    top_shares: np.ndarray
    posting_starts: np.ndarray
    examples: np.ndarray
    shares: np.ndarray
    doc_ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray
    prior: float
    slope: float = 1.0
    offset: float = 0.0


BUCKET_BITS = 20


def _buckets(terms: np.ndarray) -> np.ndarray:
    """Where the ascending terms of each leading bit pattern begin."""
    edges = np.arange(1 << BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
    return np.append(np.searchsorted(terms, edges), len(terms)).astype(np.int32)


def _places(terms: np.ndarray, buckets: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted term, or -1."""
    bucket = (wanted >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    at, end = buckets[bucket], buckets[bucket + 1]
    found = np.full(len(wanted), -1, np.int32)
    left = np.flatnonzero(at < end)
    while len(left):
        hit = terms[at[left]] == wanted[left]
        found[left[hit]] = at[left[hit]]
        at[left] += 1
        left = left[~hit & (at[left] < end[left])]
    return found


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of every word and stem of a piece."""
    found = tokens.words(data, offsets, tokens.LEXICAL, STEMS, quick=True)
    return np.tile(found.row, 1 + len(STEMS)), np.concatenate([found.hash, *found.stems])


def _counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, int]]:
    """(first row, row, term, count, rows) of each piece."""
    for first, data, offsets in tokens.pieces(column):
        row, term = _terms(data, offsets)
        # A piece has fewer than 2**20 rows, so row and most of the hash fit into one number.
        key = (row.astype(np.uint64) << np.uint64(44)) | (term >> np.uint64(20))
        order = np.argsort(key)
        key = key[order]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        row, term = row[order], term[order]
        yield first, row[start], term[start], np.diff(start, append=len(row)), len(offsets) - 1


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, row, term, count, rows in _counts(batch.column(2)):
            cuts = pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, rows), batch.column(1).slice(first, rows),
                 pa.ListArray.from_arrays(cuts, pa.array(term.view(np.int64))),
                 pa.ListArray.from_arrays(cuts, pa.array(count))],
                names=["doc_id", "label", "terms", "counts"])


def _document_frequencies(docs: DataFrame, text: str, terms: np.ndarray) -> np.ndarray:
    """In how many of all documents each term occurs, and their number in the last place."""
    held = docs.sparkSession.sparkContext.broadcast((terms, _buckets(terms)))

    def count(batches):
        total = np.zeros(len(held.value[0]) + 1, np.int64)
        for batch in batches:
            for _, _, term, _, rows in _counts(batch.column(0)):
                place = _places(*held.value, term)
                total[:-1] += np.bincount(place[place >= 0], minlength=len(total) - 1)
                total[-1] += rows
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["place", "docs"])

    found = (docs.select(text).mapInArrow(count, "place bigint, docs bigint")
             .groupBy("place").agg(F.sum("docs").alias("docs")).toArrow())
    total = np.zeros(len(terms) + 1)
    total[found["place"].to_numpy()] = found["docs"].to_numpy()
    return total


def _ties(place: np.ndarray, toxic: np.ndarray, terms: int, n1: float, n: int) -> np.ndarray:
    """How closely the presence of each term goes with the label, from LEAST_TIE to about 1."""
    present = np.bincount(place, minlength=terms).astype(float)
    expected = present * n1 / n
    chi = ((np.bincount(place, toxic, terms) - expected) ** 2 * n * n
           / np.maximum(present * (n - present) * n1 * (n - n1) / n, 1e-9))
    return (chi / (chi + CHANCE)) ** 2 + LEAST_TIE


def _chances(vote: float, slope: float, offset: float) -> float:
    vote = min(max(vote, 1e-4), 1 - 1e-4)
    return 1 / (1 + math.exp(-min(max(slope * math.log(vote / (1 - vote)) + offset, -30), 30)))


def build_index(docs: DataFrame, labels: DataFrame, text: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> ToxicityIndex:
    """Index at most ``sample_rows`` labelled documents of each class, with all their terms.

    ``labels`` has doc_id and label; label 1 is toxic.  Inverse document frequencies count
    all of ``docs``.  With a class missing, the index is empty and every text gets the share
    of label 1 (a half without any labels).
    """
    counts = {r.label: r["count"] for r in labels.where("label IN (0, 1)").groupBy("label").count().collect()}
    prior = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    sample = (labelled_sample(docs, labels, sample_rows, text)
              .mapInArrow(_example_terms, "doc_id bigint, label int, terms array<bigint>, counts array<bigint>")
              .toArrow().sort_by("doc_id"))
    label, doc_ids = np.array(sample["label"].to_pylist(), float), np.array(sample["doc_id"].to_pylist(), np.int64)
    lengths = [len(t) for t in sample["terms"]]
    if len(set(label)) < 2 or not sum(lengths):
        none, start = np.zeros(0, np.int64), np.zeros(1, np.int64)
        terms = np.zeros(0, np.uint64)
        return ToxicityIndex(terms, _buckets(terms), none, 1.0, none, np.zeros((0, 0)), start, none, none, start,
                             none, none, none, none, none, prior)
    example = np.repeat(np.arange(len(label)), lengths)
    flat = [np.concatenate([t.values.to_numpy() for t in sample[c]]) for c in ("terms", "counts")]
    terms, place = np.unique(flat[0].view(np.uint64), return_inverse=True)
    frequency = _document_frequencies(docs, text, terms)
    ties = _ties(place, label[example], len(terms), label.sum(), len(label))
    weights = (np.log((frequency[-1] + 1) / (frequency[:-1] + 1)) + 0.1) * ties
    share = (1 + np.log(flat[1])) * weights[place]
    share /= np.sqrt(np.bincount(example, share ** 2, len(label)))[example]
    # Examples led by the same term are similar, and come to stand in the same blocks.
    by_share = np.lexsort((share, example))
    leading = np.full(len(label), -1)
    leading[example[by_share]] = place[by_share]
    order = np.lexsort((doc_ids, leading, label))
    example = np.argsort(order)[example]
    toxic, doc_ids = label[order], doc_ids[order]
    often = np.bincount(place, minlength=len(terms)) > COMMON_TERM * len(label)
    common = np.where(often, np.cumsum(often) - 1, -1)
    matrix = np.zeros((often.sum(), len(label)), np.float32)
    matrix[common[place[often[place]]], example[often[place]]] = share[often[place]]
    by_place = np.lexsort((example, place))
    by_place = by_place[~often[place[by_place]]]
    at, of, posted = place[by_place], example[by_place], share[by_place].astype(np.float32)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(of // BLOCK, prepend=-1) != 0))
    index = ToxicityIndex(
        terms, _buckets(terms), weights, (np.log(frequency[-1] + 1) + 0.1) * LEAST_TIE, common, matrix,
        np.searchsorted(at[new], np.arange(len(terms) + 1)), of[new] // BLOCK,
        np.maximum.reduceat(posted, new) if len(new) else posted, np.append(new, len(at)),
        of, posted, doc_ids, toxic,
        np.where(toxic > 0, prior / label.mean(), (1 - prior) / (1 - label.mean())), prior)
    by_row = np.lexsort((place, example))
    own = [_vote(index, *found) for found in nearest(
        index, example[by_row], place[by_row], share[by_row], len(label), apart=True)]
    clipped = np.clip(own, 1e-4, 1 - 1e-4)
    slope, offset = fit_line(np.log(clipped / (1 - clipped)), toxic, index.votes)
    return index._replace(slope=slope, offset=offset)


def _runs(starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from ``starts[i]`` to ``starts[i + 1]`` for each wanted i, and the length of each run."""
    size = starts[wanted + 1] - starts[wanted]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[wanted] - ends + size, size), size


def nearest(index: ToxicityIndex, row: np.ndarray, place: np.ndarray, share: np.ndarray, rows: int,
            k: int = NEAREST, apart: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the ``k`` examples of largest cosine and the cosines; ties go by doc_id.

    Text ``row`` has the known terms ``place`` with their ``share`` of its vector, in the order of rows.
    Examples that share no term with it are left out.  With ``apart``, the texts are the examples
    themselves, and none is near itself.
    """
    cuts = np.searchsorted(row, np.arange(rows + 1))
    for first in range(0, rows, ROWS):
        last = min(first + ROWS, rows)
        of = np.arange(cuts[first], cuts[last])
        often = of[index.common[place[of]] >= 0]
        texts = np.zeros((last - first, len(index.matrix)), np.float32)
        texts[row[often] - first, index.common[place[often]]] = share[often]
        for i, near in zip(range(first, last), texts @ index.matrix):
            if apart:
                near[i] = -2
            yield _nearest(index, near, place[cuts[i]:cuts[i + 1]], share[cuts[i]:cuts[i + 1]], k)


def _nearest(index: ToxicityIndex, near: np.ndarray, place: np.ndarray, share: np.ndarray,
             k: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest examples of one text, given what common terms add to the cosine of each (``near``).

    The first blocks show how near the k-th example is at least; of the others only those are read
    whose bound reaches that.
    """
    tops, size = _runs(index.top_starts, place)
    share = np.repeat(share.astype(np.float32), size)
    block = index.top_blocks[tops]
    starts = np.arange(0, len(near), BLOCK)
    bound = np.maximum.reduceat(near, starts) + np.bincount(block, share * index.top_shares[tops], len(starts))
    unread, least = np.ones(len(starts), bool), 0.0
    found, cosine = np.zeros(0, np.int64), np.zeros(0)
    for chosen in (np.argsort(-bound, kind="stable")[:FIRST_BLOCKS], slice(None)):
        read = np.zeros(len(starts), bool)
        read[chosen] = True
        # Cosines are compared to five places.
        read &= unread & (bound >= max(least - 2e-5, 1e-9))
        unread &= ~read
        here = read[block]
        postings, size = _runs(index.posting_starts, tops[here])
        rare = np.bincount(index.examples[postings], np.repeat(share[here], size) * index.shares[postings], len(near))
        some = np.flatnonzero(np.repeat(read, BLOCK)[:len(near)])
        total = (near[some] + rare[some]).round(5)
        found = np.concatenate([found, some[total > 0]])
        cosine = np.concatenate([cosine, total[total > 0]])
        if len(cosine) > k:
            close = cosine >= np.partition(cosine, -k)[-k]
            found, cosine = found[close], cosine[close]
        best = np.lexsort((index.doc_ids[found], -cosine))[:k]
        found, cosine = found[best], cosine[best]
        least = cosine[-1] if len(cosine) == k else 0.0
    return found, cosine


def _vote(index: ToxicityIndex, found: np.ndarray, cosine: np.ndarray) -> float:
    """Near examples count by their cosine, and the share of toxic ones by what is left."""
    vote = cosine * index.votes[found]
    rest = max(1.0 - cosine.max(initial=0.0), 0.01)
    return float((vote @ index.toxic[found] + rest * index.prior) / (vote.sum() + rest))


def _score(column: pa.Array, index: ToxicityIndex) -> tuple[list[float], list[list[int]]]:
    scores, evidence = [], []
    for _, row, term, count, rows in _counts(column):
        if not len(index.terms):
            scores += [index.prior] * rows
            evidence += [[]] * rows
            continue
        place = _places(index.terms, index.buckets, term)
        known = place >= 0
        share = (1 + np.log(count)) * np.where(known, index.weights[place], index.unknown)
        share /= np.maximum(np.sqrt(np.bincount(row, share ** 2, rows)), 1e-12)[row]
        for found, cosine in nearest(index, row[known], place[known], share[known], rows):
            scores.append(_chances(_vote(index, found, cosine), index.slope, index.offset))
            evidence.append(index.doc_ids[found].tolist())
    return scores, evidence


def score_toxicity(docs: DataFrame, index: ToxicityIndex, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a text is toxic, and ``evidence``.

    The evidence lists the doc_ids of the nearest labelled examples, nearest first; a text
    that shares no term with any has none.  Whole texts are scored; null counts as
    empty.  Columns with these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(tuple(index))
    kind = pa.struct([("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<score:double,evidence:array<bigint>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, evidence = _score(texts, ToxicityIndex(*held.value))
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], fields=list(kind))

    return (docs.withColumn("_judged", judge(F.col(text))).withColumn("score", F.col("_judged.score"))
            .withColumn("evidence", F.col("_judged.evidence")).drop("_judged"))
