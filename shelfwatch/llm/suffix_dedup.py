"""Removes passages that repeat anywhere earlier in a corpus.

Every string of LENGTH bytes has an anchor, its smallest k-gram by hash, and equal
strings have equal anchors.  Strings whose anchor occurs once cannot repeat.  The rest is
sent, packed into stretches that share an anchor, to shards where all stretches of an
anchor meet.  There equal stretches are settled at once, and a suffix array of the others
finds the equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import tokens

LENGTH, GRAM = 100, 24
WINDOW = LENGTH - GRAM + 1
# Bits of the table of repeated anchors that every task holds (8 MB).  A fuller table lets more
# strings through to the shards, with the same result.
TABLE_BITS = 1 << 26
# Bytes of stretches per shard; memory is up to 100 times that.
SHARD_BYTES = 4 << 20
PLACE = np.uint64((1 << 31) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all strings of LENGTH bytes within rows, the place and hash of each one's anchor."""
    n = len(data) - GRAM + 1
    lengths = np.diff(offsets)
    room = np.maximum(lengths - LENGTH + 1, 0)
    start = np.arange(room.sum()) + np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(room)[:-1]]), room)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    # Different k-grams with one hash only bring more strings together, which are then compared.
    hashed = tokens.gram_hashes(data, GRAM, quick=True)
    # Order by hash, then by place: the leftmost of equal k-grams counts, in every copy alike.
    least = (hashed & ~PLACE) | np.arange(n, dtype=np.uint64)
    span = 1
    while span * 2 <= WINDOW:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n - WINDOW + 1], least[WINDOW - span:])
    place = (least[start] & PLACE).astype(np.int64)
    return start, place, hashed[place]


def _anchor_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in tokens.pieces(batch.column(0)):
            _, place, hashed = anchors(data, offsets)
            once = np.flatnonzero(np.diff(place, prepend=-1))
            found, count = np.unique(hashed[once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)],
                                             names=["anchor", "n"])


def repeated_anchors(docs: DataFrame, text: str) -> np.ndarray:
    """Bit table of the anchors that occur more than once."""
    place = F.pmod("anchor", F.lit(TABLE_BITS))
    found = (docs.select(text).mapInArrow(_anchor_counts, "anchor bigint, n bigint")
             .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
             .select(F.shiftright(place, 6).alias("word"), place.alias("place"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits"))
             .toArrow())
    table = np.zeros(TABLE_BITS // 64, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _gather(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given parts of ``data`` side by side, and where each begins."""
    cuts = np.concatenate([[0], np.cumsum(size)])
    return data[np.arange(cuts[-1]) + np.repeat(begin - cuts[:-1], size)], cuts


def _stretches(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of neighbouring strings with one repeated anchor: anchor, document, start, bytes."""
    for batch in batches:
        for first, data, offsets in tokens.pieces(batch.column(2)):
            start, place, hashed = anchors(data, offsets)
            at = hashed & np.uint64(TABLE_BITS - 1)
            often = (table[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) > 0
            start, place, hashed = start[often], place[often], hashed[often]
            if not len(start):
                continue
            # Periodic text meets the same anchor again and again; it stays in one stretch.
            new = np.append(True, hashed[1:] != hashed[:-1]) | (np.diff(start, prepend=-1) != 1)
            head = np.flatnonzero(new)
            tail = np.append(head[1:], len(start)) - 1
            begin, end = start[head], start[tail] + LENGTH
            row = np.searchsorted(offsets, begin, "right") - 1
            size = end - begin
            taken, cuts = _gather(data, begin, size)
            rows = pa.array(first + row)
            yield pa.RecordBatch.from_arrays([
                pa.array(hashed[head].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                pa.array((begin - offsets[row]).astype(np.int32)), pa.array(place[head] != place[tail]),
                pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(cuts.astype(np.int32)),
                                                               pa.py_buffer(taken)])],
                names=["anchor", "doc", "version", "start", "loops", "bytes"])


def prefix_ranks(data: np.ndarray, depth: int = 64) -> np.ndarray:
    """Rank of each suffix by its first ``depth`` bytes; equal beginnings share a rank.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by 2h with the ranks h places
    on, and groups of one suffix are settled.  Zeros stand beyond the end.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    rank, open_, h = np.zeros(n + depth, np.int64), np.arange(n), 8
    base = np.zeros(n, np.int64)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        new = np.ones(len(order), bool)
        new[1:] = ordered[1:] != ordered[:-1]
        # A group's rank is the place of its first suffix; ``base`` is where the open groups began.
        first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        spot = base if h == 8 else np.sort(rank[open_])
        if h == 8:
            rank[open_[order]] = first + 1
        else:
            group_start = np.ones(len(order), bool)
            group_start[1:] = spot[1:] != spot[:-1]
            group_first = np.maximum.accumulate(np.where(group_start, np.arange(len(order)), 0))
            rank[open_[order]] = spot + first - group_first
        if h == depth:
            return rank
        alone = new & np.append(new[1:], True)
        open_ = np.sort(open_[order[~alone]])
        key = (rank[open_].astype(np.uint64) << np.uint64(32)) | rank[open_ + h].astype(np.uint64)
        h *= 2
        if not len(open_):
            return rank


def _repeats(data: np.ndarray, size: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of a shard occur earlier.

    ``data`` holds stretches of the given sizes, those of an anchor in the order of the corpus.
    ``seen`` holds the sorted hashes of the strings of an anchor begun in earlier shards.  Returns the
    starts of all strings, whether each is a repeat, and their hashes.
    """
    room = size - LENGTH + 1
    ends = np.cumsum(size)
    start = np.arange(room.sum()) + np.repeat(ends - size - (np.cumsum(room) - room), room)
    rank = prefix_ranks(data)
    # 64 equal bytes, and 64 more from 36 bytes on, are a common prefix of 100.
    key = (rank[start].astype(np.uint64) << np.uint64(32)) | rank[start + LENGTH - 64].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    repeat = np.zeros(len(start), bool)
    repeat[order[1:]] = key[order[1:]] == key[order[:-1]]
    hashed = tokens.gram_hashes(data, LENGTH)[start]
    if len(seen):
        found = np.minimum(np.searchsorted(seen, hashed), len(seen) - 1)
        repeat |= seen[found] == hashed
    return start, repeat, hashed


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings, from stretches sorted by anchor and place in the corpus."""
    waiting, held = [], 0
    seen, open_anchor = np.zeros(0, np.uint64), None

    def solve(table: pa.Table) -> pa.RecordBatch:
        nonlocal seen, open_anchor
        anchor, doc, version, begin, loops = (
            table[c].to_numpy() for c in ("anchor", "doc", "version", "start", "loops"))
        column = table["bytes"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        (_, data, offsets), = tokens.pieces(column, 1 << 40)
        size, content = np.diff(offsets), tokens.span_hashes(data, offsets[:-1], offsets[1:])
        # Of equal stretches all but the first are repeats throughout.  A stretch holds no string twice
        # unless it loops, so an anchor with one stretch left needs no suffix array.
        order = np.lexsort((content, anchor))
        new = np.ones(len(order), bool)
        new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
        copies, single = order[~new], order[new]
        of_anchor = anchor[single]
        alone = np.append(True, of_anchor[1:] != of_anchor[:-1]) & np.append(of_anchor[1:] != of_anchor[:-1], True)
        spans_shards = (of_anchor == open_anchor) | (of_anchor == anchor[-1])
        work = np.sort(single[~alone | loops[single] | spans_shards])
        taken, cuts = _gather(data, offsets[work], size[work])
        start, repeat, hashed = _repeats(taken, size[work],
                                         seen if anchor[0] == open_anchor else np.zeros(0, np.uint64))
        of = np.repeat(np.arange(len(work)), size[work] - LENGTH + 1)
        # Only the last anchor can go on in the next shard.
        last = np.unique(hashed[anchor[work][of] == anchor[-1]])
        seen = np.union1d(seen, last) if anchor[-1] == open_anchor else last
        open_anchor = anchor[-1]
        start, of = start[repeat], of[repeat]
        head = np.flatnonzero((np.diff(start, prepend=-2) != 1) | (np.diff(of, prepend=-1) != 0))
        tail = np.append(head[1:], len(start))[:len(head)] - 1
        row = np.concatenate([work[of[head]], copies])
        left = np.concatenate([start[head] - cuts[of[head]], np.zeros(len(copies), np.int64)]) + begin[row]
        right = np.concatenate([start[tail] - cuts[of[head]] + LENGTH, size[copies]]) + begin[row]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[row]), pa.array(version[row]), pa.array(left.astype(np.int32)),
             pa.array(right.astype(np.int32))], names=["doc", "version", "start", "end"])

    previous = None
    for batch in batches:
        # A row that repeats doc_id and text sends the same stretches again; one of each counts.
        where = np.stack([batch.column(i).to_numpy() for i in range(4)])
        same = np.append((previous == where[:, 0]).all() if previous is not None and len(batch) else False,
                         (where[:, 1:] == where[:, :-1]).all(axis=0))[:len(batch)]
        previous = where[:, -1] if len(batch) else previous
        rest = batch.filter(pa.array(~same))
        ends = np.cumsum(pc.binary_length(rest.column(5)).to_numpy().astype(np.int64))
        at = 0
        while at < len(rest):
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + SHARD_BYTES - held, "right")))
            waiting.append(rest.slice(at, upto - at))
            held, at = held + ends[upto - 1] - done, upto
            if held >= SHARD_BYTES or at < len(rest):
                yield solve(pa.Table.from_batches(waiting))
                waiting, held = [], 0
    if held:
        yield solve(pa.Table.from_batches(waiting))


def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """What is left of each text, and its removed spans."""
    kept, spans = [], []
    for text, found in zip(texts, runs):
        data, merged = text.as_buffer().to_pybytes() if text.is_valid else b"", []
        for start, end in sorted((r["start"], r["end"]) for r in found.as_py() or []):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        cuts = [0, *(x for span in merged for x in span), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
        spans.append([{"start": a, "end": b} for a, b in merged])
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
        names=["kept", "removed"])


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut from each text the bytes covered by a LENGTH-byte string that also starts earlier.

    Earlier means in a document of smaller doc_id, or further left in the same one; strings are judged
    on the input.  Returns, per input row: doc_id, n_bytes, kept (the UTF-8 bytes left; cuts may
    part a character) and removed (maximal spans, in bytes).  Null texts count as empty.  A
    null doc_id comes first.  Rows that repeat doc_id and text are one document and end alike.
    Other columns are ignored.
    """
    known = docs.select("doc_id", text, F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("doc"),
                        F.xxhash64(text).alias("version"))
    table = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, text))
    runs = (known.select("doc", "version", text)
            .mapInArrow(lambda it: _stretches(it, table.value),
                        "anchor bigint, doc bigint, version bigint, start int, loops boolean, bytes binary")
            .repartition("anchor").sortWithinPartitions("anchor", "doc", "version", "start")
            .mapInArrow(_shards, "doc bigint, version bigint, start int, end int")
            .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
            .agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    cut = F.arrow_udf(_cut, "struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    return (known.join(runs, (F.col("doc") == F.col("_doc")) & (F.col("version") == F.col("_version")), "left")
            .withColumn("_cut", cut(F.col(text), F.col("runs")))
            .select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                    "_cut.kept", "_cut.removed"))
