"""Byte-pair encoding and decoding of whole text columns.

All distinct words of a piece of text are merged together: an index holds, for
each pair of tokens, every place where it occurs.  The pairs present are merged
in the order of the vocabulary, each at all of its places at once, and only the
pairs around a merge are looked up anew.  One pass thus serves every word, and a
single word of any length takes no longer than many short ones.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Contractions, words, numbers, other signs, and blanks not followed by a word.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Words are looked at in pieces of this many characters, and remembered up to this number.
PIECE_CHARS = 1 << 21
KNOWN_WORDS = 1 << 18
NO_TOKEN = -1


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Tokens and merges of a byte-level tokenizer file.

    Raises ValueError for files with other features: normalisers, dropped merges, or added
    tokens that take blanks with them.
    """

    def __init__(self, source: str):
        file = json.loads(source)
        model, splitter = file["model"], file["pre_tokenizer"] or {}
        added = file["added_tokens"]
        if (model["type"] != "BPE" or file["normalizer"] or splitter.get("type") != "ByteLevel"
                or splitter["add_prefix_space"] or not splitter["use_regex"] or model["dropout"]
                or model["ignore_merges"] or model["continuing_subword_prefix"] or model["end_of_word_suffix"]
                or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)):
            raise ValueError("only plain byte-level BPE files are supported")
        self.splitter = Tokenizer.from_str(source).pre_tokenizer
        ids, signs = model["vocab"], byte_signs()
        self.added = {t["content"]: t["id"] for t in added}
        self.specials = regex.compile("|".join(
            regex.escape(t) for t in sorted(self.added, key=len, reverse=True))) if added else None
        self.texts = [b""] * (max([*ids.values(), *self.added.values()]) + 1)
        for token, i in ids.items():
            self.texts[i] = bytes(signs[c] for c in token)
        for token, i in self.added.items():
            self.texts[i] = token.encode()
        self.of_byte = np.array([ids[sign] for sign, _ in sorted(signs.items(), key=lambda s: s[1])], np.int32)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.left, self.right, self.merged = (np.array([ids[t] for t in side], np.int64) for side in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        # Merging by rank at all places at once is right if no merge makes a token of an earlier one.
        made = np.full(len(self.texts), -1)
        made[self.merged] = np.arange(len(pairs))
        if len(set(self.merged)) < len(pairs) or (np.maximum(made[self.left], made[self.right])
                                                  >= np.arange(len(pairs))).any():
            raise ValueError("merges must be listed after those that make their parts")
        self.keys = self.left * len(self.texts) + self.right
        self.order = np.argsort(self.keys)
        self.keys = self.keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, or NO_TOKEN."""
        wanted = left.astype(np.int64) * len(self.texts) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = (left >= 0) & (right >= 0) & (self.keys[at] == wanted) if len(self.keys) else wanted < wanted
        return np.where(found, self.order[at], NO_TOKEN) if len(self.keys) else np.full(len(wanted), NO_TOKEN)


class _PairIndex:
    """Places of each mergeable pair, by rank; the lowest rank comes first."""

    def __init__(self):
        self.places: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        real = ranks >= 0
        ranks, places = ranks[real], places[real]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, where in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(places, cuts)):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.active, rank)
            self.places[rank].append(where)

    def pop(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        where = self.places.pop(rank)
        return rank, np.unique(np.concatenate(where)) if len(where) > 1 else where[0]


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> list[bytes]:
    """Token ids of each word, as little-endian unsigned 32-bit integers."""
    data = np.frombuffer(b"".join(words), np.uint8)
    n = len(data)
    ends = np.cumsum([len(w) for w in words])
    # Place n stands for "no neighbour"; it never holds a token.
    token = np.append(vocabulary.of_byte[data], np.int32(NO_TOKEN))
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    after[ends[ends > 0] - 1] = after[n] = n
    before[np.concatenate([[0], ends[:-1]]).astype(np.int64)] = n
    before[n] = n
    index = _PairIndex()
    for start in range(0, n, PIECE_CHARS // 4):
        places = np.arange(start, min(n, start + PIECE_CHARS // 4), dtype=np.int32)
        index.add(vocabulary.ranks(token[places], token[after[places]]), places)
    while index.active:
        rank, places = index.pop()
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        places = places[(token[places] == left) & (token[after[places]] == right)]
        if left == right and len(places) > 1:
            # In a run of equal tokens every second place starts a pair, from the left.
            start = np.concatenate([[True], after[places[:-1]] != places[1:]])
            number = np.arange(len(places))
            places = places[(number - np.maximum.accumulate(np.where(start, number, 0))) % 2 == 0]
        gone = after[places]
        token[places], token[gone] = vocabulary.merged[rank], NO_TOKEN
        after[places] = after[gone]
        before[after[places]] = places
        before[n] = n
        earlier = before[places]
        index.add(vocabulary.ranks(np.concatenate([token[earlier], token[places]]),
                                   np.concatenate([token[places], token[after[places]]])),
                  np.concatenate([earlier, places]))
    left = token[:n] >= 0
    ids = token[:n][left].astype("<u4").tobytes()
    cuts = [0, *(4 * np.concatenate([[0], np.cumsum(left)])[ends]).tolist()]
    return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class Encoder:
    """Encodes texts, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.usual: set[str] = set()
        self.unusual: set[str] = set()

    def _is_usual(self, text: str) -> bool:
        """Whether WORDS cuts a text as the tokenizer does, whose Unicode tables may be older."""
        if text.isascii():
            return True
        signs = set(text)
        for c in signs - self.usual - self.unusual:
            probe = f"a{c}1 {c}."
            same = [s for _, s in self.vocabulary.splitter.pre_tokenize_str(probe)] == [
                m.span() for m in WORDS.finditer(probe)]
            (self.usual if same else self.unusual).add(c)
        return self.unusual.isdisjoint(signs)

    def _words(self, text: str) -> Iterator[list[str]]:
        if not self._is_usual(text):
            yield [text[a:b] for _, (a, b) in self.vocabulary.splitter.pre_tokenize_str(text)]
        elif len(text) <= PIECE_CHARS:
            yield WORDS.findall(text)
        else:
            found = (m[0] for m in WORDS.finditer(text))
            while some := list(islice(found, PIECE_CHARS // 4)):
                yield some

    def _pieces(self, texts: Iterable[str]) -> Iterator[tuple[int, list[str] | bytes]]:
        """(text number, its words or the id of an added token), in order."""
        for i, text in enumerate(texts):
            at = 0
            for m in self.vocabulary.specials.finditer(text) if self.vocabulary.specials else ():
                yield from ((i, words) for words in self._words(text[at:m.start()]))
                yield i, self.vocabulary.added[m[0]].to_bytes(4, "little")
                at = m.end()
            yield from ((i, words) for words in self._words(text[at:] if at else text))

    def encode(self, texts: Iterable[str], count: int) -> list[bytes]:
        """Ids of each of ``count`` texts, as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = [[] for _ in range(count)]
        waiting, size = [], 0
        for i, piece in self._pieces(texts):
            waiting.append((i, piece))
            size += len(piece)
            if size >= PIECE_CHARS // 4:
                self._finish(waiting, out)
                waiting, size = [], 0
        self._finish(waiting, out)
        return [b"".join(parts) for parts in out]

    def _finish(self, pieces: list[tuple[int, list[str] | bytes]], out: list[list[bytes]]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = set().union(*(p for _, p in pieces if isinstance(p, list))) - self.known.keys()
        if new:
            words = list(new)
            self.known.update(zip(words, merge_words([w.encode() for w in words], self.vocabulary)))
        for i, piece in pieces:
            out[i].append(b"".join(map(self.known.__getitem__, piece)) if isinstance(piece, list) else piece)


def read_vocabulary(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _slices(batches: Iterator[pa.Array], rows: int = 1000) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that fewer results wait in memory."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, len(batch), rows))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the column ``tokens``: the ids of each text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is the content of a tokenizer file.  Whole texts are encoded; null counts as
    empty and gives no ids.  The strings of added tokens in a text become those tokens.  A column
    already named ``tokens`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(held.value))
        for batch in _slices(batches):
            yield pa.array(encoder.encode((t.as_py() or "" for t in batch), len(batch)), pa.binary())

    return docs.withColumn(tokens, packed(F.col(text)))


def decode(tokenized: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the text of packed token ids.

    Bytes that are no UTF-8 become U+FFFD, as when ids were cut within a character.  Null gives
    null, and ids beyond the vocabulary raise IndexError.
    """
    held = tokenized.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = Vocabulary(held.value).texts
        for batch in _slices(batches):
            yield pa.array([None if not ids.is_valid else b"".join(
                map(texts.__getitem__, np.frombuffer(ids.as_buffer(), "<u4").tolist())).decode("utf-8", "replace")
                for ids in batch], pa.string())

    return tokenized.withColumn(text, joined(F.col(tokens)))


def token_count(tokens: str | Column = "tokens") -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(tokens) / 4).cast("long")
