"""Word hashes of whole Arrow text columns, computed with numpy.

Texts are handled as one run of UTF-8 bytes, so the cost per word is a few
vector operations and memory is bounded by the piece size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

SPACES = (0x20, *range(0x09, 0x0E))
# Byte classes: 0 separates words.  Plain words hold everything but whitespace;
# lexical tokens are runs of letters and digits, or runs of punctuation.
PLAIN = np.ones(256, np.uint8)
PLAIN[list(SPACES)] = 0
LEXICAL = np.full(256, 2, np.uint8)
LEXICAL[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
LEXICAL[list(range(0x21))] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256).astype(np.uint64)
# Sums modulo 2**64 alone are equal for some texts of a regular pattern, so each hash also
# holds two polynomials modulo this prime, for which no such patterns exist.
_PRIME = np.uint64(2**31 - 1)
_PRIME_BASES = (1_267_650_601, 1_848_219_357)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _modulo(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    for _ in range(2):
        x = (x & _PRIME) + (x >> np.uint64(31))
    return np.where(x >= _PRIME, x - _PRIME, x)


class _Powers:
    """Powers of a hash base and of its inverse, grown on demand; modulo the prime or 2**64."""

    def __init__(self, base: int, prime: bool):
        self.prime = prime
        self.steps = base, pow(base, -1, int(_PRIME) if prime else 1 << 64)
        self.powers = [np.ones(1, np.uint64)] * 2

    def get(self, n: int) -> list[np.ndarray]:
        """The first ``n`` powers of the base and of its inverse."""
        while len(self.powers[0]) < n:
            size = len(self.powers[0])
            for k, step in enumerate(self.steps):
                more = self.powers[k] * np.uint64(pow(step, size, int(_PRIME) if self.prime else 1 << 64))
                self.powers[k] = np.concatenate([self.powers[k], _modulo(more) if self.prime else more])
        return [p[:n] for p in self.powers]


_POWERS = (_Powers(_BASE, False), *(_Powers(base, True) for base in _PRIME_BASES))


class SpanHashes:
    """Hashes of any spans of some bytes, from running sums over them.

    ``quick`` ones leave out the polynomials modulo the prime; they serve where equal hashes of
    different spans cost time but change no result.
    """

    def __init__(self, data: np.ndarray, quick: bool = False):
        self.sums, self.down = [], []
        codes = _BYTE_CODES[data]
        for powers in _POWERS[:1] if quick else _POWERS:
            up, down = powers.get(len(data) + 1)
            terms = (codes & _PRIME if powers.prime else codes) * up[:len(data)]
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_modulo(terms) if powers.prime else terms, out=sums[1:])
            self.sums.append(sums)
            self.down.append(down)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of each span from ``start`` to ``end``."""
        whole, *rest = ((sums[end] - sums[start], down[start]) for sums, down in zip(self.sums, self.down))
        whole = whole[0] * whole[1]
        if rest:
            first, second = (_modulo(_modulo(sums) * down) for sums, down in rest)
            whole ^= mix(first << np.uint64(31) | second)
        return mix(whole)


class Words(NamedTuple):
    """Words of a piece: row of each, byte range, hash, and where each row's words begin.

    ``stems`` holds a hash of the first bytes of each word, for each length asked for.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    stems: tuple[np.ndarray, ...] = ()


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, row offsets), whole rows at a time."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[
        column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = PLAIN,
          stems: tuple[int, ...] = (), quick: bool = False) -> Words:
    """Words of all rows of a piece, A-Z lower-cased for the hash (``quick``: see SpanHashes)."""
    n, rows = len(data), len(offsets) - 1
    kind = classes[data]
    edge = np.ones(n + 1, bool)
    if n:
        edge[1:n] = kind[1:] != kind[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    start, end = bounds[:-1], bounds[1:]
    real = kind[start] > 0 if n else np.zeros(len(start), bool)
    start, end = start[real], end[real]
    spans = SpanHashes(LOWER[data], quick)
    hashed = spans.of(start, end)
    first = np.searchsorted(start, offsets)
    heads = tuple(mix(spans.of(start, np.minimum(end, start + k)) + np.uint64(k)) for k in stems)
    return Words(np.repeat(np.arange(rows), np.diff(first)), start, end, hashed, first, heads)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span."""
    return SpanHashes(data).of(start, end)


def gram_hashes(data: np.ndarray, size: int, quick: bool = False) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, as far as they fit."""
    fits = max(len(data) - size + 1, 0)
    return SpanHashes(data, quick).of(slice(0, fits), slice(size, size + fits))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each run of ``size`` words; a shorter row is one shingle."""
    n, counts = len(found.hash), np.diff(found.first)
    padded = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    factors = [np.uint64(pow(0xD1342543DE82EF95, i + 1, 1 << 64)) for i in range(size)]
    left = np.repeat(found.first[1:], counts) - np.arange(n)
    total = np.full(n, size, np.uint64)
    for i, factor in enumerate(factors):
        total += padded[i:i + n] * factor
    short = found.first[:-1][(counts > 0) & (counts < size)]
    total[short] = left[short]
    for i, factor in enumerate(factors):
        inside = short[left[short] > i]
        total[inside] += found.hash[inside + i] * factor
    keep = left >= size
    keep[short] = True
    return found.row[keep], mix(total[keep])
