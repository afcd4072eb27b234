"""Words and word shingles of whole Arrow columns, computed with numpy.

A word is a run of ASCII digits, ASCII letters (compared in lower case) and
characters beyond ASCII. In UTF-8 the latter are exactly the bytes from 0x80,
so the scan works on bytes and never decodes a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text and rows taken at once; temporary arrays need some 50 times the bytes.
BLOCK_BYTES = 2**22
BLOCK_ROWS = 2**13

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[ord("0") : ord("9") + 1] = IS_WORD[ord("a") : ord("z") + 1] = IS_WORD[128:] = True
#: Words as white space (space and U+0009 to U+000D) separates them.
IS_SOLID = np.ones(256, dtype=bool)
IS_SOLID[[32, *range(9, 14)]] = False

# Rolling hash modulo 2**64: a random value per byte, times a power of an odd base.
_BYTE_VALUE = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _powers_to(base: int, bits: int) -> np.ndarray:
    factors = np.full(2**bits, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    return _powers_to(base, n.bit_length())[:n]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with a bounded number of rows and, but for single long texts, of bytes."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = int(np.searchsorted(ends, before + size, side="right"))
            end = min(max(end, start + 1), start + BLOCK_ROWS)
            yield batch.slice(start, end - start)
            start = end


class Words:
    """The words of a string column: ``doc`` (row), ``start`` and ``end`` (bytes in ``data``) of each.

    ``is_word`` says for each byte, in lower case, whether it belongs to a word.
    """

    def __init__(self, texts: pa.Array, is_word: np.ndarray = IS_WORD):
        texts = pc.fill_null(texts, "")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        raw = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
        self.rows = len(texts)
        self.data = LOWER[raw[offsets[0] : offsets[-1]]]
        self.offsets = (offsets - offsets[0]).astype(np.int64)
        inside = is_word[self.data]
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        full = self.offsets[:-1] < self.offsets[1:]
        before[self.offsets[:-1][full]] = False
        after[self.offsets[1:][full] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.doc = np.searchsorted(self.offsets, self.start, side="right") - 1
        self.count = np.bincount(self.doc, minlength=self.rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word. Long texts are hashed in pieces that end between words, to bound memory."""
        found, first = np.empty(len(self.start), np.uint64), 0
        while first < len(found):
            base = self.start[first]
            last = max(first + 1, int(np.searchsorted(self.end, base + BLOCK_BYTES, side="right")))
            start, end = self.start[first:last] - base, self.end[first:last] - base
            sums = np.zeros(end[-1] + 1, np.uint64)
            np.cumsum(_BYTE_VALUE[self.data[base : base + end[-1]]] * _powers(_BASE, int(end[-1])), out=sums[1:])
            found[first:last] = (sums[end] - sums[start]) * _powers(_BASE_INVERSE, int(end[-1]))[start]
            first = last
        return mix(found)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, 64-bit hash) of every run of ``size`` words; a text of fewer words, but not none, is one shingle."""
        words, n = self.hashes(), len(self.start)
        first = np.cumsum(self.count) - self.count
        docs, found = [], []
        for length in range(1, size + 1):
            if length == size:
                at = np.arange(max(0, n - size + 1))
                at = at[self.doc[at] == self.doc[at + size - 1]]
            else:
                at = first[self.count == length]
            total = np.full(len(at), length, np.uint64)
            for k in range(length):
                total = mix(total + words[at + k])
            docs.append(self.doc[at])
            found.append(total)
        return np.concatenate(docs), np.concatenate(found)
