"""Words and word n-grams of whole Arrow text columns, as arrays of hashes.

The texts of a batch are handled end to end as one byte array, so the work per
text is a few array operations instead of a Python loop over words.  Hashes are
64-bit and depend only on the words, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def byte_set(inside: str) -> np.ndarray:
    """Table of 256 flags for the bytes of the ASCII characters given."""
    table = np.zeros(256, dtype=bool)
    table[list(inside.encode("ascii"))] = True
    return table


#: Digits, lower-case letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set("0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
#: Everything but ASCII white space.
NOT_SPACE = ~byte_set(" \t\n\v\f\r")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, kept between blocks."""
    global _powers
    if len(_powers[0]) < size:
        def powers(base: int) -> np.ndarray:
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)
        _powers = (powers(_MULTIPLIER), powers(_INVERSE))
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, most_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for row, length in enumerate(lengths.tolist()):
        if row > begin and (held + length > limit or row - begin >= most_rows):
            yield begin, row
            begin, held = row, 0
        held += length
    if begin < len(lengths):
        yield begin, len(lengths)


class Words:
    """The lower-cased words of a block of texts.

    ``begin`` and ``end`` are byte positions in ``lowered``, ``hashes`` one
    64-bit value per word, ``first`` the index of each text's first word (with
    one more entry at the end).  Only A to Z are lower-cased; with
    ``exact_case`` nothing is.
    """

    def __init__(self, texts: pa.Array, inside: np.ndarray, exact_case: bool = False):
        content, self.offsets = text_bytes(texts)
        self.lowered = content if exact_case else _LOWER[content]
        inner = inside[self.lowered]
        filled = np.flatnonzero(np.diff(self.offsets))
        starts, ends = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        opens, closes = inner.copy(), inner.copy()
        opens[1:] &= ~inner[:-1]
        closes[:-1] &= ~inner[1:]
        opens[starts], closes[ends] = inner[starts], inner[ends]
        self.begin, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverse = _power_tables(len(content) + 1)
        sums = np.zeros(len(content) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.lowered] * powers[:len(content)], out=sums[1:])
        self.hashes = mix((sums[self.end] - sums[self.begin]) * inverse[self.begin])
        self.first = np.searchsorted(self.begin, self.offsets)
        self.counts = np.diff(self.first)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``length`` words inside one text: index of its first word, and its hash."""
        if len(self.hashes) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first[1:], self.counts)
        at = np.flatnonzero(np.arange(len(last)) + length <= last)
        total = np.zeros(len(self.hashes) - length + 1, np.uint64)
        for k in range(length):
            total = total * np.uint64(_MULTIPLIER) + self.hashes[k:k + len(total)]
        return at, mix(total[at] + np.uint64(length))

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of every run of ``length`` words; a shorter text is one run."""
        at, found = self.windows(length)
        rows = np.searchsorted(self.first, at, side="right") - 1
        short = np.flatnonzero((self.counts > 0) & (self.counts < length))
        if not len(short):
            return rows, found
        total = np.zeros(len(short), np.uint64)
        for k in range(length - 1):
            more = self.counts[short] > k
            total[more] = total[more] * np.uint64(_MULTIPLIER) + self.hashes[self.first[short[more]] + k]
        return (np.concatenate([rows, short]),
                np.concatenate([found, mix(total + self.counts[short].astype(np.uint64))]))
