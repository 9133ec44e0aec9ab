"""Byte-level BPE encoding and decoding of text columns with a public vocabulary.

The texts of a batch are split into pre-tokens at once, by the classes of their
characters, and each different pre-token is encoded once.  A minimal perfect hash
over the vocabulary resolves pre-tokens that are tokens themselves.  All others are
merged pair by pair, lowest rank first: short ones together, as rows of an array,
long ones with a heap over the linked bytes.  Each worker keeps the pre-tokens it has
met, up to a fixed number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.words import blocks, text_bytes
from courierflow.llm.workers import give_back_memory, prepare_workers, thrifty

#: How the texts are split; goes with the vocabulary files for byte-level BPE.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text encoded together.
ENCODED_BYTES = 2 << 20
#: How many bytes of pre-tokens a worker keeps before it starts again.
KNOWN_BYTES = 8 << 20
#: Pre-tokens of up to so many bytes are merged together, and so many at once.
SHORT_BYTES, MERGED_TOGETHER = 32, 8192
_MASK = (1 << 64) - 1
_SPACE_LETTER_NUMBER = regex.compile(r"(\s)|(\p{L})|(\p{N})").match
_SPACE, _UNKNOWN = 1, 255
#: Classes of the characters met so far, by code point.
_CLASS = np.full(0x110000, _UNKNOWN, np.uint8)


class PerfectHash:
    """Numbers ``n`` different byte strings 0 to n - 1 without gaps or stored keys.

    Keys fall into small buckets; each bucket has a seed that sends its keys to
    slots no other key takes.  A bucket of one key stores its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        buckets: list[list[int]] = [[] for _ in range(max(1, self.size // 3))]
        for key in keys:
            value = xxhash.xxh3_64_intdigest(key)
            buckets[value % len(buckets)].append(value)
        self.seeds = [0] * len(buckets)
        free = bytearray(b"\1") * self.size
        for b in sorted(range(len(buckets)), key=lambda i: -len(buckets[i])):
            if len(buckets[b]) < 2:
                break
            seed = 0
            while True:
                slots = {self._slot(value, seed) for value in buckets[b]}
                if len(slots) == len(buckets[b]) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[b] = seed
            for s in slots:
                free[s] = 0
        rest = (i for i, is_free in enumerate(free) if is_free)
        for b, values in enumerate(buckets):
            if len(values) == 1:
                self.seeds[b] = -1 - next(rest)

    def _slot(self, value: int, seed: int) -> int:
        mixed = ((value ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & _MASK
        return (mixed >> 32) * self.size >> 32

    def __call__(self, key: bytes) -> int:
        """The slot of a key; any other byte string gets the slot of some key."""
        value = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[value % len(self.seeds)]
        return -1 - seed if seed < 0 else self._slot(value, seed)


def _classes(characters: np.ndarray) -> np.ndarray:
    """The class of each code point: white space, letter, number or other."""
    for code in np.unique(characters[_CLASS[characters] == _UNKNOWN]).tolist():
        match = _SPACE_LETTER_NUMBER(chr(code))
        _CLASS[code] = match.lastindex if match else 0
    return _CLASS[characters]


def split_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pre-tokens of all texts, as ``SPLIT`` gives them, and each text's first one, with one more at the end."""
    content, offsets = text_bytes(texts)
    places = np.flatnonzero((content & 0xC0) != 0x80)
    # Two characters more, so that those that follow can be looked at.
    characters = np.concatenate([np.frombuffer(content.tobytes().decode().encode("utf-32-le"), np.uint32), [0, 0]])
    kind = _classes(characters)
    text_begins = np.zeros(len(characters), bool)
    text_begins[np.searchsorted(places, offsets)] = True
    begins = text_begins.copy()
    begins[1:] |= kind[1:] != kind[:-1]

    # The last white space before other characters stands alone, or belongs to them if it is a blank.
    after_space = np.flatnonzero(begins[1:] & ~text_begins[1:] & (kind[1:] != _SPACE) & (kind[:-1] == _SPACE)) + 1
    begins[after_space] = characters[after_space - 1] != ord(" ")
    begins[after_space - 1] = True

    # English endings such as 's and 're, where the apostrophe begins a pre-token.
    mark = np.flatnonzero(begins[:-2] & (characters[:-2] == ord("'")) & ~text_begins[1:-1])
    first, second = characters[mark + 1], characters[mark + 2]
    long = ~text_begins[mark + 2] & np.logical_or.reduce(
        [(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
    ending = np.isin(first, [ord(c) for c in "stmd"]) | long
    begins[mark[ending] + 1] = False
    begins[mark[ending] + 2 + long[ending]] = True

    cuts = np.append(places[np.flatnonzero(begins[:len(places)])], len(content))
    return (pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(content)]),
            np.searchsorted(cuts, offsets))


def _joined(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered in ``chosen``, end to end; run ``i`` has ``lengths[i]`` values."""
    taken = lengths[chosen]
    shift = (np.cumsum(lengths) - lengths)[chosen] - (np.cumsum(taken) - taken)
    return values[np.repeat(shift, taken) + np.arange(taken.sum())]


class Encoder:
    """Encodes texts and keeps the token ids of the pre-tokens that it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.slots = PerfectHash(list(ranks))
        self.tokens = [b""] * len(ranks)
        self.ids = [0] * len(ranks)
        for token, number in ranks.items():
            self.tokens[self.slots(token)], self.ids[self.slots(token)] = token, number
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.none = max(ranks.values()) + 1
        pairs = np.fromiter(((ranks[t[:k]] * (self.none + 1) + ranks[t[k:]], number) for t, number in ranks.items()
                             for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks), np.dtype((np.int64, 2)))
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs, self.merged = pairs[:, 0].copy(), pairs[:, 1].astype(np.int32)
        self.forget()

    def forget(self) -> None:
        """Start again without known pre-tokens."""
        self.known = pa.array([], pa.large_string())
        self.lengths, self.packed = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens that pairs of tokens form, ``none`` where they form no token."""
        if not len(self.pairs):
            return np.full(left.shape, self.none, np.int32)
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], np.int32(self.none))

    def learn(self, new: pa.Array) -> None:
        """Work out the token ids of pre-tokens and keep them."""
        pieces = new.cast(pa.large_binary()).to_pylist()
        slots = map(self.slots, pieces)
        whole = np.array([self.ids[slot] if self.tokens[slot] == data else -1 for slot, data in zip(slots, pieces)], np.int32)
        content, offsets = text_bytes(new)
        sizes = np.where(whole < 0, np.diff(offsets), 0)
        order = np.argsort(sizes, kind="stable")
        first, last = np.searchsorted(sizes[order], [1, SHORT_BYTES + 1]).tolist()
        lengths, packed = [self.lengths, np.ones(first, np.int64)], [self.packed, whole[order[:first]]]
        for begin in range(first, last, MERGED_TOGETHER):
            rows = order[begin:min(begin + MERGED_TOGETHER, last)]
            place = np.arange(sizes[rows[-1]])
            data = content[np.minimum(offsets[rows, None] + place, len(content) - 1)]
            ids = self.merge_rows(np.where(place < sizes[rows, None], self.single[data], np.int32(self.none)))
            lengths.append((ids != self.none).sum(axis=1))
            packed.append(ids[ids != self.none])
        for row in order[last:].tolist():
            packed.append(np.array(self.merge(pieces[row]), np.int32))
            lengths.append(np.array([len(packed[-1])]))
        self.known = pa.concat_arrays([self.known, new.take(pa.array(order))])
        self.lengths, self.packed = np.concatenate(lengths), np.concatenate(packed, dtype=np.int32)

    def merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge the tokens of each row like :meth:`merge`; rows are filled up with ``none``."""
        ids = np.concatenate([ids, np.full((len(ids), 1), self.none, np.int32)], axis=1)
        formed = self.pair(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(ids))
        place = np.arange(ids.shape[1])
        while len(rows):
            some, token = ids[rows], formed[rows]
            at = token.argmin(axis=1)
            best = token[np.arange(len(rows)), at]
            more = best < self.none
            rows, some, token, at, best = rows[more], some[more], token[more], at[more], best[more]
            each = np.arange(len(rows))
            some[each, at] = best
            # What stands behind the merged pair moves up by one.
            behind = np.minimum(place + (place > at[:, None]), len(place) - 1)
            some = np.take_along_axis(some, behind, axis=1)
            token = np.take_along_axis(token, np.minimum(behind[:, :-1], len(place) - 2), axis=1)
            token[each, at] = self.pair(best, some[each, at + 1])
            left = np.flatnonzero(at)
            token[left, at[left] - 1] = self.pair(some[left, at[left] - 1], best[left])
            ids[rows], formed[rows] = some, token
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Merge the bytes, always the leftmost of the pairs with the lowest rank.

        ``after`` and ``before`` link the bytes that still begin a token; a merged one is -1.
        """
        pairs, wide, size = self.pair_tokens, self.none + 1, len(data)
        ids = self.single[np.frombuffer(data, np.uint8)]
        formed = self.pair(ids[:-1], ids[1:])
        heap = [token << 32 | i for i, token in enumerate(formed.tolist()) if token < self.none]
        ids = ids.tolist()
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ids.append(-1)
        while heap:
            best = heappop(heap)
            i, token = best & 0xFFFFFFFF, best >> 32
            j = after[i]
            if ids[i] < 0 or pairs.get(ids[i] * wide + ids[j]) != token:
                continue
            ids[i], ids[j] = token, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (new := pairs.get(token * wide + ids[k])) is not None:
                    heappush(heap, new << 32 | i)
            h = before[i]
            if h >= 0 and (new := pairs.get(ids[h] * wide + token)) is not None:
                heappush(heap, new << 32 | h)
        return [t for t in ids if t >= 0]

    @cached_property
    def pair_tokens(self) -> dict[int, int]:
        """The same pairs for single look-ups; only long pre-tokens need them."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts end to end, and where each text's begin, with the end of the last.

        Special tokens' names in a text are ordinary text.
        """
        found, first = split_texts(texts)
        chosen = pc.index_in(found, value_set=self.known)
        if chosen.null_count:
            new = found.filter(chosen.is_null()).unique()
            if self.known.nbytes > KNOWN_BYTES:
                self.forget()
                new = found.unique()
            self.learn(new)
            chosen = pc.index_in(found, value_set=self.known)
        chosen = chosen.to_numpy()
        ends = np.concatenate([[0], np.cumsum(self.lengths[chosen])])
        return _joined(self.packed, self.lengths, chosen), ends[first]


def read_ranks(content: str) -> dict[bytes, int]:
    """A rank file's tokens: one line each with the token in base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines()) if token}


_encoders: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """The worker's encoder for a broadcast rank file, built once."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders[key] = Encoder(read_ranks(shared.value))
        give_back_memory()
    return _encoders[key]


def vocabulary_path(folder: str | None = None) -> str:
    """The English vocabulary's rank file in a tokenizer folder, ``TOKENIZER_DIR`` unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _vocabulary(spark: SparkSession, path: str | None):
    """The rank file's content, under 1 MB, for all executors."""
    prepare_workers(spark)
    with open(path or vocabulary_path(), encoding="ascii") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Replace ``text`` by ``tokens``, the ids of the whole text; all other columns stay.

    A null or empty text has no tokens.  A column ``tokens`` of the input is
    replaced.  ``path`` names a rank file that the driver can read.
    """
    shared = _vocabulary(docs.sparkSession, path)
    kept = [c for c in docs.columns if c not in ("text", "tokens")]
    docs = docs.select(*kept, "text")
    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for begin, end in blocks(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(begin, end - begin)
                tokens, ends = encoder.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*kept, "tokens"])

    return docs.mapInArrow(thrifty(run), schema)


def decode_tokens(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``tokens`` stand for; null tokens give no bytes."""
    shared = _vocabulary(encoded.sparkSession, path)
    encoded = encoded.select(*(c for c in encoded.columns if c != "decoded"),
                             F.lit(None).cast("binary").alias("decoded"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(shared.value)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        vocabulary = pa.array(tokens, pa.binary())
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                lists = part.column("tokens")
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_pylist()])
                found = vocabulary.take(lists.flatten())
                _, starts, data = found.buffers()
                starts = np.frombuffer(starts, np.int32)[:len(found) + 1][ends] if len(found) else np.zeros(len(ends), np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(starts), data])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], decoded], names=part.schema.names)

    return encoded.mapInArrow(thrifty(run), encoded.schema)
