"""Find and remove benchmark passages in training texts.

Every run of ``n`` words of a benchmark item is a window; an item with fewer
words is one window.  The windows' hashes are broadcast and each training text
is scanned once against them.  A hit counts only after its words were compared
with the window's own words, so hash collisions add nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.words import ALPHANUMERIC, Words, blocks
from courierflow.llm.workers import prepare_workers, thrifty
from courierflow.session import checkpoint_root

WINDOW_WORDS = 10
#: Windows held in one broadcast, about 200 bytes each.  More are scanned for in several passes.
BROADCAST_WINDOWS = 500_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_FILTER_BITS = 22
_HIT = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def benchmark_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows ``(window, item_id)`` of all items, words joined by one space.

    Items without words have none.  An item id that occurs in several rows is one item.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(WORD), F.lit(0))
    return (benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.expr(
                f"transform(sequence(1, greatest(size(words) - {n - 1}, 1)), "
                f"i -> array_join(slice(words, i, {n}), ' '))")).alias("window"))
            .distinct())


class Scanner:
    """Looks for a set of windows in blocks of texts."""

    def __init__(self, windows: Iterable[tuple[str, str | None]]):
        self.items: dict[bytes, list[str]] = {}
        for window, item in windows:
            self.items.setdefault(window.encode(), []).append(item)
        keys = list(self.items)
        hashes: dict[int, list[np.ndarray]] = {}
        texts = pa.array([k.decode() for k in keys], pa.string())
        for begin, end in blocks(texts):
            words = Words(texts[begin:end], ALPHANUMERIC)
            for length in np.unique(words.counts).tolist():
                at, found = words.windows(length)
                whole = np.isin(at, words.first[:-1][words.counts == length])
                hashes.setdefault(length, []).append(found[whole])
        self.hashes = {k: np.unique(np.concatenate(v)) for k, v in hashes.items() if k}
        self.filters = {}
        for length, known in self.hashes.items():
            self.filters[length] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[length][known >> np.uint64(64 - _FILTER_BITS)] = True

    def _maybe(self, length: int, found: np.ndarray) -> np.ndarray:
        """Positions in ``found`` of the hashes that belong to a window."""
        near = np.flatnonzero(self.filters[length][found >> np.uint64(64 - _FILTER_BITS)])
        return near[np.isin(found[near], self.hashes[length])]

    def scan(self, texts: pa.Array) -> tuple[Words, np.ndarray, list[set[str]]]:
        """The words of the texts, which of them are hit, and the items found in each text."""
        words = Words(texts, ALPHANUMERIC)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        for length in self.hashes:
            at, found = words.windows(length)
            at = at[self._maybe(length, found)]
            rows = np.searchsorted(words.first, at, side="right") - 1
            for first, row in zip(at.tolist(), rows.tolist()):
                span = slice(first, first + length)
                text = b" ".join(words.lowered[s:e].tobytes()
                                 for s, e in zip(words.begin[span].tolist(), words.end[span].tolist()))
                if text in self.items:
                    items[row].update(self.items[text])
                    change[first] += 1
                    change[first + length] -= 1
        return words, np.cumsum(change[:-1]) > 0, items


def _runs(words: Words, hit: np.ndarray, row: int) -> list[tuple[int, int]]:
    """Byte ranges, from the start of the text, of each unbroken run of hit words."""
    first, last = words.first[row], words.first[row + 1]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[first:last], [False]]).astype(np.int8)))
    base = words.offsets[row]
    return [(int(words.begin[first + a] - base), int(words.end[first + b - 1] - base))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _passes(benchmark: DataFrame, n: int, limit: int) -> Iterator[Broadcast]:
    """Scanners for all windows, each small enough to broadcast."""
    windows = benchmark_windows(benchmark, n)
    total = windows.count()
    parts = max(1, -(-total // limit))
    for part in range(parts):
        chosen = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
        yield benchmark.sparkSession.sparkContext.broadcast(
            Scanner((r.window, r.item_id) for r in chosen.toLocalIterator()))


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS,
                       broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Report the benchmark items inside each text: one row per row of ``docs``.

    Adds to the columns of ``docs``, without ``text``: ``n_words``, ``hits``
    (ranges of hit words, as word numbers from 0, end exclusive) and ``items``
    (ids of the items found, sorted).  Columns of ``docs`` that already have
    one of these names are replaced.  A null text has no words; a null item id
    marks words but is not listed.  A benchmark too large for one broadcast is
    scanned for in several passes over the texts.
    """
    prepare_workers(docs.sparkSession)
    return _marked(docs, _passes(benchmark, n, broadcast_windows)).drop("text")


def _marked(docs: DataFrame, scanners: Iterable[Broadcast]) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items``, which all scanners find in the same texts."""
    spark = docs.sparkSession
    added = ["n_words", "hits", "items"]
    kept = [c for c in docs.columns if c not in (*added, "text")]
    found = docs.select(*kept, "text", F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast(T.ArrayType(_HIT)).alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    schema = found.schema
    for number, shared in enumerate(scanners):
        if number:
            checkpoint_root(spark)
            found = found.checkpoint()

        def look(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column("text")
                for begin, end in blocks(texts):
                    part = batch.slice(begin, end - begin)
                    words, hit, items = shared.value.scan(part.column("text"))
                    hits, names = part.column("hits").to_pylist(), part.column("items").to_pylist()
                    for row, new in enumerate(items):
                        if new:
                            own = hit[words.first[row]:words.first[row + 1]]
                            for old in hits[row]:
                                own[old["start"]:old["end"]] = True
                            edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]))).tolist()
                            hits[row] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
                            names[row] = sorted({*names[row], *(x for x in new if x is not None)})
                    values = {"n_words": pa.array(words.counts, pa.int64()),
                              "hits": pa.array(hits, part.schema.field("hits").type),
                              "items": pa.array(names, part.schema.field("items").type)}
                    yield pa.RecordBatch.from_arrays(
                        [values.get(f.name, part.column(i)) for i, f in enumerate(part.schema)],
                        names=part.schema.names)

        found = found.mapInArrow(thrifty(look), schema)
    return found


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS,
                              broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Cut every benchmark passage out of the texts; the columns stay as they are.

    A text is scanned again after each cut, as the words around a passage can
    form another.  Documents that consist of benchmark passages alone go;
    documents without a hit stay as they are, null and empty texts included.
    With a benchmark too large for one broadcast, a text is cut only when all
    passes have scanned it, so the result is the same.
    """
    prepare_workers(docs.sparkSession)
    scanners = list(_passes(benchmark, n, broadcast_windows))
    if len(scanners) > 1:
        return _cut_by_many(docs, scanners)
    return _map_texts(docs, lambda part, texts: _clean(scanners[0].value, texts))


def _map_texts(docs: DataFrame, change: Callable[[pa.RecordBatch, pa.Array], tuple[pa.Array, np.ndarray]]) -> DataFrame:
    """Put new texts in place of the old ones; ``change`` returns them and which rows go."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for begin, end in blocks(batch.column(place)):
                part = batch.slice(begin, end - begin)
                texts, gone = change(part, part.column(place))
                columns = [texts if i == place else c for i, c in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, names=part.schema.names).filter(pa.array(~gone))

    return docs.mapInArrow(thrifty(run), docs.schema)


def _cut_by_many(docs: DataFrame, scanners: list[Broadcast]) -> DataFrame:
    """Cut what any scanner finds, then look again at the changed texts, until none has a hit."""
    checkpoint_root(docs.sparkSession)
    names = ["text" if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)]
    rest, clean = docs.toDF(*names), []
    while True:
        marked = _marked(rest, scanners).checkpoint()
        clean.append(marked.where(F.size("hits") == 0).select(names))
        rest = _map_texts(marked.where(F.size("hits") > 0), _cut_marked).select(names).checkpoint()
        if rest.isEmpty():
            return reduce(DataFrame.union, clean).toDF(*docs.columns)


def _cut_marked(part: pa.RecordBatch, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without the words in ``hits``, and which of them have no other words."""
    words = Words(texts, ALPHANUMERIC)
    hit = np.zeros(len(words.hashes), bool)
    for row, hits in enumerate(part.column("hits").to_pylist()):
        for h in hits:
            hit[words.first[row] + h["start"]:words.first[row] + h["end"]] = True
    gone = np.array([hit[a:b].all() for a, b in zip(words.first[:-1], words.first[1:])], bool)
    return pa.array([_without(texts, k, _runs(words, hit, k)) for k in range(len(texts))], texts.type), gone


def _clean(scanner: Scanner, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts without benchmark passages, and which of them have no other words."""
    gone = np.zeros(len(texts), bool)
    new: dict[int, str] = {}
    rows, rest = np.arange(len(texts)), texts
    while len(rows):
        words, hit, items = scanner.scan(rest)
        changed = []
        for k, names in enumerate(items):
            if names:
                new[int(rows[k])] = _without(rest, k, _runs(words, hit, k))
                gone[rows[k]] = hit[words.first[k]:words.first[k + 1]].all()
                changed.append(k)
        rows = rows[changed]
        rest = pa.array([new[r] for r in rows.tolist()], pa.string())
    if not new:
        return texts, gone
    return pa.array([new.get(i, t) for i, t in enumerate(texts.to_pylist())], texts.type), gone


def _without(texts: pa.Array, row: int, runs: list[tuple[int, int]]) -> str:
    """One text without the given ranges of its UTF-8 bytes."""
    raw = texts[row].as_py().encode()
    kept, at = [], 0
    for a, b in runs:
        kept.append(raw[at:a])
        at = b
    return b"".join([*kept, raw[at:]]).decode()
