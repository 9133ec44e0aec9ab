"""Documents that share most of their word shingles, by a prefix-filtered similarity join.

All shingles follow one global order, frequent ones last.  Two sets of Jaccard
similarity ``t`` or more share at least ``k`` of their first ``size - needed + k``
shingles, where ``needed`` is the least overlap that the set allows: ``t * size``
with a larger partner or, for the smaller set of a pair, ``2t / (1 + t) * size``.
Each document picks its own ``k``: the more index entries its prefix is expected to
meet, the longer the prefix and the more shared shingles are asked for before a pair
is compared in full.  The comparison is exact up to 52-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courierflow.llm.links import linked_groups
from courierflow.llm.words import NOT_SPACE, Words, blocks, mix
from courierflow.llm.workers import prepare_workers, thrifty
from courierflow.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Frequent shingles whose counts are broadcast (16 bytes each); all others count as rare.
FREQUENT_SHINGLES = 1_000_000
#: Ids that may be broadcast to pick the texts of candidate documents.
BROADCAST_IDS = 1_000_000
#: Bytes of text whose shingles are found at once; a worker needs about fifty times as much for it.
TEXT_BYTES = 1 << 18

_TOKEN_BITS = 52
_TOKEN = np.uint64((1 << _TOKEN_BITS) - 1)
_LEVEL_BITS = 6
_COUNTED_SHINGLES = 2_000_000
_LOCALLY_FREQUENT = 2
_ENTRY = ["size", "shared", "place"]
_SIGNATURE = [f"bits{i}" for i in range(8)]


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: ``text number << 52 | shingle``, sorted, and the set sizes."""
    rows, hashes = Words(texts, NOT_SPACE).shingles(n)
    keys = np.sort((rows.astype(np.uint64) << np.uint64(_TOKEN_BITS)) | (hashes >> np.uint64(64 - _TOKEN_BITS)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys, np.bincount((keys >> np.uint64(_TOKEN_BITS)).astype(np.int64), minlength=len(texts))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of the given sizes, modulo 2**64."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


def _signatures(keys: np.ndarray, texts: int) -> np.ndarray:
    """512 bits per text, as 64-bit numbers: whether an odd number of its shingles falls on each bit."""
    bit = (keys & np.uint64(511)) + ((keys >> np.uint64(_TOKEN_BITS)) << np.uint64(9))
    odd = np.bincount(bit.astype(np.int64), minlength=texts * 512).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64).reshape(texts, 8)


def _profile(n: int):
    """Rows ``(id, size, high, low, bits0, ...)`` per document and ``(shingle, df)`` per locally frequent shingle."""
    names = ["id", "size", "high", "low", *_SIGNATURE, "shingle", "df"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[np.ndarray] = []

        def frequent() -> pa.RecordBatch:
            tokens = np.concatenate(held) if held else np.zeros(0, np.uint64)
            held.clear()
            tokens.sort()
            edges = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])) if len(tokens) else np.zeros(1, int)
            counts = np.diff(edges)
            often = counts >= _LOCALLY_FREQUENT
            tokens, counts = tokens[edges[:-1][often]].astype(np.int64), counts[often]
            none = pa.nulls(len(tokens), pa.int64())
            return pa.RecordBatch.from_arrays([none] * (len(names) - 2) + [pa.array(tokens), pa.array(counts)], names=names)

        for batch in batches:
            for begin, end in blocks(batch.column("text"), TEXT_BYTES):
                keys, sizes = shingle_sets(batch.column("text")[begin:end], n)
                tokens = keys & _TOKEN
                high = _sums(mix(tokens + np.uint64(1)), sizes)
                low = _sums(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)), sizes)
                none = pa.nulls(len(sizes), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[begin:end], pa.array(sizes), pa.array(high.view(np.int64)),
                     pa.array(low.view(np.int64)), *map(pa.array, _signatures(keys, len(sizes)).T.copy()), none, none],
                    names=names)
                # Copies of one text would make all its shingles look frequent: count it once.
                fresh = np.zeros(len(sizes), bool)
                for row, value in enumerate(high.tolist()):
                    if value not in seen:
                        seen.add(value)
                        fresh[row] = True
                held.append(tokens[np.repeat(fresh, sizes)])
                if sum(map(len, held)) > _COUNTED_SHINGLES:
                    yield frequent()
                    seen.clear()
        yield frequent()
    return run


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows ``(shingle, df)`` with the largest ``df``, found without sorting them.

    Shingles are evenly spread hashes, so of those with the last ``df`` that fits in part, the lower ones are taken.
    """
    level = F.least("df", F.lit(10_000))
    left = limit
    for last, count in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        if count > left:
            lower = F.col("shingle") < int(left / count * (1 << _TOKEN_BITS))
            return counts.where((level > last) | ((level == last) & lower))
        left -= count
    return counts


def _prefixes(n: int, percent: int, counts: Broadcast):
    """Index entries of each document's prefix: ``place`` in it, and how many must be ``shared``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, df = counts.value
        bits = np.zeros(1 << 24, bool)
        bits[known >> np.uint64(_TOKEN_BITS - 24)] = True
        level = np.minimum(np.log2(df + 1), (1 << _LEVEL_BITS) - 1).astype(np.uint8)
        for batch in batches:
            for begin, end in blocks(batch.column("text"), TEXT_BYTES):
                keys, sizes = shingle_sets(batch.column("text")[begin:end], n)
                tokens = keys & _TOKEN
                met = np.ones(len(keys))
                rank = np.zeros(len(keys), np.uint64)
                near = np.flatnonzero(bits[tokens >> np.uint64(_TOKEN_BITS - 24)])
                place = np.searchsorted(known, tokens[near])
                place[place == len(known)] = 0
                same = known[place] == tokens[near] if len(known) else np.zeros(0, bool)
                near, place = near[same], place[same]
                met[near], rank[near] = df[place], level[place]
                shift = np.uint64(_TOKEN_BITS - _LEVEL_BITS)
                ordered = (keys & ~_TOKEN) | (rank << shift) | (tokens >> np.uint64(_LEVEL_BITS))
                order = np.argsort(ordered, kind="stable") if len(near) else slice(None)
                ordered, met = ordered[order], met[order]
                first = np.cumsum(sizes) - sizes
                needed = -(-percent * sizes // 100)
                plain = np.where(sizes > 0, sizes - needed + 1, 0)
                cost = np.concatenate([[0.0], np.cumsum(met)])
                cost = cost[first + plain] - cost[first]
                shared = np.clip(np.log2(cost + 1).astype(np.int64), 1, np.maximum(needed, 1))
                length = np.where(sizes > 0, np.minimum(sizes - needed + shared, sizes), 0)
                within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                chosen = np.repeat(first, length) + within
                rows = np.repeat(np.arange(len(sizes)), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((ordered[chosen] & _TOKEN).view(np.int64)),
                     batch.column("id")[begin:end].take(pa.array(rows)),
                     pa.array(sizes[rows].astype(np.int32)), pa.array(shared[rows].astype(np.int32)),
                     pa.array(within.astype(np.int32))],
                    names=["shingle", "id", *_ENTRY])
    return run


def _sets(n: int):
    """Rows ``(id, shingles)``: each document's set as packed 64-bit numbers, sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text"), TEXT_BYTES):
                keys, sizes = shingle_sets(batch.column("text")[begin:end], n)
                packed = (keys & _TOKEN).tobytes()
                ends = (np.cumsum(sizes) * 8).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[begin:end],
                     pa.array([packed[e - 8 * s:e] for s, e in zip(sizes.tolist(), ends)], pa.binary())],
                    names=["id", "shingles"])
    return run


def _compare(percent: int):
    """The pairs ``(a, b)`` whose sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.sort(np.concatenate([one, two]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                similar.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return run


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` that are similar, compared by their whole sets."""
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
    chosen = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = docs.join(chosen, "id", "left_semi").mapInArrow(thrifty(_sets(n)), "id bigint, shingles binary")
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", "left", "right").mapInArrow(thrifty(_compare(percent)), "a bigint, b bigint").checkpoint())


def _short(side: str, percent: int) -> Column:
    """Whether an entry lies in the shorter prefix that serves for partners of at least its own size."""
    size = F.col(f"{side}_size")
    return F.col(f"{side}_place") < size - F.ceil(2 * percent * size / (100 + percent)) + F.col(f"{side}_shared")


def _possible(percent: int) -> Column:
    """Whether two entries of one shingle, ``a`` and ``b``, can belong to a similar pair."""
    a, b = F.col("a_size"), F.col("b_size")
    return ((F.least(a, b) * 100 >= F.greatest(a, b) * percent)
            & ((a > b) | _short("a", percent)) & ((b > a) | _short("b", percent)))


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that share enough prefix shingles, from one row per shared one.

    Behind the last shared shingle of the prefixes, the sets can have no more in
    common than the shorter rest, which must do for the overlap still missing.
    """
    rest = F.least(F.min(F.col("a_size") - F.col("a_place")), F.min(F.col("b_size") - F.col("b_place"))) - 1
    return (entries.groupBy("a", "b")
            .agg(F.count("*").alias("met"), F.min(F.least("a_shared", "b_shared")).alias("least"), rest.alias("rest"),
                 F.max(F.col("a_size") + F.col("b_size")).alias("sizes"))
            .where((F.col("met") >= F.col("least"))
                   & ((F.col("met") + F.col("rest")) * (100 + percent) >= F.col("sizes") * percent))
            .select("a", "b"))


def _between_groups(index: DataFrame, groups: DataFrame) -> DataFrame:
    """The entries of shingles that documents of several groups share, with their groups brought up to date."""
    index = (index.join(groups, "id", "left")
             .withColumn("component", F.coalesce("component", "id")).checkpoint())
    mixed = (index.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("shingle"))
    return index.join(mixed, "shingle", "left_semi").checkpoint()


def similar_document_groups(docs: DataFrame, n: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    Takes ``doc_id`` and ``text`` of ``docs`` and returns one row per row of
    it: ``doc_id``, ``n_shingles`` (distinct shingles; a text of fewer than
    ``n`` words is one shingle) and ``component_id``, the smallest id reachable
    by links.  Null texts and texts without words have no shingles and stay
    alone.  Rows that share an id count as one document.  A row with a null id
    takes part through an equal text only, else its component is null.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    profile = docs.mapInArrow(thrifty(_profile(n)), ", ".join(
        f"{c} bigint" for c in ("id", "size", "high", "low", *_SIGNATURE, "shingle", "df"))).checkpoint()

    documents = profile.where("size is not null").select("id", "size", "high", "low")
    same_set = (documents.where("size > 0").groupBy("high", "low", "size").agg(F.min("id").alias("first_id")))
    counts = (profile.where("shingle is not null").groupBy("shingle").agg(F.sum("df").alias("df")).checkpoint())
    counts = _most_frequent(counts, FREQUENT_SHINGLES).toArrow().sort_by("shingle")
    frequent = spark.sparkContext.broadcast((counts["shingle"].to_numpy().astype(np.uint64), counts["df"].to_numpy()))

    # Entries of shingles that only one document has in its prefix can't lead to a pair.
    index = (docs.where("id is not null")
             .mapInArrow(thrifty(_prefixes(n, percent, frequent)), "shingle bigint, id bigint, size int, shared int, place int"))
    group = Window.partitionBy("shingle")
    index = (index.withColumn("others", F.min("id").over(group) < F.max("id").over(group)).where("others").drop("others")
             .join(same_set.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
             .checkpoint())

    # First each document against the first one of each of its lists: near copies of one text
    # fall together here, so that their lists never have to be paired in full.
    with_first = (index.withColumn("first", F.min(F.struct("id", *_ENTRY)).over(group)).where("id <> first.id")
                  .select(F.col("first.id").alias("a"), *(F.col(f"first.{c}").alias(f"a_{c}") for c in _ENTRY),
                          F.col("id").alias("b"), *(F.col(c).alias(f"b_{c}") for c in _ENTRY)))
    links = _verified(_candidates(with_first.where(_possible(percent)), percent), docs, n, percent)

    # Then every pair of a list whose documents are still in different groups.  A document's other
    # prefix shingles have no partner in another group, so of what comes before an entry only the
    # entries left here can be shared.
    earlier = F.row_number().over(Window.partitionBy("id").orderBy("place")) - 1
    index = (_between_groups(index, linked_groups(links)).withColumn("before", earlier)
             .where(F.col("before") + F.col("size") - F.col("place") >= F.col("size") * percent / 100))
    index = index.join(profile.where("size is not null").select("id", *_SIGNATURE), "id").checkpoint()
    larger, smaller = (index.select("shingle", F.col("id").alias(side), *(
        F.col(c).alias(f"{side}_{c}") for c in ("component", "before", *_ENTRY, *_SIGNATURE))) for side in ("a", "b"))
    sizes = F.col("a_size") + F.col("b_size")
    most = (F.least("a_before", "b_before")
            + F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place")))
    # Sets whose signatures differ in d bits differ in d shingles at least.
    differ = sum((F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in _SIGNATURE), F.lit(0))
    across = (larger.join(smaller.where(_short("b", percent)), "shingle")
              .where("a_component <> b_component and (a_size > b_size or a_size = b_size and a > b)")
              .where(_possible(percent) & (most * (100 + percent) >= sizes * percent)
                     & ((sizes - differ) * (100 + percent) >= 2 * sizes * percent)))
    links = links.union(_verified(_candidates(across, percent), docs, n, percent))

    found = linked_groups(links)
    placed = (same_set.join(found, same_set.first_id == found.id, "left")
              .select("high", "low", "size", F.coalesce("component", "first_id").alias("component")))
    return (documents.join(placed, ["high", "low", "size"], "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
