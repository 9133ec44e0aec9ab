"""Near-duplicate vectors by an inverted multi-index.

The halves of the vectors have a codebook each; a pair of codewords is a cell of the
index.  Every vector lies in its nearest cell and looks for partners in the cells
nearest to it, in the order of their distance, as many as it takes to find the wanted
share of partners right at the similarity threshold.  What it meets there is compared
exactly.  Cells with very many vectors are compared in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.links import linked_groups
from courierflow.llm.workers import prepare_workers
from courierflow.session import checkpoint_root

#: Vectors that the codebooks are fitted on.
SAMPLE = 20_000
#: Share of partners at the threshold whose cell is visited.
TARGET_RECALL = 0.97
VECTORS_PER_CELL = 1_000
MOST_CODEWORDS = 256
BLOCK_ROWS = 1_500


def unit_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the vectors scaled to length one in double precision, and which rows of the column they are.

    Null vectors, those with null or non-finite components and zero vectors are left out.
    """
    lists = column.to_numpy(zero_copy_only=False)
    arrays = [None if v is None else np.asarray(v, np.float64) for v in lists]
    rows: dict[int, list[int]] = {}
    for i, v in enumerate(arrays):
        if v is not None and len(v) and np.isfinite(v).all() and v.any():
            rows.setdefault(len(v), []).append(i)
    found = {}
    for length, good in rows.items():
        vectors = np.stack([arrays[i] for i in good])
        vectors /= np.abs(vectors).max(1, keepdims=True)
        found[length] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.array(good)
    return found


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(1) - 2 * vectors @ centres.T


def _k_means(vectors: np.ndarray, k: int, random: np.random.Generator) -> np.ndarray:
    centres = vectors[random.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        nearest = _distances(vectors, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass
class MultiIndex:
    """Codebooks for the two halves, and how many cells a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each vector, nearest first.

        Sorted by distance in each half, the cell of the i-th and j-th codeword
        comes after i * j cells at least, so few pairs of places can matter.
        """
        half = self.first.shape[1]
        one, two = _distances(vectors[:, :half], self.first), _distances(vectors[:, half:], self.second)
        order_one, order_two = one.argsort(1, kind="stable"), two.argsort(1, kind="stable")
        places = np.array([(i, j) for i in range(min(count, one.shape[1])) for j in range(min(count // (i + 1), two.shape[1]))])
        codes_one, codes_two = order_one[:, places[:, 0]], order_two[:, places[:, 1]]
        total = np.take_along_axis(one, codes_one, 1) + np.take_along_axis(two, codes_two, 1)
        best = total.argsort(1, kind="stable")[:, :count]
        return np.take_along_axis(codes_one * len(self.second) + codes_two, best, 1)


def fit_index(sample: np.ndarray, total: int, threshold: float, recall: float = TARGET_RECALL) -> MultiIndex:
    """Fit codebooks for ``total`` vectors on a sample, and set how many cells to visit.

    For the latter, each sample vector gets a partner in a random direction whose
    similarity is exactly ``threshold``; enough cells are visited for ``recall`` of them.
    """
    random = np.random.default_rng(0)
    half = sample.shape[1] // 2
    k = int(np.clip(round((total / VECTORS_PER_CELL) ** 0.5), 1, MOST_CODEWORDS))
    index = MultiIndex(_k_means(sample[:, :half], k, random), _k_means(sample[:, half:], k, random))
    tried = sample[:2000]
    away = random.normal(size=tried.shape)
    away -= (away * tried).sum(1, keepdims=True) * tried
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    partners = threshold * tried + (1 - threshold ** 2) ** 0.5 * away
    cells = len(index.first) * len(index.second)
    order = index.nearest_cells(tried, cells)
    rank = (order == index.nearest_cells(partners, 1)).argmax(1)
    index.visits = int(np.quantile(rank, recall, method="higher")) + 1
    return index


def _compare(threshold: float):
    """Links found in one block: ``(id, links, lowest)`` per linked vector.

    A link counts for the searching vector.  It counts for the other one too,
    unless that one visits the searching vector's cell and finds the link itself.
    """
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        searching = group["searching"].to_numpy()
        ids, cells = group["id"].to_numpy(), group["home"].to_numpy()
        visits = np.stack(group["visits"].to_numpy())
        vectors = np.stack(group["vector"].to_numpy())
        a, b = np.flatnonzero(searching), np.flatnonzero(~searching)
        similar = vectors[a] @ vectors[b].T >= threshold
        similar &= ids[a][:, None] != ids[b][None, :]
        links = np.zeros(len(ids), np.int64)
        links[a] = similar.sum(1)
        for row in np.flatnonzero(links[a]).tolist():
            found = b[similar[row]]
            links[found] += ~(visits[found] == cells[a[row]]).any(1)
        lowest = ids.copy()
        rows, columns = np.flatnonzero(similar.any(1)), np.flatnonzero(similar.any(0))
        near = similar[np.ix_(rows, columns)]
        while len(rows):
            before = lowest.copy()
            most = np.iinfo(np.int64).max
            lowest[a[rows]] = np.minimum(lowest[a[rows]], np.where(near, lowest[b[columns]][None, :], most).min(1))
            lowest[b[columns]] = np.minimum(lowest[b[columns]], np.where(near, lowest[a[rows]][:, None], most).min(0))
            if (before == lowest).all():
                break
        linked = np.concatenate([a[rows], b[columns]])
        return pa.table({"id": ids[linked], "links": links[linked], "lowest": lowest[linked]})
    return run


def similar_vectors(embeddings: DataFrame, threshold: float = 0.93, recall: float = TARGET_RECALL) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more: one row per ``vec_id``.

    Takes ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``, ``n_links``
    (vectors linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (whether that is the vector itself).  Links are never wrong, and
    at least ``recall`` of them are expected to be found.  Vectors with a null
    label, or that have no direction, link with nothing, and so do vectors of
    different lengths.  Each length has an index of its own; those too rare for the
    sample are compared in full.  Of rows that share an id the smallest vector
    counts; rows with a null id are left out.
    """
    spark = embeddings.sparkSession
    prepare_workers(spark)
    checkpoint_root(spark)
    rows = (embeddings.where("vec_id is not null")
            .select(F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").cast("array<double>").alias("vector"), "label")
            .groupBy("id").agg(F.min(F.struct("vector", "label")).alias("v"))
            .select("id", "v.vector", "v.label").checkpoint())
    usable = rows.where("label is not null and vector is not null")
    total = usable.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("id", "vector")
    sample = unit_vectors(sample.orderBy("id").limit(2 * SAMPLE).toArrow()["vector"].combine_chunks())
    sampled = sum(len(vectors) for vectors, _ in sample.values())
    indexes = spark.sparkContext.broadcast({
        length: fit_index(vectors, total * len(vectors) // sampled, threshold, recall)
        for length, (vectors, _) in sample.items()})

    def place(batches):
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.slice(begin, 2000)
                for length, (vectors, good) in unit_vectors(part.column("vector")).items():
                    index = indexes.value.get(length)
                    cells = index.nearest_cells(vectors, index.visits) if index else np.zeros((len(good), 1))
                    cells = cells.astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(good)), part.column("label").take(pa.array(good)),
                         pa.array(np.full(len(good), length, np.int32)),
                         pa.array(list(vectors), pa.list_(pa.float64())), pa.array(cells[:, 0]),
                         pa.array(list(cells), pa.list_(pa.int32()))],
                        names=["id", "label", "length", "vector", "home", "visits"])

    label = rows.schema["label"].dataType.simpleString()
    placed = usable.select("id", "vector", "label").mapInArrow(
        place, f"id bigint, label {label}, length int, vector array<double>, home int, visits array<int>").checkpoint()
    stored = placed.withColumn("cell", F.col("home")).withColumn("searching", F.lit(False))
    searching = placed.withColumn("cell", F.explode("visits")).withColumn("searching", F.lit(True))

    # A cell's vectors and its searchers are cut into blocks; every block of one meets every block of the other.
    keys = placed.select("label", "length", "home", "visits")
    sizes = (keys.select("label", "length", F.col("home").alias("cell"), F.lit(1).alias("s"), F.lit(0).alias("p"))
             .union(keys.select("label", "length", F.explode("visits"), F.lit(0), F.lit(1)))
             .groupBy("label", "length", "cell").agg(F.ceil(F.sum("s") / BLOCK_ROWS).cast("int").alias("stored_blocks"),
                                           F.ceil(F.sum("p") / BLOCK_ROWS).cast("int").alias("search_blocks"))
             .where("stored_blocks > 0 and search_blocks > 0"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(sizes, ["label", "length", "cell"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("label", "length", "cell", "stored_block", "search_block", "id", "vector", "home", "visits", "searching"))

    found = (dealt(stored, "stored_block", "search_block").union(dealt(searching, "search_block", "stored_block"))
             .groupBy("label", "length", "cell", "stored_block", "search_block")
             .applyInArrow(_compare(threshold), "id bigint, links bigint, lowest bigint").checkpoint())
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = linked_groups(found.select(F.col("id").alias("a"), F.col("lowest").alias("b")))
    return (rows.select("id").join(links, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    (F.coalesce("component", "id") == F.col("id")).alias("kept")))
