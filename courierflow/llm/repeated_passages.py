"""Remove long passages that an earlier document already holds.

A passage is a run of 50 words.  Comparing every run of every text would move
about as much data as eight bytes a word, so texts are first compared at few
places: runs of 20 words are hashed only where the word's number modulo 31 lies
in a difference cover.  Any two residues have a common offset into the cover,
so texts that share 50 words hold an equal 20-word run at such a place within
them.  Only passages around anchors that several documents hold are then hashed
in full and compared, which settles how far each match extends.  Of equal texts only
the first is compared; all of the others goes.

All grouping is by minimum or count and all joins are on hashes or ids, so a
passage that very many documents share is no burden to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.words import NOT_SPACE, Words, blocks
from courierflow.llm.workers import prepare_workers

PASSAGE_WORDS = 50
#: A perfect difference set: every residue modulo 31 is the difference of two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs that start at a place of the cover, in texts long enough for a passage."""
    at, found = words.windows(length - PERIOD + 1)
    row = np.repeat(np.arange(len(words.counts)), words.counts)[at]
    chosen = np.isin((at - words.first[row]) % PERIOD, COVER) & (words.counts[row] >= length)
    return at[chosen], found[chosen]


def _of_rows(ids: pa.Array, words: Words, at: np.ndarray, hashes: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """The distinct hashes of each text, next to its id."""
    rows = np.searchsorted(words.first, at, side="right") - 1
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows[new])), pa.array(hashes[new].view(np.int64))], names)


def _listed(column: pa.Array, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes listed for the rows of a block, and where each row's list starts."""
    part = column[begin:end]
    counts = part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return part.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.concatenate([[0], np.cumsum(counts)])


def _among(words: Words, at: np.ndarray, found: np.ndarray, listed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the runs found are listed for their own text."""
    inside = np.zeros(len(at), bool)
    edges = np.searchsorted(at, words.first)
    for row in np.flatnonzero(np.diff(starts)).tolist():
        span = slice(edges[row], edges[row + 1])
        inside[span] = np.isin(found[span], listed[starts[row]:starts[row + 1]])
    return inside


def _covered(at: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``length`` words that starts at one of ``at``."""
    change = np.zeros(total + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + length, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every word of a passage that also stands in a document with a smaller ``doc_id``.

    Returns the columns of ``docs`` with the ``text`` that is left, and adds
    ``n_words`` and ``n_removed``.  Words are what stands between ASCII white
    space, compared as they are.  Passages are judged on the texts as given, not
    on what is left of them; one that a document holds twice stays if no earlier
    document has it.  Null and empty texts have no words and stay as they are,
    as do documents without an id and those of fewer than ``length`` words.
    Rows with the same id are parts of one document.  ``length`` must be at
    least 31.  Columns named like the two added ones are replaced.
    """
    if length < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    prepare_workers(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    names, id_type = docs.columns, docs.schema["doc_id"].dataType

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                words = Words(batch.column("text")[begin:end], NOT_SPACE, exact_case=True)
                yield _of_rows(batch.column("doc_id")[begin:end], words, *_anchors(words, length), ["doc_id", "anchor"])

    def passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                listed, starts = _listed(batch.column("_hashes"), begin, end)
                if not len(listed):
                    continue
                words = Words(batch.column("text")[begin:end], NOT_SPACE, exact_case=True)
                at, found = _anchors(words, length)
                at = at[_among(words, at, found, listed, starts)]
                # A passage around an anchor starts up to a period before it.
                near = _covered(np.maximum(at - PERIOD + 1, 0), PERIOD, len(words.hashes) + PERIOD)
                start, passage = words.windows(length)
                yield _of_rows(batch.column("doc_id")[begin:end], words, start[near[start]], passage[near[start]],
                               ["doc_id", "passage"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                texts = batch.column("text")[begin:end]
                words = Words(texts, NOT_SPACE, exact_case=True)
                start, passage = words.windows(length)
                repeated = start[_among(words, start, passage, *_listed(batch.column("_hashes"), begin, end))]
                copy = batch.column("_copy")[begin:end].to_numpy(zero_copy_only=False) & (words.counts >= length)
                gone = _covered(repeated, length, len(words.hashes)) | np.repeat(copy, words.counts)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
                columns = [batch.column(name)[begin:end] for name in names]
                if removed.any():
                    columns[names.index("text")] = _without(texts, words, gone, removed)
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words.counts.astype(np.int64)), pa.array(removed.astype(np.int64))],
                    [*names, "n_words", "n_removed"])

    def hashes_of(name: str) -> T.StructType:
        return T.StructType([T.StructField("doc_id", id_type), T.StructField(name, T.LongType())])

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.md5("text").alias("copy"))
    originals = texts.groupBy("copy").agg(F.min("doc_id").alias("_first"))
    copies = texts.join(originals, "copy").where("doc_id > _first").select("doc_id", F.lit(None).cast("bigint"), "copy")

    def with_hashes(rows: DataFrame, name: str) -> DataFrame:
        # Both uses have the same left side, so the texts are shuffled once.
        marks = rows.select("doc_id", F.col(name).alias("hash"), F.lit(None).cast("string").alias("copy")).union(copies)
        lists = marks.groupBy("doc_id").agg(F.collect_list("hash").alias("_hashes"), F.collect_set("copy").alias("_copies"))
        copy = F.coalesce(F.array_contains("_copies", F.md5("text")), F.lit(False))
        return docs.join(lists, "doc_id", "left").withColumn("_copy", copy).select(*names, "_hashes", "_copy")

    anchors = (docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
               .mapInArrow(anchor_rows, hashes_of("anchor")))
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    passages = (with_hashes(anchors.join(shared, "anchor"), "anchor").where("not _copy")
                .mapInArrow(passage_rows, hashes_of("passage")))
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("_first"))
    later = passages.join(first, "passage").where("doc_id > _first")
    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return with_hashes(later, "passage").mapInArrow(cut, T.StructType(docs.schema.fields + added.fields))


def _without(texts: pa.Array, words: Words, gone: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without the words that are gone; white space around a gap stays."""
    out = texts.to_pylist()
    for row in np.flatnonzero(removed).tolist():
        first, last = words.first[row], words.first[row + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone[first:last], [0]]))) + first
        ends = [words.offsets[row], *words.end[edges[1::2] - 1].tolist()]
        begins = [*words.begin[edges[::2]].tolist(), words.offsets[row + 1]]
        out[row] = b"".join(words.lowered[a:b].tobytes() for a, b in zip(ends, begins)).decode()
    return pa.array(out, texts.type)
