"""Language of a text by a string kernel over the n-grams it contains.

Two pieces of text are as similar as the share of byte n-grams (one to three
bytes) that both contain.  Landmark pieces span the space that a one-versus-rest
ridge regression works in (the Nyström method).  A text is scored piece by piece,
so long texts don't fill up with the n-grams of every language, and all pieces of a
batch are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courierflow.llm.words import blocks, text_bytes
from courierflow.llm.workers import prepare_workers, thrifty

#: Labelled texts per language that a model is fitted on.
TEXTS_PER_LANGUAGE = 400
#: A longer text, in characters, is represented by excerpts from all over it that have this length together.
LONGEST_TEXT = 20_000
EXCERPTS = 20
LANDMARKS = 300
RIDGE = 0.1
UNDETERMINED = "und"

PIECE_BYTES = 1024
_COLUMNS = 8192
_SPACED = np.arange(256, dtype=np.uint32)
_SPACED[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts cut into pieces: each one's text number, and its n-grams as a 0/1 row.

    N-grams are hashed to a fixed number of columns.  They don't reach into the
    next text, so a text's rows depend on nothing else.
    """
    content, offsets = text_bytes(pc.utf8_lower(texts))
    if not len(content):
        return
    letters = _SPACED[content]
    grams = []
    for n in range(1, 4):
        code = np.full(len(letters), n, np.uint32)
        for k in range(n):
            code[:len(letters) - k] = code[:len(letters) - k] * np.uint32(257) + letters[k:]
        column = (code * np.uint32(2654435761) >> np.uint32(19)).astype(np.int64)
        for k in range(1, n):
            last = offsets[1:] - k
            column[last[last >= offsets[:-1]]] = 0
        grams.append(column)
    counts = -(-np.diff(offsets) // PIECE_BYTES)
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[owner] + PIECE_BYTES * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    starts = np.append(starts, len(letters))
    for first in range(0, len(owner), 512):
        last = min(first + 512, len(owner))
        lengths = np.diff(starts[first:last + 1])
        row = np.repeat(np.arange(last - first) * _COLUMNS, lengths)
        present = np.zeros((last - first) * _COLUMNS, np.float32)
        for column in grams:
            present[row + column[starts[first]:starts[last]]] = 1
        present = present.reshape(-1, _COLUMNS)
        present[:, 0] = 0
        yield owner[first:last], present


@dataclass
class LanguageModel:
    """``weights`` turn a piece's n-gram row, scaled to length one, into a score per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Mean score of each text's pieces, one column per language."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, present in pieces(texts):
            norm = np.sqrt(np.maximum(present.sum(1), 1))
            np.add.at(total, owner, (present @ self.weights) / norm[:, None])
            np.add.at(count, owner, 1)
        return total / np.maximum(count, 1)[:, None]


def _scaled(present: np.ndarray) -> np.ndarray:
    return present.astype(np.float32) / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1)).astype(np.float32)


def excerpts(text: Column) -> Column:
    """The text itself or, of a long one, evenly spaced excerpts from its start to its end."""
    size = LONGEST_TEXT // EXCERPTS
    step = (F.length(text) - size) / (EXCERPTS - 1)
    spread = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
                         lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= LONGEST_TEXT, text).otherwise(F.array_join(spread, "\n"))


def fit_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, landmarks: int = LANDMARKS,
                  ridge: float = RIDGE) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each ``lang`` in ``labelled(doc_id, text, lang)``.

    The texts are picked by a hash of ``doc_id``, so the same rows give the same
    model.  Of long texts ``excerpts`` are used; null languages and null or empty
    texts are not.  Without any labelled text the model knows no language.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((_COLUMNS, 0), np.float32))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = usable.where(place < share[F.col("lang")]).select(
        "doc_id", excerpts(F.col("text")).alias("text"), "lang").toPandas()
    sample = sample.sort_values(["doc_id", "text"], kind="stable")
    texts = pa.array(sample["text"], pa.string())
    rows = [(owner, present) for begin, end in blocks(texts) for owner, present in
            ((o + begin, p.astype(bool)) for o, p in pieces(texts[begin:end]))]
    if not rows:
        return LanguageModel([], np.zeros((_COLUMNS, 0), np.float32))
    owner = np.concatenate([o for o, _ in rows])
    wanted = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()[owner]
    chosen = np.random.default_rng(0).permutation(len(owner))
    marks = np.sort(chosen[:landmarks])
    ends = np.cumsum([0, *(len(o) for o, _ in rows)])
    base = np.concatenate([_scaled(p[marks[(marks >= a) & (marks < a + len(p))] - a]) for a, (_, p) in zip(ends, rows)])
    kernel = np.concatenate([_scaled(p) @ base.T for _, p in rows]).astype(np.float64)
    values, vectors = np.linalg.eigh((base @ base.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = kernel @ root
    target = np.eye(len(languages))[wanted]
    balance = 1 / np.bincount(wanted, minlength=len(languages))[wanted][:, None]
    solved = np.linalg.solve(features.T @ (features * balance) + ridge / len(owner) * np.eye(features.shape[1]),
                             features.T @ (target * balance))
    return LanguageModel(languages, (base.T @ (root @ solved)).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``; only ``text`` is looked at.

    A null text and one without any letter are ``und`` with score 0.  Columns of
    the input with these names are replaced.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.select(*(c for c in docs.columns if c not in ("lang_pred", "score")))
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                texts = part.column("text")
                spoken = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                scores = np.column_stack([shared.value.scores(texts), np.full(len(texts), -np.inf)])
                best = np.where(spoken, scores.argmax(1), len(names) - 1)
                score = np.clip(scores[np.arange(len(best)), best], 0, 1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                                 names=schema.names)

    return docs.mapInArrow(thrifty(run), schema)
