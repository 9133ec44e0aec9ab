"""Text operators against plain Python versions, on small rows with odd ones among them."""

import collections
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from courierflow.llm import byte_bpe, personal_data
from courierflow.llm.decontamination import find_contamination, remove_benchmark_passages
from courierflow.llm.language import excerpts, fit_languages, predict_language
from courierflow.llm.links import linked_groups
from courierflow.llm.ngram_join import _most_frequent, _sets, similar_document_groups
from courierflow.llm.workers import thrifty

DOCS = "doc_id long, text string, words string, n_hit long"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(words))


def test_linked_groups_follow_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (201, 200), (5, 5), (None, 3)]
    found = {r.id: r.component for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in [*range(41), 100]}, 200: 200, 201: 200}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_groups(texts: dict) -> dict:
    """Component of every document by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = [w for w in re.split(r"[ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1) if words else 0)}
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def test_similar_documents_equal_all_pairs(spark):
    rng = random.Random(4)
    texts: list = [None, "", "  \n", "a b", "A  b", "a b c", "one", "x " * 3000, "X " * 3000]
    passage = made_up_text(rng, 60)
    for _ in range(12):
        words = made_up_text(rng, rng.randint(5, 120)).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 8)):  # near copies, some of them below the threshold
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = made_up_text(rng, 1)
            texts.append(" ".join(words))
    texts += [passage + " " + made_up_text(rng, rng.randint(5, 25)) for _ in range(30)]
    docs = dict(enumerate(texts))
    rows = [(i, t, "clash", 1) for i, t in docs.items()]
    found = similar_document_groups(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_groups(docs)


def held_mb() -> int:
    """Memory of this process without mapped files."""
    with open("/proc/self/status", encoding="ascii") as file:
        return next(int(line.split()[1]) for line in file if line.startswith("RssAnon")) >> 10


def test_a_task_gives_back_its_memory():
    last = []

    def run(batches):
        arrays = [np.ones(8_000) for _ in range(3_200)]
        last.append(np.ones(8_000))  # stays, so that the memory below it isn't returned by itself
        yield from batches
        del arrays

    before = held_mb()
    during = [held_mb() for _ in thrifty(run)(iter([pa.record_batch({"id": [1]})]))]
    assert during[0] > before + 150
    assert held_mb() < before + 50


def test_shingles_of_a_batch_take_little_memory():
    words = [str(n) for n in range(50_000)]
    rng = random.Random(1)
    batch = pa.record_batch({"id": list(range(1000)), "text": [" ".join(rng.choices(words, k=500)) for _ in range(1000)]})
    tracemalloc.start()
    try:
        assert sum(map(len, _sets(5)(iter([batch])))) == 1000
        assert tracemalloc.get_traced_memory()[1] < 10 * batch.nbytes
    finally:
        tracemalloc.stop()


def test_similar_documents_with_null_and_repeated_ids(spark):
    rows = [(5, "a b c d e f", "", 0), (5, "a b c d e f", "", 0), (None, "a b c d e f", "", 0), (None, "else", "", 0)]
    found = similar_document_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert collections.Counter((r.doc_id, r.component_id) for r in found) == {(5, 5): 2, (None, 5): 1, (None, None): 1}
    assert similar_document_groups(spark.createDataFrame([], DOCS)).count() == 0


ITEMS = [(1, "The quick brown fox jumps over the lazy dog again and again"), (2, "short item"), (3, None), (4, ""),
         (None, "nobody's words here"), (2, "another text of item two")]


@pytest.mark.parametrize("limit", [1000, 3])
def test_contamination_is_found_in_any_number_of_passes(spark, limit):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = [(1, "Before, THE quick-brown fox jumps over the lazy dog again! after", "w", 9), (2, None, "w", 9),
            (3, "a short  ITEM; short item", "w", 9), (4, "the quick brown fox jumps", "w", 9),
            (5, "nobody s words here", "w", 9), (6, "", None, None)]
    found = find_contamination(spark.createDataFrame(docs, DOCS), benchmark, broadcast_windows=limit)
    got = {r.doc_id: (r.n_words, [tuple(h) for h in r.hits], r["items"]) for r in found.collect()}
    assert got == {1: (12, [(1, 11)], ["1"]), 2: (0, [], []), 3: (5, [(1, 5)], ["2"]), 4: (5, [], []),
                   5: (4, [(0, 4)], []), 6: (0, [], [])}
    assert found.columns == ["doc_id", "words", "n_hit", "n_words", "hits", "items"]


def test_passages_are_cut_and_clean_documents_stay(spark):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    docs = [(1, "Before. Short item! After é", "w", 9), (2, None, "w", 9), (3, "short item", "w", 9),
            (4, "short short item item", "w", 9), (5, "clean text", None, None)]
    kept = remove_benchmark_passages(spark.createDataFrame(docs, DOCS), benchmark)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "Before. ! After é", 2: None, 5: "clean text"}


@pytest.mark.parametrize("limit", [1000, 3])
def test_overlapping_passages_are_cut_whole_in_any_number_of_passes(spark, limit):
    benchmark = spark.createDataFrame([*ITEMS, (6, " ".join(f"w{i}" for i in range(40)))], "item_id long, text string")
    passage = " ".join(f"w{i}" for i in range(40))
    docs = [(1, f"Before {passage} after", "w", 9), (2, passage, "w", 9), (3, "short short item item", "w", 9),
            (4, f"short {passage} item, é", "w", 9), (5, None, None, None), (6, "", "w", 9), (7, "clean text", "w", 9),
            (7, "clean text", "w", 9)]
    kept = remove_benchmark_passages(spark.createDataFrame(docs, DOCS).withColumn("hits", F.lit("own")), benchmark,
                                     broadcast_windows=limit)
    assert kept.columns == ["doc_id", "text", "words", "n_hit", "hits"]
    assert sorted((r.doc_id, r.text, r.hits) for r in kept.where("text is not null").collect()) == [
        (1, "Before  after", "own"), (4, ", é", "own"), (6, "", "own"), (7, "clean text", "own"), (7, "clean text", "own")]
    assert kept.where("text is null").count() == 1


def test_tokens_equal_the_public_encoder(spark):
    path = byte_bpe.vocabulary_path(os.environ["TOKENIZER_DIR"])
    with open(path, encoding="ascii") as file:
        ranks = byte_bpe.read_ranks(file.read())
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("aab  \n\t'stre é漢😀1.,<|endoftext|>") for _ in range(rng.randint(0, 80)))
             for _ in range(400)] + ["a" * 50_000, "", None, "I'll they've"]
    rows = [(i, t, "w", 1) for i, t in enumerate(texts)]
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(spark.createDataFrame(rows, DOCS), path), path)
    for r in coded.collect():
        assert r.tokens == public.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_texts_are_split_together_as_the_pattern_splits_each():
    rng = random.Random(2)
    texts = ["".join(rng.choice("a\u00e9 \t\n\x1c\x85\xa0\u3000'strevlmd5\u0663.!\U0001f600") for _ in range(rng.randint(0, 40)))
             for _ in range(3000)] + [None, "", "'s", "'r", "e", " ", "'"]
    found, first = byte_bpe.split_texts(pa.array(texts))
    expected = [regex.findall(byte_bpe.SPLIT, text or "") for text in texts]
    assert [found[a:b].to_pylist() for a, b in zip(first, first[1:])] == expected


def test_perfect_hash_leaves_no_gap():
    keys = [str(i).encode() for i in range(2000)]
    slots = byte_bpe.PerfectHash(keys)
    assert sorted(map(slots, keys)) == list(range(2000))


def test_held_out_languages(spark):
    rng = random.Random(3)
    # Two made-up languages: words of different syllables.
    syllables = {"aa": ["ba", "ko", "mi", "tu"], "bb": ["schr", "elt", "ung", "ich"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 60))), lang, 1)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    model = fit_languages(docs.where("doc_id % 3 <> 1"))
    found = predict_language(docs.where("doc_id % 3 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.95 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "bako " * 9000)], "doc_id long, text string")
    assert [r.lang_pred for r in predict_language(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "aa"]
    nothing = fit_languages(docs.where("false"))
    assert {r.lang_pred for r in predict_language(odd, nothing).collect()} == {"und"}


def test_a_language_of_long_texts_only_is_learned(spark):
    # Made-up languages; the long texts begin in the other one.
    rows = [(i, "bako mitu " * 20, "aa") for i in range(20)]
    rows += [(i, "bako mitu " * 200 + "schrelt ungich " * 4000, "bb") for i in range(20, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert model.languages == ["aa", "bb"]
    new = spark.createDataFrame([(1, "ungich schrelt ungich"), (2, "mitu bako mitu")], "doc_id long, text string")
    assert [r.lang_pred for r in predict_language(new, model).orderBy("doc_id").collect()] == ["bb", "aa"]


def test_excerpts_reach_from_start_to_end(spark):
    texts = ["short", "é" * 20_000, "a" + "é" * 20_000 + "z", "".join(chr(0x4e00 + i // 10) for i in range(100_000))]
    found = [r.x for r in spark.createDataFrame([(t,) for t in texts], "text string").select(
        excerpts(F.col("text")).alias("x")).collect()]
    assert found[:2] == texts[:2]
    assert all(len(x) == 20_019 and x[0] == t[0] and x[-1] == t[-1] for x, t in zip(found[2:], texts[2:]))


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = spark.createDataFrame([(1, "clean text", None), (2, "é", None), (3, "12 !?", None), (4, None, None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


# All addresses and numbers below are made up.
@pytest.mark.parametrize("text, kind, source", [
    ("mail ann (at) mail dot org now", "email", "ann (at) mail dot org"),
    ("ann at mail dot org", "email", "ann at mail dot org"),
    ("write to аnn@exаmple.com!", "email", "аnn@exаmple.com"),
    ("call plus four four two zero seven nine four six zero nine five eight", "phone",
     "plus four four two zero seven nine four six zero nine five eight"),
])
def test_disguises_are_found_where_they_stand(text, kind, source):
    plain = personal_data.plain_spans(text)
    assert plain == []
    assert [(text[a:b], k) for a, b, k in personal_data.disguised_spans(text, plain)] == [(source, kind)]


@pytest.mark.parametrize("text", ["look at this dot here", "Meet me at noon dot We talk", "one at a time dot"])
def test_everyday_words_are_no_address(text):
    assert personal_data.disguised_spans(text, []) == []


@pytest.mark.parametrize("piece", [" ", "one ", "( ", " at ", "\n dot", "plus  ", "a-"])
def test_long_runs_are_read_once(piece):
    started = time.process_time()
    personal_data.disguised_spans("one" + piece * (1_000_000 // len(piece)) + "x", [])
    assert time.process_time() - started < 10


def test_one_disguise_is_enough(spark):
    # Made-up addresses and numbers; the last texts hold none, but letters whose other case is a look-alike or spells a digit.
    sources = {"john@gmail dot com": "email", "192 dot 168 dot 1 dot 10": "ip", "+1 555 867 five three zero nine": "phone",
               "ann\u2003at\u2003mail\u2003dot\u2003org": "email", "plus 4 4 20 7946 0958": "phone",
               "4111 1111 1111 111 one": "card", "ann (\u2003AT ) mail.org": "email"}
    rows = [(i, f"see {t}!", "w", 1) for i, t in enumerate([*sources, "Привет, П", "\u017fix or s\u0131x", "one"])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, DOCS)).orderBy("doc_id").collect()
    assert [[(s.kind, rows[r.doc_id][1][s.start:s.end], s.disguised) for s in r.spans] for r in found] == [
        *([(kind, t, True)] for t, kind in sources.items()), [], [], []]


def test_plain_identifiers_equal_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 14 <= len(digits) <= 19 and personal_data._luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]

    rng = random.Random(2)
    parts = ["1", "23", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "4111111111111111", "255", "\n"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        want = [(*m.span(), k) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert personal_data.plain_spans(text) == sorted(want, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_masked_texts(spark):
    rows = [(1, "b@x.com, +1 (555) 123-4567", "w", 1), (2, None, "w", 1), (3, "clean", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    assert [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()] == [
        "[EMAIL], [PHONE]", None, "clean"]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert spans == {1: [("email", 0, 7), ("phone", 9, 26)], 2: [], 3: []}


@pytest.mark.parametrize("limit, kept", [(0, 0), (10, 10), (600, 600), (5_000, 2_000)])
def test_most_frequent_shingles(spark, limit, kept):
    spread = F.shiftrightunsigned(F.xxhash64("id"), 12)
    counts = spark.range(2_000).select(spread.alias("shingle"), F.when(F.col("id") < 10, 20_000).otherwise(2).alias("df"))
    found = _most_frequent(counts, limit).select("df").toArrow()["df"].to_pylist()
    assert abs(len(found) - kept) <= 60
    assert found.count(20_000) == min(limit, 10)
