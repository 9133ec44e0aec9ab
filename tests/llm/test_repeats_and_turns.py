"""Passage removal, the conversation trie and conversation repair against plain Python versions."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from courierflow.llm.conversation_repair import repair_conversations
from courierflow.llm.prefix_trie import conversation_turns, prefix_trie
from courierflow.llm.radix_tree import Direct, Indexed, Node, insert
from courierflow.llm.repeated_passages import COVER, PERIOD, remove_repeated_passages
from courierflow.llm.turn_repair import KINDS, Repairs

MESSAGES = "conv_id long, turn long, role string, text string, cost int"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeats(docs: dict, length: int) -> dict:
    """Number of words, number removed and the words kept, by looking up every passage."""
    first: dict = {}
    for doc_id in sorted(docs):
        words = words_of(docs[doc_id])
        for at in range(len(words) - length + 1):
            first.setdefault(tuple(words[at:at + length]), doc_id)
    out = {}
    for doc_id, text in docs.items():
        words, gone = words_of(text), set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at:at + length])] < doc_id:
                gone.update(range(at, at + length))
        out[doc_id] = len(words), len(gone), [w for at, w in enumerate(words) if at not in gone]
    return out


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [31, 50])
def test_repeated_passages_equal_lookup_of_every_passage(spark, length):
    rng = random.Random(length)

    def prose(n):
        return [rng.choice(["a", "B", "b", "dé", "end.", "x"]) + str(rng.randrange(40)) for _ in range(n)]

    shared = [prose(n) for n in (length - 1, length, length + 1, 200)]
    texts = [None, "", " \n\t", "one", "é " * 500, "é " * 500, " ".join(shared[3]).upper(), " ".join(shared[3])]
    for _ in range(60):
        words = prose(rng.randrange(40))
        for passage in rng.sample(shared, 2):
            words += passage[rng.randrange(3):] + prose(rng.randrange(30))
        texts.append(rng.choice([" ", "\n", "  \x0b"]).join(words))
    docs = dict(enumerate(texts))
    rows = [(text, doc_id, "kept", -1) for doc_id, text in docs.items()]
    found = remove_repeated_passages(spark.createDataFrame(rows, "text string, doc_id long, _text string, n_words int"), length)
    assert found.columns == ["text", "doc_id", "_text", "n_words", "n_removed"]
    rows = found.collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words_of(r.text)) for r in rows} == without_repeats(docs, length)
    assert all(r.text == docs[r.doc_id] for r in rows if not r.n_removed) and {r._text for r in rows} == {"kept"}


def test_passages_of_documents_without_or_with_equal_ids(spark):
    text = " ".join(map(str, range(60)))
    rows = [(None, text), (None, text), (3, text), (3, text), (4, "new " + text), (4, text), (4, "other")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [
        (0, text), (0, text), (3, text), (3, text), (4, ""), (4, "new "), (4, "other")]
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_radix_tree_grows_its_nodes_and_keeps_all_keys():
    rng = random.Random(2)
    keys = {bytes([a, b]) for a in range(256) for b in range(a % 60)} | {rng.randbytes(rng.randrange(1, 9)) for _ in range(900)}
    tree = Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        insert(tree, key, key)
    assert isinstance(tree.children, Direct) and isinstance(tree.children.get(40).children, Indexed)
    found, left = [], [(tree, b"")]
    while left:
        node, above = left.pop()
        if node.value:
            found.append((node.value, above + node.path))
        left.extend((child, above + node.path) for child in node.children)
    assert sorted(found) == sorted((key, key) for key in keys)


def made_up_conversations(rng: random.Random) -> list:
    """Messages of conversations that share openings, some with the odd rows that real ones have."""
    openings = [[(rng.choice(["user", "assistant"]), "é" * rng.randrange(9)) for _ in range(30)] for _ in range(3)]
    rows = [(c, t, role, text, 0) for c in range(70)
            for t, (role, text) in enumerate(rng.choice(openings)[:rng.randrange(1, 31)])]
    return rows + [(c, t, "user", "new", 0) for c in range(90, 95) for t in range(2)] + [
        (90, None, None, None, 0), (90, 1, "user", "new", 0), (91, None, "", "", 0), (-5, 3, None, "x", 0), (None, 0, "user", "no id", 0)]


def trie_of(messages: list, without_turns: list) -> list:
    """All nodes of the trie, from the set of members of every prefix."""
    turns: dict = defaultdict(list, {c: [] for c in without_turns})
    for conv_id, turn, role, text, _ in messages:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(m[2:] for m in sorted(rows)) for c, rows in turns.items()}
    members, below = defaultdict(list), defaultdict(list)
    for conv_id in sorted(told):
        for depth in range(len(told[conv_id]) + 1):
            members[told[conv_id][:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        if node:
            below[node[:-1]].append(node)
    return sorted((m[0], len(node), members[node[:-1]][0] if node else None, len(m), len(below[node]), leaves[node],
                   saved[node], hashlib.sha256(",".join(str(c) for c in m if told[c] == node).encode()).hexdigest())
                  for node, m in members.items())


@pytest.mark.parametrize("tree_keys", [4, 100_000])
def test_trie_equals_grouping_by_every_prefix(spark, tree_keys):
    messages = made_up_conversations(random.Random(7))
    turns = conversation_turns(spark.createDataFrame(messages, MESSAGES))
    bare = spark.createDataFrame([(500, []), (501, None), (None, [])], "conv_id long, turns array<string>")
    found = prefix_trie(turns.union(bare), tree_keys)
    assert sorted(tuple(row) for row in found.collect()) == trie_of(messages, [500, 501])


def test_trie_of_nothing(spark):
    assert prefix_trie(conversation_turns(spark.createDataFrame([], MESSAGES))).count() == 0


def cheapest_edits(kinds: str) -> tuple:
    """Cost and edits by trying ever dearer ones, one letter at a time."""
    left, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(left)
        if at == len(kinds) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(left, (cost + 3, edits + "I", at, following))
        if at < len(kinds):
            kind, more = kinds[at].lower(), 3 * kinds[at].isupper()
            heapq.heappush(left, (cost + 4, edits + "D", at + 1, last))
            if kind != "x":
                heapq.heappush(left, (cost + 3 + more, edits + "R", at + 1, following))
            if kind == following or (kind, last) == ("s", ""):
                heapq.heappush(left, (cost + more, edits + "K", at + 1, kind))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    cases = ["", "x", "ua" * 300] + ["".join(rng.choices(KINDS, k=rng.randrange(40))) for _ in range(400)]
    repairs = Repairs()
    for batch in (cases[:200], cases[200:], cases):
        assert repairs.cheapest(batch) == {kinds: cheapest_edits(kinds) for kinds in batch}


def test_repair_reports_faults_and_the_repaired_text(spark):
    rows = [(1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 3, "assistant", "Well", 0),  # cut short
            (2, 0, "user", "A?", 0), (2, 0, "user", "A?", 0), (2, 5, "assistant", "B.  \n", 0),  # said twice
            (3, None, None, None, 0), (4, 1, "assistant", "Alone.", 0), (5, 1, "tool", "Result!", 0),
            (None, 2, "assistant", "b.", 0), (None, 1, "user", "a.", 0)]
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert found == {
        1: (1, 0, 0, 1, 0, 3, "KKK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Well")]),
        2: (4, 0, 1, 0, 1, 4, "KDK", [("user", "A?"), ("assistant", "B.  \n")]),
        3: (0, 1, 0, 0, 0, 4, "D", []),
        4: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Alone.")]),
        5: (0, 0, 0, 0, 0, 4, "D", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "a."), ("assistant", "b.")])}
    assert repair_conversations(spark.createDataFrame([], MESSAGES)).count() == 0
