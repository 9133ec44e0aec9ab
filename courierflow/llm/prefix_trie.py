"""The trie of all conversations: which openings they share, and what storing those once would save.

Every turn becomes an id of 16 bytes, so a conversation is a byte string and two
conversations share their first turns exactly if their strings share as many
bytes.  The strings are sorted over the cluster, and each task builds an adaptive
radix tree over its range; of the tree's branches only those at whole turns are
nodes of the trie.

A range's first and last conversation may share openings with the neighbouring
ranges.  What a task knows of the nodes on these two paths is handed on as rows
of the same form and goes into trees of its own, until one is left.  All other
nodes are final where they are found, so an opening that very many conversations
share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.radix_tree import Node, insert
from courierflow.llm.workers import prepare_workers

#: Bytes of a turn's id: 12 of a digest of role and text, then the text's length in code points.
TURN_BYTES, DIGEST_BYTES = 16, 12
#: Conversations in one tree, at about a kilobyte each.
TREE_KEYS = 100_000
#: Conversation ids written into one row while those of equal conversations are gathered.
LISTED_IDS = 10_000

#: What is known of a key: its smallest conversation, the members, children, leaves and savings counted so far, and
#: the ids of the conversations that end there (in parts) or their fingerprint.
_KNOWN = "key binary, conv_id long, n long, kids long, leaves long, saved long, ids string, ends string"
#: Nodes found in one tree.  An open one has a ``key`` and is counted on; a node waits for its ``parent`` by name.
_FOUND = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, name binary, parent binary, key binary")
_NO_MEMBERS = hashlib.sha256().hexdigest()


def conversation_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, text)``: ``conv_id`` and ``turns``, a list of ids.

    Turns with the same role and text have the same id, 32 hexadecimal digits.
    They are ordered by turn, null first, and equal ones by role and by the start
    of the text; repeated rows stay.  A null role or text is an empty one.
    Messages without a ``conv_id`` are passed over.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn_id = F.concat(F.left(digest, F.lit(2 * DIGEST_BYTES)), F.lpad(F.hex(F.length(text)), 8, "0"))
    place = F.struct(F.col("turn").isNotNull(), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
                     turn_id.alias("id"))
    return (messages.where(F.col("conv_id").isNotNull())
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(place)).alias("turns"))
            .select("conv_id", F.col("turns.id").alias("turns")))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations in order of key and id as lists of ids, one or more for each key."""
    for batch in batches:
        out = []
        for key, group in groupby(zip(*map(pa.Array.to_pylist, batch.columns)), itemgetter(0)):
            ids = [conv_id for _, conv_id in group]
            for at in range(0, len(ids), LISTED_IDS):
                part = ids[at:at + LISTED_IDS]
                out.append((key, part[0], len(part), 0, 0, 0, ",".join(map(str, part)), None))
        yield _batch(out, _LISTS)


def _batches(rows: Iterable[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    kinds = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    rows = iter(rows)
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*part), fields)],
                                         [name for name, _ in fields])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*map(pa.Array.to_pylist, batch.columns)))


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(key, conv_id)`` in that order as lists of ids, one or more for each key."""
    def lists() -> Iterator[tuple]:
        for key, group in groupby(_rows(batches), itemgetter(0)):
            while ids := [conv_id for _, conv_id in islice(group, LISTED_IDS)]:
                yield key, ids[0], len(ids), 0, 0, 0, ",".join(map(str, ids)), None

    return _batches(lists(), _KNOWN)


@dataclass
class _Place:
    """One node of the trie, with what is counted below it."""

    n: int = 0
    conv_id: int | None = None
    kids: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    name: bytes | None = None
    depth: int = 0
    chars: int = 0
    above: _Place | None = None
    #: A key of the tree's edge that passes here: other trees may know more of this node.
    edge: bytes | None = None

    def add(self, n: int, conv_id: int | None, kids: int, leaves: int, saved: int) -> None:
        self.n, self.kids, self.leaves, self.saved = self.n + n, self.kids + kids, self.leaves + leaves, self.saved + saved
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)


def _known_places(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, _Place]]:
    """Each key with all that its rows tell.  Lists of ids come in ascending order and are only passed through."""
    for key, group in groupby(_rows(batches), itemgetter(0)):
        place, members = _Place(), None
        for _, conv_id, n, kids, leaves, saved, ids, ends in group:
            place.add(n, conv_id, kids, leaves, saved)
            place.ends = place.ends or ends
            if ids:
                members, ids = (members, "," + ids) if members else (hashlib.sha256(), ids)
                members.update(ids.encode())
        if members:
            place.ends = members.hexdigest()
        if place.kids:  # counted in other trees, where these children wait for it
            place.name = _name(key)
        yield key, place


def _name(key: bytes) -> bytes:
    return hashlib.sha256(key).digest()[:16]


def _places(tree: Node) -> list[_Place]:
    """The nodes of the trie in a radix tree, each after the one above it."""
    places = [tree.value or _Place()]
    left = [(child, places[0], b"") for child in tree.children]
    while left:
        node, above, begun = left.pop()
        path = begun + node.path
        whole = len(path) // TURN_BYTES
        for turn in range(1, whole + 1):
            place = node.value if turn == whole and node.value else _Place()
            place.depth, place.above = above.depth + 1, above
            place.chars = int.from_bytes(path[turn * TURN_BYTES - TURN_BYTES + DIGEST_BYTES:turn * TURN_BYTES], "big")
            places.append(place)
            above = place
        left.extend((child, above, path[whole * TURN_BYTES:]) for child in node.children)
    return places


def _grow_tree(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The nodes found in one range of keys; if that is the ``whole``, none is open."""
    tree, edge = Node(b""), None
    for key, place in _known_places(batches):
        if edge is None and not whole:
            place.edge = key
        edge = key, place
        if key:
            insert(tree, key, place)
        else:
            tree.value = place
    if edge is None:
        return
    if not whole:
        edge[1].edge = edge[0]
    places = _places(tree)
    for place in reversed(places):
        above = place.above
        if place.edge is not None:
            if above:
                above.edge = place.edge
            continue
        place.leaves = place.leaves or 1
        place.saved += (place.n - 1) * place.chars
        if above:
            above.add(place.n, place.conv_id, 1, place.leaves, place.saved)
    yield from _batches(filter(None, map(_found, places)), _FOUND)


def _found(place: _Place) -> tuple | None:
    above, name, parent, key = place.above, place.name, None, None
    if place.edge is not None:
        if not place.n:  # keys further down imply it
            return None
        key = place.edge[:place.depth * TURN_BYTES]
    elif above and above.edge is not None:
        parent = _name(above.edge[:above.depth * TURN_BYTES])
    known = above.conv_id if above and above.edge is None else None
    return (place.conv_id, place.depth, known, place.n, place.kids, place.leaves, place.saved, place.ends,
            name, parent, key)


def prefix_trie(conversations: DataFrame, tree_keys: int = TREE_KEYS) -> DataFrame:
    """One row per node of the trie of ``conversations(conv_id, turns)``, see ``conversation_turns``.

    A node is a distinct sequence of first turns; its members are the
    conversations that begin with it.  The root, of depth 0, has all of them.
    Returns ``conv_id`` (the smallest member, which names a node together with its
    ``depth``), ``parent_conv_id`` (the parent's, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself included),
    ``saved_tokens`` (code points saved in the subtree by storing each node's last
    text once) and ``ends_sha256``, a fingerprint of the conversations that end
    here: their ids in ascending order, joined by commas.  A conversation without
    turns, or with null for them, ends at the root.  Ids must be whole numbers and
    unique; rows without one are passed over.  Without conversations there is no
    node.  A task holds about ``tree_keys`` distinct conversations at once.
    """
    spark = conversations.sparkSession
    prepare_workers(spark)
    key = F.unhex(F.coalesce(F.array_join("turns", ""), F.lit("")))
    members = conversations.where(F.col("conv_id").isNotNull()).select(
        key.alias("key"), F.col("conv_id").cast("bigint").alias("conv_id")).checkpoint()
    # Equal conversations are spread by their ids as well, and meet again as a few long lists.
    known = (members.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
             .mapInArrow(_list_members, _KNOWN).checkpoint())
    trees = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-known.count() // tree_keys))
    levels = []
    while True:
        whole = trees == 1
        found = (known.repartitionByRange(trees, "key").sortWithinPartitions("key", "conv_id")
                 .mapInArrow(lambda batches, whole=whole: _grow_tree(batches, whole), _FOUND).checkpoint())
        levels.append(found.where("key is null"))
        if whole:
            break
        known = found.where("key is not null").select(
            "key", "conv_id", F.col("n_convs").alias("n"), F.col("n_children").alias("kids"), F.col("n_leaves").alias("leaves"),
            F.col("saved_tokens").alias("saved"), F.lit(None).cast("string").alias("ids"), F.col("ends_sha256").alias("ends"))
        trees = min(trees // 2, max(1, -(-known.count() // tree_keys)))
    nodes = reduce(DataFrame.union, levels)
    parents = nodes.where("name is not null").select(F.col("name").alias("parent"), F.col("conv_id").alias("_above"))
    placed = nodes.where("parent is null").unionByName(
        nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("_above")).drop("_above"))
    return placed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(_NO_MEMBERS)).alias("ends_sha256"))
