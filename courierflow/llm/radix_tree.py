"""An adaptive radix tree over byte strings, with compressed paths."""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix


class Few:
    """Up to 4, then up to 16 children: their first bytes side by side."""

    __slots__ = ("labels", "nodes", "room")

    def __init__(self) -> None:
        self.labels, self.nodes, self.room = bytearray(), [], 4

    def get(self, label: int) -> Node | None:
        at = self.labels.find(label)
        return None if at < 0 else self.nodes[at]

    def put(self, label: int, node: Node) -> Few | Indexed:
        at = self.labels.find(label)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            if self.room == 16:
                return Indexed(self).put(label, node)
            self.room = 16
        self.labels.append(label)
        self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[at] for at in sorted(range(len(self.nodes)), key=self.labels.__getitem__))


class Indexed:
    """Up to 48 children, found through a table of 256 small numbers."""

    __slots__ = ("places", "nodes")

    def __init__(self, few: Few) -> None:
        self.places, self.nodes = bytearray(256), list(few.nodes)
        for place, label in enumerate(few.labels, 1):
            self.places[label] = place

    def get(self, label: int) -> Node | None:
        place = self.places[label]
        return self.nodes[place - 1] if place else None

    def put(self, label: int, node: Node) -> Indexed | Direct:
        if self.places[label]:
            self.nodes[self.places[label] - 1] = node
            return self
        if len(self.nodes) == 48:
            return Direct(self).put(label, node)
        self.nodes.append(node)
        self.places[label] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class Direct:
    """One slot for every byte."""

    __slots__ = ("nodes",)

    def __init__(self, indexed: Indexed) -> None:
        self.nodes = [indexed.get(label) for label in range(256)]

    def get(self, label: int) -> Node | None:
        return self.nodes[label]

    def put(self, label: int, node: Node) -> Direct:
        self.nodes[label] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes that lead here from the parent, the value of the key that ends here, and what follows."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: object = None) -> None:
        self.path, self.value, self.children = path, value, Few()


def insert(root: Node, key: bytes, value: object) -> None:
    """Add a key, or replace its value.  The root's own path is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children = node.children.put(key[at], Node(key[at:], value))
            return
        if not key.startswith(child.path, at):
            shared = len(commonprefix([child.path, key[at:at + len(child.path)]]))
            upper = Node(child.path[:shared])
            child.path = child.path[shared:]
            upper.children.put(child.path[0], child)
            node.children = node.children.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.value = value
