"""A compressed radix (Patricia) trie of byte strings, each with its owner."""

from __future__ import annotations

from collections.abc import Iterator


def shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving the part still in doubt."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class Node:
    __slots__ = ("edges", "owner", "count")

    def __init__(self) -> None:
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.owner: tuple | None = None
        self.count = 0


class RadixTrie:
    """Strings share the bytes of their common prefixes; the node where a string
    ends keeps the smallest owner inserted with it and how many rows it stands for."""

    def __init__(self) -> None:
        self.root = Node()
        self.held = 0

    def insert(self, text: bytes, owner: tuple, count: int = 1) -> None:
        node, rest = self.root, text
        while rest:
            label, below = node.edges.get(rest[0], (b"", None))
            if below is None:
                below = Node()
                node.edges[rest[0]] = (rest, below)
                self.held += len(rest)
                node = below
                break
            same = shared_length(label, rest)
            if same < len(label):
                middle = Node()
                middle.edges[label[same]] = (label[same:], below)
                node.edges[rest[0]] = (label[:same], middle)
                below = middle
            node, rest = below, rest[same:]
        node.count += count
        if node.owner is None or owner < node.owner:
            node.owner = owner

    def drain(self, after: bytes | None = None) -> Iterator[tuple[bytes, tuple, int]]:
        """Hand out (string, owner, count) and free them.

        With ``after``, the last of strings inserted in ascending order, only the
        subtrees beside its path go: no later string can reach them.
        """
        stack = [(b"", self.root, after)]
        while stack:
            prefix, node, rest = stack.pop()
            if node.owner is not None and rest != b"":
                yield prefix, node.owner, node.count
                node.owner, node.count = None, 0
            for first, (label, below) in list(node.edges.items()):
                on_path = rest is not None and rest[:1] == label[:1]
                stack.append((prefix + label, below, rest[len(label):] if on_path else None))
                if not on_path:
                    self.held -= len(label)
                    del node.edges[first]
