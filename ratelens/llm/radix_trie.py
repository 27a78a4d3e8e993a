"""A compressed radix (Patricia) trie over byte strings that can shed subtrees."""

from __future__ import annotations

from collections.abc import Iterator

LABEL, CHILDREN, VALUE, BYTES = range(4)


def common_prefix(label: bytes, key: bytes, start: int) -> int:
    """Length of the longest prefix of ``label`` found in ``key`` at ``start``."""
    low, high = 0, min(len(label), len(key) - start)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[:middle], start):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Maps byte strings to values; whole strings are compared, never digests.

    A node is ``[label, children by first byte, value, bytes held below]``.
    ``shed`` detaches the heaviest subtree and leaves a stub without children:
    strings that lead into a stub are refused from then on, so equal strings
    always share one fate.
    """

    def __init__(self) -> None:
        self.root: list = [b"", {}, None, 0]
        self.strings = 0

    @property
    def held(self) -> int:
        return self.root[BYTES]

    def slot(self, key: bytes, default) -> object | None:
        """The value of ``key``, set to ``default`` on first sight; None below a stub."""
        node, at, path = self.root, 0, []
        while at < len(key):
            path.append(node)
            child = node[CHILDREN].get(key[at])
            if child is None:
                child = node[CHILDREN][key[at]] = [key[at:], {}, None, 0]
                for above in path:
                    above[BYTES] += len(key) - at
                child[BYTES] = len(key) - at
                node, at = child, len(key)
                break
            if not key.startswith(child[LABEL], at):
                same = common_prefix(child[LABEL], key, at)
                upper = [child[LABEL][:same], {child[LABEL][same]: child}, None, child[BYTES]]
                child[BYTES] -= same
                child[LABEL] = child[LABEL][same:]
                node[CHILDREN][key[at]] = child = upper
            at += len(child[LABEL])
            node = child
            if node[CHILDREN] is None:
                return None
        if node[VALUE] is None:
            node[VALUE] = default
            self.strings += 1
        return node[VALUE]

    def items(self, node: list | None = None, before: bytes = b"") -> Iterator[tuple[bytes, object]]:
        """Every (string, value) below a node."""
        waiting = [(before, node or self.root)]
        while waiting:
            before, node = waiting.pop()
            key = before + node[LABEL]
            if node[VALUE] is not None:
                yield key, node[VALUE]
            waiting += [(key, child) for child in (node[CHILDREN] or {}).values()]

    def shed(self) -> list[tuple[bytes, object]]:
        """Detach the heaviest subtree that holds at most half of the bytes, or a leaf."""
        before, path = b"", [self.root]
        while True:
            node = path[-1]
            before += node[LABEL] if len(path) > 1 else b""
            below = [child for child in node[CHILDREN].values() if child[CHILDREN] is not None]
            if not below:
                break
            heaviest = max(below, key=lambda child: child[BYTES])
            path.append(heaviest)
            if heaviest[BYTES] * 2 <= self.held:
                break
        node = path[-1]
        if node is self.root:
            return []
        before = b"".join(above[LABEL] for above in path[:-1])
        found = list(self.items(node, before))
        lost = node[BYTES] - len(node[LABEL])
        for above in path[:-1]:
            above[BYTES] -= lost
        node[CHILDREN], node[VALUE], node[BYTES] = None, None, len(node[LABEL])
        self.strings -= len(found)
        return found
