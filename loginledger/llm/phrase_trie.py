"""Counts of word sequences in a bounded amount of memory.

Words are numbered, and a sequence is the bytes of its four-byte word ids.  The root of a
shallow trie leads from a sequence's first id to a hash container, which holds the remaining
bytes of each sequence with its count.  A container that grows too large bursts into a
branch with a container for every second id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

ID_BYTES = 4
#: Sequences that a container holds before it bursts.
BURST = 4096


class Branch(dict):
    """Second word id -> container."""

    def count(self, rests: Sequence[bytes]) -> int:
        """Count sequences and return how many of them are new."""
        below: dict[bytes, list[bytes]] = {}
        for rest in rests:
            below.setdefault(rest[:ID_BYTES], []).append(rest[ID_BYTES:])
        return sum(self.setdefault(second, Container()).count(left) for second, left in below.items())

    def entries(self) -> Iterator[tuple[bytes, int]]:
        for second, container in self.items():
            for rest, n in container.items():
                yield second + rest, n


class Container(Counter):
    """Remaining bytes of a sequence -> count."""

    def count(self, rests: Sequence[bytes] | dict[bytes, int]) -> int:
        before = len(self)
        self.update(rests)
        return len(self) - before

    def entries(self) -> Iterator[tuple[bytes, int]]:
        yield from self.items()

    def burst(self) -> Branch:
        branch = Branch()
        for rest, n in self.items():
            branch.setdefault(rest[:ID_BYTES], Container())[rest[ID_BYTES:]] = n
        return branch


class PhraseTrie:
    def __init__(self, burst_size: int = BURST):
        self.root: dict[bytes, Branch | Container] = {}
        self.size, self.burst_size = 0, burst_size

    def add(self, first: bytes, rests: Sequence[bytes] | dict[bytes, int]) -> None:
        """Count sequences that begin with the word id ``first``.

        Single words have an empty ``first``, and may come with their counts.
        """
        node = self.root.get(first)
        if node is None:
            node = self.root[first] = Container()
        self.size += node.count(rests)
        if isinstance(node, Container) and len(node) > self.burst_size and len(next(iter(rests))) > ID_BYTES:
            self.root[first] = node.burst()

    def spill(self, keep: int) -> Iterator[list[tuple[bytes, int]]]:
        """Take out whole subtrees, the largest first, until at most ``keep`` sequences are left."""
        sizes = {first: sum(map(len, node.values())) if isinstance(node, Branch) else len(node) for first, node in self.root.items()}
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            self.size -= sizes[first]
            yield [(first + rest, n) for rest, n in self.root.pop(first).entries()]
