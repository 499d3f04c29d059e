"""A compressed radix trie over byte strings that can spill its largest subtrees to free memory."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np

TERMINAL_BYTES = 600
MEMBER_BYTES = 200


@dataclass
class TerminalNode:
    """A distinct key and its members.

    ``owner`` is the smallest identifier seen, and ``owning_member`` is the index of its member.
    """

    key: bytes
    owner: Any
    weight: int = 0
    members: list = field(default_factory=list)
    owning_member: int = 0

    def add(self, identifier: Any, member: Any, weight: int) -> None:
        if identifier < self.owner:
            self.owner, self.owning_member = identifier, len(self.members)
        self.members.append(member)
        self.weight += weight


@dataclass
class _Node:
    """The node for prefix ``key[:depth]``. Edges reference stored keys to avoid copying bytes."""

    key: bytes
    depth: int
    children: dict[bytes, "_Node"] = field(default_factory=dict)
    terminal: TerminalNode | None = None


class PatriciaTrie:
    """A trie of distinct byte strings, partitioned into subtrees by first byte."""

    def __init__(self) -> None:
        self._subtrees: dict[bytes, _Node] = {}
        self._subtree_bytes: dict[bytes, int] = {}
        self.held_bytes = 0

    def insert(self, key: bytes, identifier: Any, member: Any, weight: int = 1) -> None:
        """Record ``weight`` occurrences of ``key`` for ``member`` under ``identifier``."""
        node, added_bytes = self._reach(key), MEMBER_BYTES
        if node.terminal is None:
            node.terminal = TerminalNode(key, identifier)
            added_bytes += len(key) + TERMINAL_BYTES
        node.terminal.add(identifier, member, weight)
        self._subtree_bytes[key[:1]] = self._subtree_bytes.get(key[:1], 0) + added_bytes
        self.held_bytes += added_bytes

    def spill(self, keep_bytes: int = 0) -> Iterator[list[TerminalNode]]:
        """Evict subtrees, largest first, until at most ``keep_bytes`` remain.

        Yields the terminal nodes of each evicted subtree.
        """
        while self.held_bytes > keep_bytes:
            first_byte = max(self._subtree_bytes, key=self._subtree_bytes.get)
            self.held_bytes -= self._subtree_bytes.pop(first_byte)
            nodes = [self._subtrees.pop(first_byte)]
            for node in nodes:
                nodes.extend(node.children.values())
            yield [node.terminal for node in nodes if node.terminal]

    def _reach(self, key: bytes) -> _Node:
        """Get or create the node for ``key``, splitting an edge if necessary."""
        siblings, depth = self._subtrees, 0
        while True:
            next_byte = key[depth : depth + 1]
            node = siblings.get(next_byte)
            if node is None:
                siblings[next_byte] = _Node(key, len(key))
                return siblings[next_byte]
            depth = _first_difference(key, node.key, depth, min(len(key), node.depth))
            if depth < node.depth:
                node = _Node(node.key, depth, {node.key[depth : depth + 1]: node})
                siblings[next_byte] = node
            if depth == len(key):
                return node
            siblings = node.children


def _first_difference(left_key: bytes, right_key: bytes, start: int, stop: int) -> int:
    left = left_key[start:stop]
    right = right_key[start:stop]
    if left == right:
        return stop
    return start + int(
        np.argmax(np.frombuffer(left, np.uint8) != np.frombuffer(right, np.uint8))
    )
