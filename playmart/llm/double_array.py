"""A double-array trie (Aoe, 1989) with vectorized matching from every position of a text."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

# This byte never occurs in valid UTF-8, so no match can span it.
SEPARATOR = 0xFF


@dataclass(frozen=True)
class DoubleArray:
    """A byte-level trie stored in flat arrays, with node 0 as the root.

    Byte b transitions from node n to ``base[n] + b`` if ``check[base[n] + b] == n``.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArray:
        """Build a trie that maps non-empty UTF-8 keys to non-negative values."""
        capacity = 256 * (sum(map(len, values)) + 2)
        used = bytearray(capacity)
        bases = {}
        parents = {}
        node_values = {}
        first_free, last_used, queue = 256, 255, deque([(0, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                node_values[node] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Most nodes have a single child, so use them to fill gaps left by branching nodes.
            first_free = used.find(0, first_free)
            min_slot = (
                first_free if len(children) == 1 else max(first_free, last_used - 256)
            )
            bases[node] = base = _find_free_base(used, list(children), min_slot)
            for byte, child_keys in children.items():
                used[base + byte], parents[base + byte] = 1, node
                last_used = max(last_used, base + byte)
                queue.append((base + byte, depth + 1, child_keys))

        def to_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(last_used + 257, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(to_array(bases, 0), to_array(parents, -1), to_array(node_values, -1))

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key found in ``data``, shortest first.

        ``data`` must end with ``SEPARATOR``.
        """
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int32)
        results, depth = [(starts[:0],) * 3], 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            active = np.flatnonzero(self.check[children] == nodes)
            starts = starts[active]
            nodes = children[active]
            depth = depth + 1
            values = self.value[nodes]
            matched = np.flatnonzero(values >= 0)
            results.append((starts[matched], starts[matched] + depth, values[matched]))
        return tuple(map(np.concatenate, zip(*results)))


def _find_free_base(used: bytearray, labels: list[int], min_slot: int) -> int:
    slot = used.find(0, min_slot)
    while any(used[slot - labels[0] + label] for label in labels):
        slot = used.find(0, slot + 1)
    return slot - labels[0]
