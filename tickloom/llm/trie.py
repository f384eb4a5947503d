"""A double-array trie of byte strings with vectorized prefix search."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256
_MAX_PLACEMENT_ATTEMPTS = 64


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node ``n`` transitions to ``base[n] + b`` on byte ``b`` if ``check[base[n] + b] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\1" * _ALPHABET_SIZE)
        nodes = {}
        terminals = {}
        search_start = first_free = _ALPHABET_SIZE
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                terminals[node] = entries[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not branches:
                continue
            min_label, *other_labels = branches
            if 1 in occupied[-2 * _ALPHABET_SIZE :]:
                occupied.extend(bytes(16 * _ALPHABET_SIZE))
            first_free = occupied.find(0, first_free)
            slot, attempts = (
                occupied.find(0, search_start) if other_labels else first_free
            ), 0
            while any(occupied[slot - min_label + byte] for byte in other_labels):
                slot, attempts = occupied.find(0, slot + 1), attempts + 1
            if attempts > _MAX_PLACEMENT_ATTEMPTS:
                search_start = slot
            nodes[node] = (slot - min_label, list(branches))
            for byte, group in branches.items():
                occupied[slot - min_label + byte] = 1
                stack.append((slot - min_label + byte, depth + 1, group))

        base, check, value = (
            np.full(len(occupied), fill, np.int32) for fill in (0, -1, -1)
        )
        for node, (offset, labels) in nodes.items():
            base[node] = offset
            for byte in labels:
                check[offset + byte] = node
        value[list(terminals)] = list(terminals.values())
        return cls(base, check, value)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and value of every key matching at ``starts`` within ``limits``."""
        matches = [(starts[:0], starts[:0], self.value[:0])]
        nodes, depth = np.zeros(len(starts), np.int32), 0
        while len(starts):
            children = self.base[nodes] + data[starts + depth]
            depth += 1
            has_child = self.check[children] == nodes
            values = self.value[children]
            matched = np.flatnonzero(has_child & (values >= 0))
            matches.append((starts[matched], starts[matched] + depth, values[matched]))
            active = np.flatnonzero(has_child & (starts + depth < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = children[active]
        return tuple(map(np.concatenate, zip(*matches)))
