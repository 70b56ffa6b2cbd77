"""A double-array trie over byte strings (Aoe, 1989), with vectorized lookup from many start positions."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie in which byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0. ``value`` holds the value of the key that ends at each state, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        base, check, value = {}, {}, {}
        occupied = bytearray(_ALPHABET_SIZE)
        next_free = _ALPHABET_SIZE
        queue = deque([(0, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[state] = values[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            # Single-child nodes fill the gaps; branching nodes only probe the sparse tail of the array.
            start = (
                next_free
                if len(children) == 1
                else max(next_free, len(occupied) - 4 * _ALPHABET_SIZE)
            )
            base[state] = offset = _find_free_offset(occupied, list(children), start)
            for byte, group in children.items():
                occupied[offset + byte], check[offset + byte] = 1, state
                queue.append((offset + byte, depth + 1, group))
            next_free = occupied.find(0, next_free)
        return cls(
            *(
                _to_dense_array(entries, len(occupied), fill_value)
                for entries, fill_value in ((base, 0), (check, -1), (value, -1))
            )
        )

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, values) for all keys found in ``data``, by ascending length.

        A key that starts at position ``p`` must end by ``limits[p]``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            valid = np.flatnonzero(self.check[next_states] == states)
            starts = starts[valid]
            states = next_states[valid]
            length = length + 1
            values = self.value[states]
            terminal = np.flatnonzero(values >= 0)
            yield length, starts[terminal], values[terminal]
            in_bounds = np.flatnonzero(starts + length < limits[starts])
            starts = starts[in_bounds]
            states = states[in_bounds]


def _find_free_offset(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the lowest offset at which every label's slot is free, probing from slot ``start``."""
    slot = start
    while True:
        occupied.extend(bytes(max(0, slot + 2 * _ALPHABET_SIZE - len(occupied))))
        if not any(occupied[slot + label - labels[0]] for label in labels):
            return slot - labels[0]
        slot = occupied.find(0, slot + 1)


def _to_dense_array(entries: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    array = np.full(size, fill_value, np.int32)
    array[list(entries)] = list(entries.values())
    return array
