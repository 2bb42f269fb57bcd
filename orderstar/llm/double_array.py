"""A double-array trie over 64-bit symbols that looks up very many sequences at once.

A state is a slot. The child of state s for digit d lies in slot base[s] + d if check says that this slot belongs to s.
Symbols are numbered and their numbers read as two digits, so no state has more children than one digit has values.
"""

from __future__ import annotations

import numpy as np

_PROBES = 64


class DoubleArray:
    """Trie of different sequences: sequence i is symbols[bounds[i]:bounds[i + 1]] and has a symbol or more."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray):
        self.symbols, coded = np.unique(symbols, return_inverse=True)
        self.digit_bits = max(1, (len(self.symbols).bit_length() + 1) // 2)
        digits = np.stack([coded >> self.digit_bits, coded & ((1 << self.digit_bits) - 1)])
        length = np.diff(bounds)
        node = np.zeros(len(length), dtype=np.int64)  # of the part of each sequence read so far
        edges, nodes = [np.zeros(1, dtype=np.int64)], 1
        for depth in range(2 * int(length.max(initial=0))):
            longer = np.flatnonzero(2 * length > depth)
            found, own = np.unique(node[longer] << self.digit_bits | digits[depth % 2, bounds[longer] + depth // 2], return_inverse=True)
            node[longer] = nodes + own
            edges.append(found)
            nodes += len(found)
        parent, digit = np.divmod(np.concatenate(edges), 1 << self.digit_bits)
        slots = self._place(parent, digit)
        #: Number of the sequence that ends in a state; states where none ends have the number of sequences.
        self.accepts = np.full(len(self.base), len(length), dtype=np.int32)
        self.accepts[slots[node]] = np.arange(len(length))

    def _place(self, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """Find slots for all nodes, those with many siblings first; node i > 0 is the child of `parent[i]` for `digit[i]`."""
        nodes, width = len(parent), 1 << self.digit_bits
        used = np.zeros(2 * nodes + width + 1, dtype=bool)
        used[0] = True  # the root
        slots, base = np.zeros(nodes, dtype=np.int64), np.zeros(nodes, dtype=np.int64)
        head = 1 + np.flatnonzero(np.append(True, parent[2:] != parent[1:-1])[: nodes - 1])
        count = np.diff(np.append(head, nodes))
        several = np.flatnonzero(count > 1)
        several = several[np.argsort(-count[several], kind="stable")]
        random = np.random.default_rng(0)
        for a, n in zip(head[several].tolist(), count[several].tolist()):
            children = digit[a : a + n]
            tries = random.integers(1, len(used) - width, _PROBES)
            free = ~used[tries[:, None] + children].any(axis=1)
            if free.any():
                at = tries[np.argmax(free)]
            else:
                at = len(used)
                used = np.append(used, np.zeros(width + at // 16, dtype=bool))
            used[at + children] = True
            slots[a : a + n] = at + children
            base[parent[a]] = at
        single = head[count == 1]
        slots[single] = np.flatnonzero(~used)[: len(single)]
        base[parent[single]] = slots[single] - digit[single]
        self.base = np.zeros(len(used) + 1, dtype=np.int32)  # the last slot is the end of all searches that fail
        self.check = np.full(len(used) + 1, -1, dtype=np.int32)
        self.base[slots] = base
        self.check[slots[1:]] = slots[parent[1:]]
        return slots

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        """The trie's own numbers of some symbols, -1 for those it does not have."""
        at = np.minimum(np.searchsorted(self.symbols, symbols), len(self.symbols) - 1)
        return np.where(self.symbols[at] == symbols, at, -1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The states that follow for the coded symbols; the last slot where there is none."""
        dead = len(self.base) - 1
        for digit in (codes >> self.digit_bits, codes & ((1 << self.digit_bits) - 1)):
            to = np.clip(self.base[states] + digit, 0, dead)
            states = np.where((codes >= 0) & (self.check[to] == states), to, dead)
        return states
