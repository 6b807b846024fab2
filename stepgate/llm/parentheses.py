"""An ordered tree encoded as balanced parentheses, navigated with a range min-max tree over the excess values.

Implements Navarro and Sadakane, "Fully functional static and dynamic succinct trees" (2014).
A node is identified by the position of its opening parenthesis. All operations take arrays of positions.
"""

from __future__ import annotations

import numpy as np

_BLOCK_BITS = 16


class RankedBits:
    """A packed bit vector that supports rank queries by storing the number of set bits before each block."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(_BLOCK_BITS - len(bits) % _BLOCK_BITS, bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u2")
        counts = np.bitwise_count(self._blocks).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        return self._before[block] + np.bitwise_count(
            self._blocks[block] & (1 << offset) - 1
        )


class Parentheses:
    """A balanced-parentheses tree, where a set bit in `bits` denotes an opening parenthesis."""

    def __init__(self, bits: np.ndarray):
        self.opens = RankedBits(bits)
        self.leaves = RankedBits(bits & ~np.append(bits[1:], True))
        blocks = self.excess(
            np.arange((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS)
        ).reshape(-1, _BLOCK_BITS)
        # Binary heap layout: node `i` covers its children `2 * i` and `2 * i + 1`, and the blocks are the leaves.
        self._n_blocks = 1 << len(blocks).bit_length()
        self._least, self._most = np.full(2 * self._n_blocks, len(bits)), np.full(
            2 * self._n_blocks, -len(bits)
        )
        for bounds, ufunc in ((self._least, np.minimum), (self._most, np.maximum)):
            bounds[self._n_blocks : self._n_blocks + len(blocks)] = ufunc.reduce(
                blocks, axis=1
            )
            level = self._n_blocks
            while level := level // 2:
                bounds[level : 2 * level] = ufunc.reduce(
                    bounds[2 * level : 4 * level].reshape(-1, 2), axis=1
                )

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Count the unclosed parentheses before each position. For a node, this is its depth."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's matching closing parenthesis."""
        return self._search(nodes, self.excess(nodes), step=1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. `nodes` must not contain the root."""
        return self._search(nodes, self.excess(nodes) - 1, step=-1)

    def _search(
        self, positions: np.ndarray, targets: np.ndarray, step: int
    ) -> np.ndarray:
        """Search forward (`step=1`) or backward (`step=-1`) for the nearest position with each target excess."""
        matches = self._scan(positions + step, positions // _BLOCK_BITS, targets, step)
        unresolved = np.flatnonzero(matches < 0)
        heap_nodes, targets = (
            self._n_blocks + positions[unresolved] // _BLOCK_BITS,
            targets[unresolved],
        )
        near_side = int(step < 0)

        def contains_target(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
            return (self._least[candidates] <= targets[queries]) & (
                targets[queries] <= self._most[candidates]
            )

        ascending = np.arange(len(unresolved))
        while len(ascending):
            current = heap_nodes[ascending]
            in_sibling = (current % 2 == near_side) & contains_target(
                current ^ 1, ascending
            )
            heap_nodes[ascending], ascending = (
                np.where(in_sibling, current ^ 1, current // 2),
                ascending[~in_sibling],
            )
        while len(descending := np.flatnonzero(heap_nodes < self._n_blocks)):
            near_child = 2 * heap_nodes[descending] + near_side
            heap_nodes[descending] = np.where(
                contains_target(near_child, descending), near_child, near_child ^ 1
            )
        blocks = heap_nodes - self._n_blocks
        matches[unresolved] = self._scan(
            blocks * _BLOCK_BITS + near_side * (_BLOCK_BITS - 1), blocks, targets, step
        )
        return matches

    def _scan(
        self, positions: np.ndarray, blocks: np.ndarray, targets: np.ndarray, step: int
    ) -> np.ndarray:
        """Scan from each position to its block boundary; return the first position with the target excess, or -1."""
        matches = np.full(len(positions), -1)
        active = np.arange(len(positions))
        while len(active):
            in_block = positions // _BLOCK_BITS == blocks[active]
            active = active[in_block]
            positions = positions[in_block]
            is_match = self.excess(positions) == targets[active]
            matches[active[is_match]] = positions[is_match]
            active = active[~is_match]
            positions = positions[~is_match] + step
        return matches
