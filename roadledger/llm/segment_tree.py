"""A segment tree of character and token counts over the spans of a text."""

from __future__ import annotations

import numpy as np

CHARS, TOKENS = range(2)


class SegmentTree:
    """An array-backed complete binary tree: node 1 is the root, and node n has children 2n, 2n + 1.

    The leaves represent consecutive spans of the text, any of which may be empty.
    """

    def __init__(self, sums: np.ndarray) -> None:
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> SegmentTree:
        """Build a tree from leaves given as (character count, token count) pairs."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree.assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> SegmentTree:
        return cls(np.frombuffer(bytearray(data), "<i4").reshape(-1, 2))

    def to_bytes(self) -> bytes:
        return self.sums.tobytes()

    @property
    def n_tokens(self) -> int:
        return self.sums.item(1, TOKENS)

    @property
    def leaves(self) -> np.ndarray:
        return self.sums[self.width :]

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to a character position."""
        position = max(min(position, self.sums.item(1, CHARS) - 1), 0)
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= (middle := start + self.sums.item(node, CHARS)):
                node, start = node + 1, middle
        return node - self.width, start, start + self.sums.item(node, CHARS)

    def assign(self, start: int, leaves: np.ndarray) -> None:
        """Overwrite the leaves from index ``start`` and recompute only their ancestors' sums."""
        low = self.width + start
        high = self.width + start + len(leaves)
        self.sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.sums[2 * low : 2 * high]
            np.add(children[::2], children[1::2], out=self.sums[low:high])

    def replaced(self, start: int, stop: int, leaves: np.ndarray) -> SegmentTree:
        """Return a tree with leaves ``[start, stop)`` replaced. Earlier leaves keep their indices.

        The tree is updated in place if the new leaves fit. Otherwise it is rebuilt from the stored
        counts, with spare capacity where the text has grown.
        """
        padding = np.zeros((abs(stop - start - len(leaves)), 2), "<i4")
        if len(leaves) <= stop - start:
            self.assign(start, np.concatenate([leaves, padding]))
            return self
        suffix = self.leaves[stop:]
        suffix = suffix[suffix[:, CHARS] > 0]
        return self.over(np.concatenate([self.leaves[:start], leaves, padding, suffix]))
