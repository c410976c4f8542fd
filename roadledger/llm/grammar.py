"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 2000).

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass
replaces many distinct pairs. When two overlap, the more frequent one takes priority.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from roadledger.llm.ragged import as_lists, lengths_to_bounds
from roadledger.llm.words import GOLDEN_GAMMA

# A rule takes as much storage as four symbols and saves one symbol per use.
MIN_PAIR_COUNT = 5
# Stop once a pass shortens the sequence by less than this fraction.
MIN_COMPRESSION_GAIN = 0.03
# Use 16-bit symbols if that leaves room for this many rules, otherwise 32-bit.
MIN_RULE_CAPACITY = 8192


class Grammar(NamedTuple):
    """A grammar-compressed sequence of token ids.

    Symbols below ``len(alphabet)`` are terminals that index into ``alphabet``. Every other symbol
    expands to the two symbols of its rule. ``lengths`` holds each symbol's expanded length.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialize the four arrays from buffers of little-endian unsigned integers."""
        ids = np.frombuffer(alphabet, "<u4")
        dtype = _symbol_dtype(len(ids))
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        return cls(
            ids, pairs, np.frombuffer(lengths, "<u4"), np.frombuffer(sequence, dtype)
        )

    def to_bytes(self) -> list[bytes]:
        return [array.tobytes() for array in self]

    def expand(self) -> np.ndarray:
        """Decompress the full sequence, expanding each distinct symbol only once."""
        is_used = np.bincount(self.sequence, minlength=len(self.lengths)) > 0
        bounds = lengths_to_bounds(self.lengths * is_used)
        expansions = as_lists(
            self._descend(np.flatnonzero(is_used), 0, bounds[-1]), bounds
        )
        return expansions.take(self.sequence).flatten().to_numpy()

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        return self._descend(self.sequence, start, stop)

    def _descend(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        while True:
            bounds = lengths_to_bounds(self.lengths[symbols])
            first = np.searchsorted(bounds[1:], start, side="right")
            symbols = symbols[first : np.searchsorted(bounds, stop)]
            start = start - bounds[first]
            stop = stop - bounds[first]
            is_rule = symbols >= len(self.alphabet)
            if not is_rule.any():
                return self.alphabet[symbols]
            children = self.rules[symbols[is_rule] - len(self.alphabet)]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = children.ravel()


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of token ids into a grammar."""
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    dtype = _symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(dtype)[ids]
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), "<u4")
    while len(sequence) > MIN_PAIR_COUNT:
        previous_length = len(sequence)
        # Reserve half of the unused symbols for the longer phrases found in later passes.
        max_rules = (np.iinfo(dtype).max + 1 - len(lengths)) // 2
        sequence, new_rules = _replace_pairs(sequence, len(lengths), max_rules)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
        )
        if len(sequence) > (1 - MIN_COMPRESSION_GAIN) * previous_length:
            break
    return Grammar(alphabet, rules, lengths, sequence)


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, ...]:
    """Run one pass and return the shortened sequence and up to ``max_rules`` new rules."""
    dtype = sequence.dtype
    itemsize = sequence.itemsize
    pairs = np.ndarray(
        len(sequence) - 1, f"<u{2 * itemsize}", sequence, strides=itemsize
    ).copy()
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    top_pairs = unique_pairs[
        frequent[np.argsort(-counts[frequent], kind="stable")[:max_rules]]
    ]
    ranks = _ranks(pairs, top_pairs)

    merge_mask = ranks < len(top_pairs)
    # In a run of identical symbols a pair overlaps itself, so skip every second occurrence.
    tied = np.flatnonzero((ranks[1:] == ranks[:-1]) & merge_mask[1:]) + 1
    run_starts = np.maximum.accumulate(np.where(np.diff(tied, prepend=-1) > 1, tied, 0))
    merge_mask[tied[(tied - run_starts) % 2 == 0]] = False
    merge_mask[1:] &= ranks[1:] <= ranks[:-1]
    merge_mask[:-1] &= ranks[:-1] <= ranks[1:]

    positions = np.flatnonzero(merge_mask)
    merge_ranks = ranks[positions]
    is_used = np.bincount(merge_ranks, minlength=len(top_pairs)) > 0
    replaced = sequence.copy()
    replaced[positions] = (next_symbol - 1 + np.cumsum(is_used)).astype(dtype)[
        merge_ranks
    ]
    return replaced.compress(np.append(True, ~merge_mask)), top_pairs[is_used].view(
        dtype
    ).reshape(-1, 2)


def _ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or ``len(top_pairs)`` if it is not found.

    The hash table holds one pair per slot. On a collision, the less frequent pair is deferred to
    the next pass.
    """
    table_bits = (16 * len(top_pairs) + 1).bit_length()
    key_bits = 8 * pairs.itemsize

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (
            keys * pairs.dtype.type(GOLDEN_GAMMA >> 64 - key_bits)
            >> key_bits - table_bits
        )

    table = np.full(1 << table_bits, len(top_pairs), np.min_scalar_type(len(top_pairs)))
    np.minimum.at(
        table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=table.dtype)
    )
    ranks = table.take(hash_to_slots(pairs))
    return np.where(
        np.append(top_pairs, pairs[:1]).take(ranks) == pairs, ranks, len(top_pairs)
    )


def _symbol_dtype(alphabet_size: int) -> np.dtype:
    return np.dtype("<u2" if alphabet_size + MIN_RULE_CAPACITY <= 2**16 else "<u4")
