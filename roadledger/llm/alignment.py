"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment's start into this many low bits.
_POSITION_BITS = 32


class Alignment(NamedTuple):
    """An alignment score and its start and end word offsets in the passage."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment of ``query`` against ``passage``.

    The scoring matrix is filled row by row, keeping only the last row. The gap penalty is linear,
    so gaps along a row can be computed with a cumulative maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    match, mismatch, gap = (score << _POSITION_BITS for score in (MATCH, MISMATCH, GAP))
    gap_penalties = initial_row * gap
    row, best = initial_row, initial_row.copy()
    for word in query:
        candidates = np.maximum(initial_row, row + gap)
        diagonal = row[:-1] + np.where(passage == word, match, mismatch)
        np.maximum(candidates[1:], diagonal, out=candidates[1:])
        row = np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int((best >> _POSITION_BITS).argmax())
    return Alignment(*divmod(int(best[end]), 1 << _POSITION_BITS), end)
