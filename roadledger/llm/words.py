"""Vectorized word splitting and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.characters import LETTER, SPACE, byte_classes
from roadledger.llm.ragged import lengths_to_bounds, flatten_bytes, concat_ranges

# The multipliers and the increment of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


class Words:
    """Word spans in a batch of texts, from a byte mask. ``bounds`` delimits each text's words."""

    def __init__(
        self, data: np.ndarray, text_bounds: np.ndarray, is_word_byte: np.ndarray
    ) -> None:
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text_bounds] = False
        self.data = data
        self.starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        self.lengths = (
            np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1 - self.starts
        )
        self.bounds = np.searchsorted(self.starts, text_bounds)
        self.counts = np.diff(self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        data, bounds = flatten_bytes(texts)
        return cls(
            data, bounds, (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Lowercase texts and extract runs of Unicode letters and digits."""
        data, bounds = flatten_bytes(pc.utf8_lower(texts))
        return cls(data, bounds, byte_classes(data) >= LETTER)

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return mix(
                uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )

        hashes = (
            hash_chunks(self.starts, self.lengths)
            + self.lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(hashes, word_indices, mix(chunk_hashes + offsets.view(np.uint64)))
        return hashes

    def run_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of each text's ``width``-word n-grams, and per-text bounds."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= HASH_MULTIPLIERS[0]
    values ^= values >> 27
    values *= HASH_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_ngrams(
    hashes: np.ndarray, width: int, base: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Hash the window of ``width`` hashes starting at each position, truncated at the array end."""
    ngram_hashes = hashes.copy()
    for offset in range(1, width):
        ngram_hashes *= base
        ngram_hashes[:-offset] += hashes[offset:]
    return mix(ngram_hashes)
