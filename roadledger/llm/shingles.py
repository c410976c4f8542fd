"""Word shingling and exact Jaccard similarity checks."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadledger.llm.frames import Columns, map_batches
from roadledger.llm.ragged import lengths_to_bounds, flat_values, concat_ranges
from roadledger.llm.words import Words, hash_ngrams


@dataclass(frozen=True)
class JaccardThreshold:
    """The minimum Jaccard similarity of shingle sets, in ``percent``, for two texts to match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word at least, and percent must be from 1 to 100"
            )

    def reached(self, intersection_size, left_size, right_size):
        """Return whether sets of these sizes meet the threshold. Accepts arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and the per-text bounds."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so that a non-empty text shorter than a shingle still produces one.
        padded_bounds = lengths_to_bounds(words.counts + width - 1)
        padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
        padded_hashes[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = hash_ngrams(padded_hashes, width)[
            concat_ranges(padded_bounds[:-1], counts)
        ]
        bounds = lengths_to_bounds(counts)
        for start, end in pairwise(bounds.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[bounds] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the (``doc_id``, ``other``) pairs whose full ``shingles`` sets meet the threshold.

    A document that appears in many pairs should be on the ``other`` side, which is joined last.
    """

    def filter_similar_pairs(
        ids: pa.Array, other_ids: pa.Array, *shingle_columns: pa.Array
    ) -> Columns:
        (left, left_bounds), (right, right_bounds) = map(flat_values, shingle_columns)
        set_pairs = zip(
            np.split(left, left_bounds[1:-1]), np.split(right, right_bounds[1:-1])
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        is_similar = threshold.reached(
            intersection_sizes, np.diff(left_bounds), np.diff(right_bounds)
        )
        return ids.filter(is_similar), other_ids.filter(is_similar)

    joined = pairs.join(shingle_sets, "doc_id").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    joined = joined.select("doc_id", "other", "shingles", "other_shingles")
    return map_batches(joined, filter_similar_pairs, "doc_id bigint, other bigint")
