"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a subset of their MinHash values, so documents with a long common
prefix are adjacent. A label has two parts: the ``root``, a hash of the minimum matching prefix that
serves as the bucket key, and the ``path`` below it, with one byte per additional level. A
document's *region* is its highest ancestor node with at most ``region_size`` documents: the root
in a sparse bucket, or a deeper node in a dense bucket of similar texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from roadledger.llm.frames import Columns, map_batches
from roadledger.llm.ragged import iter_batch_slices
from roadledger.llm.shingles import JaccardThreshold
from roadledger.llm.words import GOLDEN_GAMMA, mix

PATH_LEVELS = 8
# Small enough for a batch to stay in the CPU cache while all permutations are applied.
SHINGLES_PER_BATCH = 1 << 16

NEIGHBOUR_SCHEMA = "doc_id bigint, other bigint, common int, crowd bigint, depth int"


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate pair generation.

    The number of trees is chosen so that two texts exactly at the similarity threshold share no
    root with probability at most ``miss_chance``. This false negative rate falls steeply as
    similarity increases.
    """

    resemblance: JaccardThreshold = JaccardThreshold()
    root_depth: int = 5
    region_size: int = 8
    miss_chance: float = 1e-6

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - (self.resemblance.percent / 100) ** self.root_depth
        return (
            math.ceil(math.log(self.miss_chance, tree_miss_rate))
            if tree_miss_rate
            else 1
        )

    def labels(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row per shingle set, with the root and path of each tree interleaved."""
        depth = self.root_depth + PATH_LEVELS
        levels = _compute_minhashes(shingles, bounds, depth * self.trees).reshape(
            depth, self.trees, -1
        )
        roots = np.arange(self.trees, dtype=np.uint64)[:, None]
        for level in levels[: self.root_depth]:
            roots = mix(roots * GOLDEN_GAMMA + level)
        paths = np.zeros_like(roots)
        for level in levels[self.root_depth :]:
            paths = (paths << 8) | (level * GOLDEN_GAMMA >> 56)
        return (
            np.stack([roots.T, paths.T], axis=2)
            .reshape(-1, 2 * self.trees)
            .view(np.int64)
        )

    def neighbours(self, signatures: DataFrame) -> DataFrame:
        """Generate candidate pairs from documents with ``labels`` and ``n_shingles`` columns.

        Each row pairs ``doc_id`` with ``other``, and ``common`` is their common prefix length.
        ``crowd`` is null if their bucket is a single region. Otherwise it holds the bucket's root,
        ``depth`` is the depth of the document's region, and every document in the bucket also gets
        a membership row with a null ``other``.

        The sort uses range partitioning, so even the largest bucket is spread evenly across tasks.
        """

        def get_label(tree):
            root = col("labels")[2 * tree]
            path = col("labels")[2 * tree + 1]
            return struct(root.alias("root"), path.alias("path"))

        leaves = inline(array(*map(get_label, range(self.trees))))
        sorted_df = signatures.select(leaves, "doc_id", "n_shingles").orderBy(
            "root", "path", "doc_id"
        )
        return map_batches(sorted_df, self._neighbours_in, NEIGHBOUR_SCHEMA)

    def _neighbours_in(self, *columns: pa.Array) -> Columns:
        roots, paths, ids, sizes = (column.to_numpy() for column in columns)

        def common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            diff_bits = (paths[left] ^ paths[right]).view(np.uint64)
            shared_levels = sum(
                diff_bits >> 8 * level == 0 for level in range(PATH_LEVELS)
            )
            return np.where(
                roots[left] == roots[right], self.root_depth + shared_levels, 0
            )

        indices = np.arange(len(ids))
        prefix_lengths = np.append(0, common_prefix_length(indices[1:], indices[:-1]))
        depths = np.full(len(ids), self.root_depth)
        for depth in range(self.root_depth, self.root_depth + PATH_LEVELS):
            nodes = np.cumsum(prefix_lengths < depth)
            depths += np.bincount(nodes)[nodes] > self.region_size
        # The first and last buckets may continue in adjacent batches, so treat them as dense.
        is_dense = (
            (depths > self.root_depth) | (roots == roots[0]) | (roots == roots[-1])
        )

        probe_indices = np.flatnonzero(prefix_lengths)
        left = np.repeat(probe_indices, self.region_size - 1)
        right = (probe_indices[:, None] - np.arange(1, self.region_size)).ravel()
        left, right = left[right >= 0], right[right >= 0]
        max_overlap = np.minimum(sizes[left], sizes[right])
        passes_size_filter = self.resemblance.reached(
            max_overlap, sizes[left], sizes[right]
        )
        is_candidate = passes_size_filter & (
            common_prefix_length(left, right) >= depths[left]
        )
        left, right = (
            np.append(side[is_candidate], indices[is_dense]) for side in (left, right)
        )
        return (
            ids[left],
            pa.array(ids[right], mask=left == right),
            common_prefix_length(left, right),
            pa.array(roots[left], mask=~is_dense[left]),
            depths[left],
        )


def _compute_minhashes(
    shingles: np.ndarray, bounds: np.ndarray, num_perm: int
) -> np.ndarray:
    """Compute each set's MinHash values for ``num_perm`` permutations. Empty sets get 0."""
    multipliers = mix(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    nonempty = np.flatnonzero(np.diff(bounds))
    nonempty_bounds = np.append(bounds[nonempty], bounds[-1])
    minhashes = np.zeros((num_perm, len(bounds) - 1), np.uint32)
    for batch in iter_batch_slices(nonempty_bounds, SHINGLES_PER_BATCH):
        start = nonempty_bounds[batch.start]
        stop = nonempty_bounds[batch.stop]
        values, offsets = (
            shingles[start:stop].astype(np.uint32) | 1,
            nonempty_bounds[batch] - start,
        )
        minhashes[:, nonempty[batch]] = [
            np.minimum.reduceat(values * m, offsets) for m in multipliers
        ]
    return minhashes
