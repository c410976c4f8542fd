"""Exact top-k search by integer inner product, with block-max pruning.

Vectors with consecutive ids form a *block*. Each block stores a forward index of their weights and
the maximum weight of each term, where a term is one sign of one component. The dot product of a
query with these maxima is an upper bound on every score in the block. Each query visits blocks in
descending order of upper bound and stops when a bound is below its k-th best score (Mallia, Suel
and Tonellotto, "Faster learned sparse retrieval with block-max pruning", 2024).

Blocks are hash-partitioned into *shards* and queries into *groups*, both with a fixed target size.
A task searches one shard for one group, and only each query's top k per shard are shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from roadledger.llm.frames import Columns, map_batches
from roadledger.llm.ragged import as_lists, lengths_to_bounds, flat_values
from roadledger.operators.ranking import top_n_per_group
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize_with_metrics

VECTORS_PER_BLOCK = 64
BLOCKS_PER_SHARD = 256
QUERIES_PER_GROUP = 16_384
# Number of queries whose scores are held in memory at once.
QUERIES_PER_BATCH = 512
# Blocks are scored in rounds that grow by this factor. The k-th scores are updated between rounds.
ROUND_GROWTH_FACTOR = 4

_INT64_INFO = np.iinfo(np.int64)


def quantize_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``weights``, with ``floor(scale * x)`` for each x in ``embedding``.

    Rows with a null id are dropped, as are vectors that are null or contain a null, NaN or
    infinity. Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = isnotnull("vec_id") & forall(vector, lambda x: F.abs(x) < math.inf)
    weights = transform(vector, lambda x: floor(x * scale))
    return (
        embeddings.filter(is_valid)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max(weights).alias("weights"))
    )


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    top: int = 20,
    block_vectors: int = VECTORS_PER_BLOCK,
    shard_blocks: int = BLOCKS_PER_SHARD,
    group_queries: int = QUERIES_PER_GROUP,
) -> DataFrame:
    """Return each query's ``top`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by :func:`quantize_vectors`. Self-matches (same id)
    are excluded, and a query gets fewer rows if there are too few other vectors. Ties are broken
    by the smaller id. Missing components are treated as 0, and scores are clamped to int64.
    """
    blocks, index_metrics = materialize_with_metrics(
        _build_index(vectors, block_vectors), count=count("*")
    )
    queries, query_metrics = materialize_with_metrics(
        queries.select("vec_id", "weights"), count=count("*")
    )
    n_shards = math.ceil(index_metrics["count"] / shard_blocks) or 1
    n_groups = math.ceil(query_metrics["count"] / group_queries) or 1
    n_partitions = min(
        get_shuffle_partitions(vectors.sparkSession), 4 * n_shards * n_groups
    )

    def hash_to_bucket(n_buckets: int, key: Column | str) -> Column:
        return pmod(xxhash64(key), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_by_tile(df: DataFrame, shard: Column, group: Column):
        tiled = df.withColumn("shard", shard).withColumn("group", group)
        return tiled.repartition(n_partitions, "shard", "group").groupBy(
            "shard", "group"
        )

    candidates = (
        group_by_tile(
            blocks, hash_to_bucket(n_shards, col("ids")[0]), explode_buckets(n_groups)
        )
        .cogroup(
            group_by_tile(
                queries, explode_buckets(n_shards), hash_to_bucket(n_groups, "vec_id")
            )
        )
        .applyInArrow(
            lambda shard, group: _search_tile(shard, group, top),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    top_matches = top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], top
    )
    return top_matches.select("query_id", col("place").alias("rank"), "vec_id", "score")


class Shard:
    """An in-memory shard of index blocks. ``visits`` counts the query-block pairs scored."""

    def __init__(self, blocks: pa.Table, width: int, query_max_abs: int) -> None:
        self.ids, self.bounds = flat_values(blocks["ids"].combine_chunks())
        forward = _to_matrix(blocks["forward"].combine_chunks().flatten(), width)
        # float64 is exact for integers below 2**53. Fall back to Python integers beyond that.
        self.kind = (
            np.float64
            if width * query_max_abs * _max_abs_value(forward) < 2**53
            else object
        )
        self.forward = forward.astype(self.kind)
        extrema = [
            _to_matrix(blocks[name].combine_chunks(), width)
            for name in ("maxima", "minima")
        ]
        self.term_maxima = np.hstack(extrema).astype(self.kind)
        self.visits = 0

    def search(
        self, query_ids: np.ndarray, weights: np.ndarray, top: int
    ) -> np.ndarray:
        """Return the top matches as an array with three rows: query ids, vector ids and scores."""
        weights = weights.astype(self.kind)
        terms = np.hstack([np.maximum(weights, 0), np.minimum(weights, 0)])
        upper_bounds = _to_int64(terms @ self.term_maxima.T)
        block_ranks = np.argsort(np.argsort(~upper_bounds, axis=1), axis=1)
        matches = np.empty((3, 0), np.int64)
        kth_score = np.full(len(weights), _INT64_INFO.min)
        kth_id = np.full(len(weights), _INT64_INFO.max)
        n_visited = 0
        # Advance all queries in lockstep so that those visiting a block share one matrix product.
        while (
            pending := (block_ranks >= n_visited) & (upper_bounds >= kth_score[:, None])
        ).any():
            active = pending & (block_ranks <= ROUND_GROWTH_FACTOR * n_visited)
            candidates = [matches]
            for block in np.flatnonzero(active.any(axis=0)):
                active_queries = np.flatnonzero(active[:, block])
                block_slice = slice(*self.bounds[block:][:2])
                scores = _to_int64(
                    weights[active_queries] @ self.forward[block_slice].T
                )
                flat_indices = np.flatnonzero(scores >= kth_score[active_queries, None])
                row, column = np.divmod(flat_indices, scores.shape[1])
                query_index = active_queries[row]
                ids = self.ids[block_slice][column]
                score = scores.ravel()[flat_indices]
                is_better = (score > kth_score[query_index]) | (
                    ids < kth_id[query_index]
                )
                candidates.append(
                    np.stack([query_index, ids, score])[
                        :, is_better & (ids != query_ids[query_index])
                    ]
                )
            matches = np.hstack(candidates)
            matches = matches[:, np.lexsort([matches[1], ~matches[2], matches[0]])]
            rank = (
                np.arange(matches.shape[1])
                - np.searchsorted(matches[0], matches[0])
                + 1
            )
            query_index, kth_id[query_index], kth_score[query_index] = matches[
                :, rank == top
            ]
            matches = matches[:, rank <= top]
            n_visited = ROUND_GROWTH_FACTOR * n_visited + 1
            self.visits += int(active.sum())
        return np.stack([query_ids[matches[0]], matches[1], matches[2]])


def build_index_blocks(
    ids: pa.Array, weights: pa.Array, block_vectors: int
) -> dict[str, pa.Array]:
    """Split vectors, already sorted by id, into index blocks with one row per block."""
    starts = np.arange(0, len(ids), block_vectors)
    bounds = np.append(starts, len(ids))
    matrix = _to_matrix(weights, _max_list_length(weights))
    row_bounds = lengths_to_bounds(np.full(len(starts), matrix.shape[1]))
    return {
        "ids": as_lists(ids, bounds),
        "forward": as_lists(weights, bounds),
        "maxima": as_lists(np.maximum.reduceat(matrix, starts).ravel(), row_bounds),
        "minima": as_lists(np.minimum.reduceat(matrix, starts).ravel(), row_bounds),
    }


def _build_index(vectors: DataFrame, block_vectors: int) -> DataFrame:
    def index_batch(ids: pa.Array, weights: pa.Array) -> Columns:
        return list(build_index_blocks(ids, weights, block_vectors).values())

    return map_batches(
        vectors.select("vec_id", "weights").orderBy("vec_id"),
        index_batch,
        "ids array<bigint>, forward array<array<bigint>>, "
        "maxima array<bigint>, minima array<bigint>",
    )


def _search_tile(blocks: pa.Table, queries: pa.Table, top: int) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if blocks.num_rows and queries.num_rows:
        ids = queries["vec_id"].to_numpy()
        weight_lists = queries["weights"].combine_chunks()
        width = max(
            _max_list_length(weight_lists),
            _max_list_length(blocks["maxima"].combine_chunks()),
        )
        weights = _to_matrix(weight_lists, width)
        shard = Shard(blocks, width, _max_abs_value(weights))
        for start in range(0, len(ids), QUERIES_PER_BATCH):
            batch = slice(start, start + QUERIES_PER_BATCH)
            matches.append(shard.search(ids[batch], weights[batch], top))
    return pa.table(list(np.hstack(matches)), names=["query_id", "vec_id", "score"])


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    values, bounds = flat_values(lists)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < np.diff(bounds)[:, None]] = values
    return matrix


def _max_list_length(lists: pa.Array) -> int:
    return int(lists.value_lengths().to_numpy().max(initial=1))


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()))


def _to_int64(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
    return scores.astype(np.int64)
