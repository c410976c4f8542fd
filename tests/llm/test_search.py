"""Tests that pruned vector search matches brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import queries
from roadledger.llm.search import (
    Shard,
    build_index_blocks,
    quantize_vectors,
    find_top_matches,
)
from roadledger.session import create_small_dataframe
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support.results import assert_same_rows, collect_sorted_rows


def brute_force_matches(vectors, query_ids, top_k):
    def compute_score(left, right):
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    for query_id in query_ids:
        ranked = sorted(
            (-compute_score(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:top_k], 1)
        )


def make_tied_vectors():
    rng = np.random.default_rng(0)
    random_vectors = rng.integers(-2, 3, (200, 4)).tolist()
    return [*random_vectors, *[[2, -2, 2, 0]] * 100, [0] * 4, [], [1] * 6]


def make_large_integer_vectors():
    return [
        *([2**31 + offset, -(2**30)] for offset in range(9)),
        [2**63 - 1] * 2,
        [-(2**63)],
    ]


@pytest.mark.parametrize(
    "weights",
    [make_tied_vectors(), make_large_integer_vectors(), [[1]], []],
    ids=["ties", "huge", "alone", "none"],
)
def test_top_matches_equal_brute_force(spark, weights):
    vectors = dict(enumerate(weights, -4))
    vectors_df = create_small_dataframe(
        spark, vectors.items(), "vec_id bigint, weights array<bigint>"
    )
    vectors_df = with_conflicting_columns(vectors_df, "score", "shard")
    matches_df = find_top_matches(
        vectors_df,
        vectors_df,
        top=12,
        block_vectors=4,
        shard_blocks=30,
        group_queries=200,
    )
    assert_same_rows(matches_df, brute_force_matches(vectors, vectors, 12))


def test_quantization_drops_invalid_vectors(spark):
    vectors = [
        [-0.001, 0.5],
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [-math.inf],
        [1e30],
    ]
    rows = [*enumerate(vectors), (0, vectors[0]), (None, [1.0])]
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    quantized_df = quantize_vectors(with_conflicting_columns(embeddings_df, "weights"))
    assert collect_sorted_rows(quantized_df) == [(0, [-1, 32]), (6, [2**63 - 1])]


def test_prunes_most_blocks_when_vectors_are_clustered_by_id():
    rng = np.random.default_rng(1)
    weights = np.repeat(rng.integers(-40, 40, (60, 16)), 32, axis=0)
    weights += rng.integers(-3, 4, weights.shape)
    ids = np.arange(len(weights))
    query_ids = np.arange(0, len(weights), 100)
    shard = Shard(
        pa.table(build_index_blocks(pa.array(ids), pa.array(weights.tolist()), 16)),
        16,
        50,
    )
    matches = shard.search(query_ids, weights[query_ids], top=10)
    expected = brute_force_matches(
        dict(enumerate(weights.tolist())), query_ids.tolist(), 10
    )
    assert matches.T.tolist() == [
        [query_id, match_id, score] for query_id, _, match_id, score in expected
    ]
    assert shard.visits < 0.1 * len(query_ids) * len(weights) / 16


def test_query_matches_reference_sql(spark, city):
    result_df = queries.nearest_embeddings(spark, city)
    assert_matches_sql(result_df, "nearest_embeddings", city, "embeddings")
