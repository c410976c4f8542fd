"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, strategies

from roadledger.llm import crowds, queries
from roadledger.llm.lsh_forest import LSHForest
from roadledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roadledger.llm.ragged import as_lists
from roadledger.llm.shingles import JaccardThreshold
from roadledger.session import create_small_dataframe, temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    replace_random_words,
    generate_words,
    edge_case_text_strategy,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, collect_sorted_rows


def get_shingles(text, shingle_size):
    words = [word.lower() for word in split_words(text)]
    return set(zip(*(words[offset:] for offset in range(shingle_size)))) or {
        tuple(words)
    } - {()}


def brute_force_groups(texts, threshold):
    shingle_sets = [get_shingles(text, threshold.shingle_words) for text in texts]
    group_ids = list(range(len(texts)))
    for i, j in combinations(group_ids, 2):
        intersection_size = len(shingle_sets[i] & shingle_sets[j])
        union_size = len(shingle_sets[i] | shingle_sets[j])
        if (
            intersection_size
            and 100 * intersection_size >= threshold.percent * union_size
        ):
            merged_ids = group_ids[i], group_ids[j]
            group_ids = [
                min(merged_ids) if group_id in merged_ids else group_id
                for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id, 1)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_near_duplicate_texts():
    """Generate near-duplicate clusters with and without their original, plus a long transitive chain."""
    with_original = [
        replace_random_words(generate_words(1, 120), seed, seed % 7)
        for seed in range(90)
    ]
    without_original = [
        replace_random_words(generate_words(2, 120), seed, 2 + seed % 2)
        for seed in range(60)
    ]
    close_variants = [
        replace_random_words(words, 99, 1) for words in with_original[6::7]
    ]
    chain = [generate_words(3, 400)[start : start + 100] for start in range(0, 300, 6)]
    boundary_cases = [
        generate_words(4, 22),
        generate_words(4, 19),
        generate_words(5, 22),
        generate_words(5, 18),
    ]
    return [
        " ".join(words)
        for words in (
            *with_original,
            *without_original,
            *close_variants,
            *chain,
            *boundary_cases,
        )
    ]


@given(strategies.lists(edge_case_text_strategy, min_size=1), strategies.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashes, offsets = JaccardThreshold(shingle_size).shingle_sets(pa.array(texts))
    hashed = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    unhashed = [get_shingles(text, shingle_size) for text in texts]
    overlaps = [
        [len(left & right) for left in sets for right in sets]
        for sets in (hashed, unhashed)
    ]
    assert overlaps[0] == overlaps[1]


@pytest.mark.parametrize(
    "forest",
    [LSHForest(), LSHForest(JaccardThreshold(3, 85), region_size=1)],
    ids=["default", "all crowded"],
)
def test_groups_match_brute_force(spark, forest, monkeypatch):
    monkeypatch.setattr(crowds, "STRIPE_SHINGLES", 1000)
    texts = [
        *generate_near_duplicate_texts(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(6, 40_000))] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, enumerate(texts)), "kept", "digest", "other"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        groups_df = find_near_duplicate_groups(docs_df, forest)
    assert_same_rows(groups_df, brute_force_groups(texts, forest.resemblance))


def test_dense_cluster_increases_lsh_depth_and_limits_candidates(spark):
    forest = LSHForest()
    texts = [
        " ".join(replace_random_words(generate_words(1, 200), seed, 2))
        for seed in range(600)
    ]
    labels = forest.labels(*forest.resemblance.shingle_sets(pa.array(texts))).tolist()
    rows = [(doc_id, 196, doc_labels) for doc_id, doc_labels in enumerate(labels)]
    labelled_df = create_small_dataframe(
        spark, rows, "doc_id bigint, n_shingles bigint, labels array<bigint>"
    )
    neighbours = forest.neighbours(labelled_df).toPandas()
    assert neighbours.depth.median() > forest.root_depth
    assert len(neighbours) <= len(texts) * forest.trees * forest.region_size


def test_fully_connected_tile_emits_fewer_edges_than_members(spark, monkeypatch):
    monkeypatch.setattr(crowds, "FEWEST_STRIPE_DOCUMENTS", 600)
    texts = [
        " ".join(replace_random_words(generate_words(1, 200), seed, 1))
        for seed in range(600)
    ]
    hashes, offsets = JaccardThreshold().shingle_sets(pa.array(texts))
    rows = enumerate(as_lists(hashes.view("int64"), offsets).to_pylist())
    shingles_df = create_small_dataframe(
        spark, rows, "doc_id bigint, shingles array<bigint>"
    )
    members_df = shingles_df.selectExpr("doc_id", "0L AS centre", "doc_id AS group")
    assert (
        crowds.find_cross_group_edges(
            shingles_df, members_df, JaccardThreshold()
        ).count()
        == len(texts) - 1
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    words = generate_words(1, 200)
    text = " ".join(words)
    near_duplicate = " ".join(replace_random_words(words, 1, 1))
    expected = [(-5, text), (3, None), (4, None), (6, "a"), (None, text)]
    rows = [(-5, text), (2, near_duplicate), (6, "b"), *expected]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows), "kept", "row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(create_corpus_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, city):
    result_df = queries.near_duplicate_documents(spark, city)
    assert_matches_sql(result_df, "near_duplicate_documents", city, "documents")
