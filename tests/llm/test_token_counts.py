"""Tests that incrementally updated token counts match a full re-encode of the edited text."""

import random

import numpy as np
import pytest

from roadledger.llm.segment_tree import SegmentTree
from roadledger.llm.token_counts import apply_edits, count_tokens
from roadledger.session import create_small_dataframe
from roadledger.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows

EDITS_SCHEMA = "doc_id bigint, edits array<struct<start: bigint, end: bigint, replacement: string>>"
TEXT_FRAGMENTS = (
    "'",
    "s",
    "ll",
    "r",
    "e",
    " ",
    " ",
    "\n",
    "the",
    "語",
    "7",
    ".",
    "🚲",
    "　",
)


def with_edits(spark, counts_df, edits_by_id):
    def edit_to_dict(edit):
        return edit and dict(zip(("start", "end", "replacement"), edit))

    rows = [
        (doc_id, edits and list(map(edit_to_dict, edits)))
        for doc_id, edits in edits_by_id.items()
    ]
    return counts_df.join(
        create_small_dataframe(spark, rows, EDITS_SCHEMA), "doc_id", "left"
    )


@pytest.mark.parametrize("leaf_bytes", [1, 16])
def test_counts_stay_exact_through_repeated_edits(
    spark, vocabulary, tiktoken_ids, leaf_bytes
):
    rng = random.Random(leaf_bytes)

    def generate_text(max_fragments):
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(60) for _ in range(400))])
    )
    counts_df = count_tokens(
        create_corpus_df(spark, texts.items()), vocabulary, leaf_bytes
    )
    for _ in range(4):
        edits_by_id = {}
        for doc_id, text in texts.items():
            text = text or ""
            boundaries = sorted(
                rng.choices(range(len(text) + 1), k=rng.choice([0, 2, 8]))
            )
            spans = zip(boundaries[::2], boundaries[1::2])
            edits_by_id[doc_id] = [
                (*span, generate_text(rng.choice([1, 40]))) for span in spans
            ]
            for start, end, replacement in reversed(edits_by_id[doc_id]):
                text = text[:start] + replacement + text[end:]
            texts[doc_id] = text
        staged_df = with_edits(spark, counts_df, edits_by_id)
        counts_df = materialize(apply_edits(staged_df, vocabulary, leaf_bytes))
        expected = [
            (doc_id, text, len(tiktoken_ids(text))) for doc_id, text in texts.items()
        ]
        assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, vocabulary, tiktoken_ids
):
    text = " ".join(generate_words(1, 100_000))
    counts_df = count_tokens(create_corpus_df(spark, [(1, text)]), vocabulary)
    edited_df = apply_edits(
        with_edits(spark, counts_df, {1: [(400_000, 400_003, "x y")]}), vocabulary
    )
    ((text, n_tokens, reencoded_chars),) = collect_sorted_rows(
        edited_df, "text", "n_tokens", "reencoded_chars"
    )
    assert n_tokens == len(tiktoken_ids(text)) and reencoded_chars < 300


def test_handles_null_out_of_range_and_overlapping_edits(
    spark, vocabulary, tiktoken_ids
):
    cases = [
        (None, "abcdef"),
        ([None, (None, 3, "x")], "abcdef"),
        ([(2, None, "x"), (2, 1, "y")], "abxycdef"),
        ([(4, 99, None), (-3, 1, "z")], "zbcd"),
        ([(1, 4, "X"), (2, 5, "Y")], "aXYf"),
    ]
    counts_df = count_tokens(
        create_corpus_df(spark, enumerate(["abcdef"] * len(cases))), vocabulary
    )
    staged_df = with_edits(
        spark, counts_df, {doc_id: edits for doc_id, (edits, _) in enumerate(cases)}
    )
    uncounted_df = staged_df.selectExpr(
        "doc_id", "text", "0 AS n_tokens", "binary(NULL)", "edits"
    )
    edited_df = apply_edits(staged_df.union(uncounted_df), vocabulary).select(
        "text", "n_tokens"
    )
    assert_same_rows(
        edited_df, [(text, len(tiktoken_ids(text))) for _, text in cases] * 2
    )


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, tiktoken_ids):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
        "token_tree",
    )
    counts_df = count_tokens(docs_df, vocabulary).select("n_tokens")
    assert_same_rows(
        counts_df, [(len(tiktoken_ids(text)),) for text in EDGE_CASE_TEXTS * 2]
    )
    empty_df = with_edits(
        spark, count_tokens(create_corpus_df(spark, []), vocabulary), {}
    )
    assert apply_edits(empty_df, vocabulary).count() == 0


def test_segment_tree_update_changes_only_leaf_and_ancestors():
    tree = SegmentTree.over(np.ones((64, 2), int))
    original_sums = tree.sums.copy()
    assert tree.replaced(9, 10, np.array([[5, 3]])) is tree
    assert np.flatnonzero((tree.sums != original_sums).any(axis=1)).tolist() == [
        1,
        2,
        4,
        9,
        18,
        36,
        73,
    ]
    assert (tree.n_tokens, tree.locate(13), tree.locate(14)) == (
        66,
        (9, 9, 14),
        (10, 14, 15),
    )
