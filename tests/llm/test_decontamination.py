"""Tests that decontamination detects injected benchmark items and retains clean documents."""

import numpy as np
import pytest
from hypothesis import given, strategies

from roadledger.llm import queries
from roadledger.llm.alignment import GAP, MATCH, MISMATCH, align
from roadledger.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    replace_random_words,
    generate_words,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import read_table

ITEM = generate_words(1, 40)
OTHER_ITEM = generate_words(2, 15)

word_ids_strategy = strategies.lists(strategies.integers(0, 3), max_size=14)


def compute_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal_score = scores[row, column] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            gap_score = max(scores[row, column + 1], scores[row + 1, column]) + GAP
            scores[row + 1, column + 1] = max(0, diagonal_score, gap_score)
    return int(scores.max())


@pytest.fixture
def benchmark(spark):
    items = [(1, " ".join(ITEM))] * 2 + [
        (2, " ".join(OTHER_ITEM)),
        (3, None),
        (4, "one two"),
    ]
    return with_conflicting_columns(
        create_corpus_df(spark, [*items, (None, "la " * 20)], "item_id"),
        "doc_id",
        "item",
    )


@given(word_ids_strategy, word_ids_strategy)
def test_alignment_score_matches_full_smith_waterman(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == compute_alignment_score(item, passage)
    assert alignment.score == compute_alignment_score(
        item, passage[alignment.start : alignment.end]
    )


def test_detects_edited_copies_with_full_alignment_scores(spark, benchmark):
    copies = [
        ITEM,
        replace_random_words(ITEM, 1, 10),
        [word if position % 4 else "changed" for position, word in enumerate(ITEM)],
        [*ITEM[:9], *generate_words(7, 4), *ITEM[9:20], *ITEM[24:]],
        ITEM[20:33],
    ]
    clean_passages = [
        ITEM[:7],
        ITEM[::-1],
        [*ITEM[:8], *generate_words(8, 60), *ITEM[8:16]],
    ]
    texts = [
        [*generate_words(9, 200), *words, *generate_words(10, 30)]
        for words in (*copies, *clean_passages)
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, enumerate(map(" ".join, texts))), benchmark
    )
    expected = [
        (doc_id, 1, compute_alignment_score(ITEM, texts[doc_id]))
        for doc_id in range(len(copies))
    ]
    assert_same_rows(leaks_df.select("doc_id", "item_id", "score"), expected)


def test_report_handles_edge_case_rows_and_item_skew(spark, benchmark):
    noisy_copy = "!! ".join(OTHER_ITEM).upper()
    long_text = " ".join(
        [*generate_words(3, 50_000), *ITEM[:20], *generate_words(4, 500), *OTHER_ITEM]
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, noisy_copy),
        (50, long_text),
        (50, long_text),
    ]
    rows += [(doc_id, noisy_copy) for doc_id in range(100, 3100)]
    report_df = build_contamination_report(
        with_conflicting_columns(create_corpus_df(spark, rows), "score", "leak"),
        benchmark,
    )
    expected = [
        (doc_id, False, 0, *[None] * 5)
        for doc_id in (*range(len(EDGE_CASE_TEXTS)), None)
    ]
    expected += [(50, True, 2, 2, 30, 1.0, 50_520, 50_535)] * 2
    expected += [(doc_id, True, 1, 2, 30, 1.0, 0, 15) for doc_id in range(100, 3100)]
    assert_same_rows(report_df, expected)


def test_shared_item_template_is_not_flagged_as_leak(spark):
    template = generate_words(5, 14)
    items = [
        (item_id, " ".join([*template, *generate_words(100 + item_id, 20)]))
        for item_id in range(50)
    ]
    docs = [
        (1, " ".join(template)),
        (2, items[7][1]),
        (3, " ".join(generate_words(6, 50_000))),
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, docs), create_corpus_df(spark, items, "item_id")
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [(2, 7)]


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [(1, " ".join(ITEM)), (2, "clean"), (2, "clean")]),
        "item_id",
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark)
    ) == collect_sorted_rows(docs_df.filter("doc_id = 2"))
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == 3
    assert drop_contaminated(docs_df.limit(0), benchmark).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, city):
    items = [row["text"].lower() for row in read_table(city, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].lower() for row in read_table(city, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    report_df = queries.benchmark_contamination(spark, city)
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)
