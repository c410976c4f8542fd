"""Tests that repeated passage removal matches a brute-force index of all n-grams."""

import numpy as np
import pytest

from roadledger.llm import queries
from roadledger.llm.repeated_passages import SketchShape, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_same_rows, get_physical_plan


def brute_force_removal(rows, width):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(split_words(text)):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = (
            start
            for start, ngram in enumerate_ngrams(words)
            if min_doc_ids[ngram] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        remaining_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), remaining_text.decode()


@pytest.mark.parametrize(
    ("width", "sketch"),
    [(13, SketchShape()), (13, SketchShape(1, 0.001)), (1, SketchShape())],
    ids=["default", "overfull sketch", "single words"],
)
def test_removal_matches_brute_force(spark, width, sketch):
    passage = generate_words(0, 60)
    overlapping_docs = [
        [*generate_words(n, n % 9), *passage[n % 5 : 10 + n], *generate_words(-n, 3)]
        for n in range(1, 60)
    ]
    texts = [
        *map("\n ".join, overlapping_docs),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[" ".join(generate_words(99, 30_000))] * 2,
    ]
    rows = [(37 * index % 101 - 50, text) for index, text in enumerate(texts)]
    rows += [rows[40], (-(2**63), texts[20]), (-(2**63), texts[30])]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, [*rows, (None, texts[50])]), "home", "block", "n_words"
    )
    deduplicated_df = remove_repeated_passages(
        docs_df, width, sketch, least_block_bytes=20_000
    )
    assert_same_rows(deduplicated_df, brute_force_removal(rows, width))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ".join(generate_words(1, 13)))]]
)
def test_removes_nothing_without_repeated_passages(spark, rows):
    assert_same_rows(
        remove_repeated_passages(create_corpus_df(spark, rows)),
        brute_force_removal(rows, 13),
    )


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    keys = np.random.default_rng(0).integers(2**32, size=100_000, dtype=np.uint32)
    estimates = SketchShape().estimates(np.append(keys, keys[:5_000]))
    assert (estimates[:5_000] >= 2).all()
    assert (estimates[5_000:-5_000] > 1).mean() < 0.02


def test_query_matches_reference_sql_and_scans_input_once(spark, city):
    result_df = queries.repeated_passage_removal(spark, city)
    assert_matches_sql(result_df, "repeated_passage_removal", city, "documents")
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
