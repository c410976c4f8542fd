"""Tests that full and random-access reads of token files match the `tokenizers` library's IDs."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from roadledger.llm import library_tokenizer, queries
from roadledger.llm.grammar import Grammar, compress
from roadledger.llm.library_tokenizer import LibraryTokenizer
from roadledger.llm.tables import get_tokenizer_path
from roadledger.llm.token_files import (
    read_token_files,
    read_token_span,
    write_token_files,
)
from roadledger.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_words,
    edge_case_text_strategy,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import read_table

EOS_TOKEN_ID = 2
PHRASES = ([7], [7] * 9, [7, 50_000] * 6, [0, 1, 2])


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text("utf-8")
    return LibraryTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_stream(path, rows):
    tokenizer = Tokenizer.from_file(path)
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for _, text in rows
    )
    sequences = [[*encoding.ids, EOS_TOKEN_ID] for encoding in encodings]
    for (doc_id, _), start, ids in zip(
        rows, accumulate(map(len, sequences), initial=0), sequences
    ):
        yield doc_id, start, len(ids), zlib.crc32(
            struct.pack(f"<{len(ids)}I", *ids)
        ), ids


@given(
    strategies.lists(strategies.sampled_from(PHRASES), max_size=80),
    strategies.integers(0, 300),
    strategies.integers(0, 300),
)
def test_grammar_round_trips_ids_and_extracts_any_span(phrases, start, length):
    ids = [token_id for phrase in phrases for token_id in phrase]
    grammar = Grammar.from_bytes(*compress(np.array(ids, np.int32)).to_bytes())
    assert grammar.expand().tolist() == ids
    assert (
        grammar.extract(start, start + length).tolist() == ids[start : start + length]
    )


@pytest.mark.parametrize("distinct_ids", [1, 500, 70_000])
def test_repeated_sequences_compress_into_nested_rules(distinct_ids):
    ids = np.tile(
        np.random.default_rng(0).permutation(distinct_ids), 700_000 // distinct_ids
    )
    grammar = Grammar.from_bytes(*compress(ids).to_bytes())
    assert len(grammar.sequence) < len(ids) / 50 and grammar.lengths.max() > 50
    assert np.array_equal(grammar.expand(), ids)


@given(
    texts=strategies.lists(
        edge_case_text_strategy | strategies.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizers, texts):
    caching_tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert caching_tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_tokenization_matches_library_across_unicode_scripts(path):
    text = "".join(
        f"a{chr(code_point)}1"
        for code_point in (*range(0xD800), *range(0xE000, 0x20000))
    )
    ids = LibraryTokenizer(Path(path).read_text("utf-8")).encode(pa.array([text]))
    assert ids.flatten().to_pylist() == Tokenizer.from_file(path).encode(text).ids


def test_full_cache_does_not_change_token_ids(path, monkeypatch):
    monkeypatch.setattr(library_tokenizer, "MEMORY_BYTES", 5_000)
    caching_tokenizer = LibraryTokenizer(Path(path).read_text("utf-8"))
    reference = Tokenizer.from_file(path)
    for text in (" ".join(generate_words(1, count)) for count in (50, 500, 600)):
        assert caching_tokenizer.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_edge_case_rows_are_written_in_order_and_support_random_access(
    spark, path, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 4, " ".join(generate_words(1, 300) * 100)], -9)
    ]
    rows += [(2**40, "a"), (2**40, "a"), (2**40, "b"), (None, "last")]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, reversed(rows)), "start", "part"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        write_token_files(
            docs_df, path, str(tmp_path), EOS_TOKEN_ID, shard_text_bytes=60
        )
    expected = list(expected_stream(path, rows))
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)

    stream = [token_id for *_, ids in expected for token_id in ids]
    for start, stop in [
        (0, 1),
        (5, 9000),
        (20_000, 20_010),
        (7, 7),
        (len(stream) - 3, 10**12),
    ]:
        span_rows = collect_sorted_rows(
            read_token_span(spark, str(tmp_path), start, stop)
        )
        assert [token_id for _, ids in span_rows for token_id in ids] == stream[
            start:stop
        ]


def test_empty_input_produces_empty_stream(spark, path, tmp_path):
    write_token_files(create_corpus_df(spark, []), path, str(tmp_path), EOS_TOKEN_ID)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, city, path):
    rows = sorted((row["doc_id"], row["text"]) for row in read_table(city, "documents"))
    expected = [row[:-1] for row in expected_stream(path, rows)]
    assert_same_rows(queries.token_file_index(spark, city), expected)
