"""Test that byte-level BPE encoding matches tiktoken and decoding restores the original bytes."""

import hashlib
import struct
import sys

import pyarrow as pa
import regex
from hypothesis import given, settings, strategies

from roadledger.llm import queries
from roadledger.llm.byte_bpe import Vocabulary, decode_tokens, encode_documents
from roadledger.llm.characters import (
    SPLIT_PATTERN,
    mark_safe_split_points,
    find_pretoken_bounds,
)
from roadledger.llm.ragged import as_binary, flatten_bytes
from roadledger.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_words,
    edge_case_text_strategy,
    with_conflicting_columns,
)
from tests.support.results import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.tables import read_table


@settings(max_examples=500)
@given(strategies.lists(edge_case_text_strategy, min_size=1))
def test_pretokens_match_regex_with_and_without_safe_splits(texts):
    data, bounds = flatten_bytes(pa.array(texts))
    expected = [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(SPLIT_PATTERN, text)
    ]
    for offsets in (bounds, mark_safe_split_points(data, bounds).nonzero()[0]):
        assert (
            as_binary(data, find_pretoken_bounds(data, offsets)).to_pylist() == expected
        )


@given(texts=strategies.lists(edge_case_text_strategy | strategies.text(), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, tiktoken_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(tiktoken_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(vocabulary, tiktoken_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    assert vocabulary.encode(pa.array([text])).flatten().to_pylist() == tiktoken_ids(
        text
    )


def test_encoding_matches_tiktoken_across_pretoken_lengths(vocabulary, tiktoken_ids):
    letters = "".join(generate_words(1, 10_000))
    base_texts = (letters, "a" * 3000, " " * 3000)
    texts = [text[:length] for text in base_texts for length in range(1, 1400, 37)]
    texts.append(letters)
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


def test_ties_merge_leftmost_pair_and_exact_matches_skip_merging():
    tiny_vocabulary = Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    ids = tiny_vocabulary.encode(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert ids == [[256, 97], [257], list(b"xyzx")]


def test_encoding_edge_cases_preserves_columns_without_shuffle(
    spark, vocabulary, tiktoken_ids
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs_df = create_small_dataframe(
        spark, [(None, text) for text in texts], "doc_id bigint, text string"
    )
    encoded_df = encode_documents(
        with_conflicting_columns(docs_df, "N_TOKENS"), vocabulary
    )
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "_0",
        "odd.name",
        "token_ids",
        "n_tokens",
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    result_df = encoded_df.select("token_ids", decode_tokens("token_ids", vocabulary))
    assert_same_rows(
        result_df, [(tiktoken_ids(text), (text or "").encode()) for text in texts]
    )
    assert encode_documents(create_corpus_df(spark, []), vocabulary).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary, tiktoken_ids):
    corrupted_ids = [-1, None, *tiktoken_ids("ok"), 10**6]
    ids_df = create_small_dataframe(
        spark, [(None,), (corrupted_ids,)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(decode_tokens("ids", vocabulary))) == [
        (b"",),
        (b"ok",),
    ]


def test_round_trip_query_digests_match_tiktoken(spark, city, tiktoken_ids):
    def build_expected_row(row):
        ids = tiktoken_ids(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = map(build_expected_row, read_table(city, "documents"))
    assert_same_rows(queries.byte_bpe_round_trip(spark, city), expected)
