"""Pseudonymization tests. All numbers, dates, addresses and keys are synthetic or published test values."""

import re

import pytest

from roadledger.llm import queries
from roadledger.llm.feistel import FeistelCipher
from roadledger.llm.personal_formats import MONTHS
from roadledger.llm.pseudonyms import pseudonymize, depseudonymize, rewrite_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import read_table

KEY = b"key for tests"
CIPHER = FeistelCipher(KEY)
INVERSE = FeistelCipher(KEY, inverse=True)

PII_TYPE_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (017) 555-0113": "phone",
    "202-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "+442079460958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip_address",
    "2020-02-29": "date",
    "02/09/2020": "date",
    "09.02.2020": "date",
    "Jane.Doe42@mail.example.com": "email",
    "zoë.7@example.org": "email",
}


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))


def pseudonym(value, cipher=CIPHER):
    return rewrite_text(value, cipher)[0]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 1000])
def test_feistel_cipher_permutes_range_without_fixed_points(size):
    permutation = [CIPHER.permute(value, size, "test") for value in range(size)]
    assert sorted(permutation) == list(range(size))
    assert size == 1 or all(
        encrypted != value for value, encrypted in enumerate(permutation)
    )
    assert [
        INVERSE.permute(encrypted, size, "test") for encrypted in permutation
    ] == list(range(size))


@pytest.mark.parametrize(("value", "kind"), PII_TYPE_BY_VALUE.items())
def test_pseudonym_is_distinct_valid_and_format_preserving(value, kind):
    text = f"é ({value}), or {value}."
    rewritten, findings = rewrite_text(text, CIPHER)
    assert value not in rewritten and shape(rewritten) == shape(text)
    assert [(pii_type, rewritten[start:end]) for pii_type, start, end in findings] == [
        (kind, pseudonym(value))
    ] * 2
    assert rewrite_text(rewritten, INVERSE) == (text, findings)
    assert pseudonym(value, FeistelCipher(b"another key")) != pseudonym(value)


def test_adjacent_values_are_pseudonymized_independently():
    values = [
        "+1 (017) 555-0113",
        "4111111111111111",
        "192.0.2.7",
        "2020-02-29",
        "a.1@example.org",
    ]
    pairs = [f"{left} {right}" for left in values for right in values]
    expected = [
        f"{pseudonym(left)} {pseudonym(right)}" for left in values for right in values
    ]
    assert list(map(pseudonym, pairs)) == expected


def test_pseudonym_is_consistent_across_formats():
    assert pseudonym("4111 1111 1111 1111").replace(" ", "") == pseudonym(
        "4111111111111111"
    )
    assert pseudonym("+1 (202) 555-0113")[-8:] == pseudonym("202-555-0113")[-8:]
    assert pseudonym("JANE@EXAMPLE.ORG").lower() == pseudonym("jane@example.org")
    year, month, day = pseudonym("2020-02-09").split("-")
    assert pseudonym("2/9/2020") == f"{int(month)}/{int(day)}/{year}"
    assert pseudonym("2020-02-09T10:30") == f"{year}-{month}-{day}T10:30"
    assert (
        pseudonym("February 9, 2020") == f"{MONTHS[int(month) - 1]} {int(day)}, {year}"
    )
    assert pseudonym("9 February 2020") == f"{int(day)} {MONTHS[int(month) - 1]} {year}"
    assert pseudonym("09.02.2020") == f"{day}.{month}.{year}"


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112 and GB83 WEST 1234 5698 7654 32",
        "2021-02-29, 13/13/2020 and 1066-10-14",
        "000-12-3456, 256.1.1.1, 01.2.3.4 and 1.2.3.4.5",
        "Version 2.0, 3.14159, 0.4111111111111111, x4111111111111111 and @name",
    ],
)
def test_pii_lookalikes_are_unchanged(text):
    assert rewrite_text(text, CIPHER) == (text, [])


def test_pseudonymization_is_consistent_across_documents_and_reversible(spark):
    long_text = "1." * 50_000 + " a@" * 50_000 + " x" * 50_000 + " 4111111111111111"
    rows = [
        *enumerate([long_text, *EDGE_CASE_TEXTS]),
        *[(None, "card 4111111111111111")] * 5,
    ]
    docs_df = with_conflicting_columns(create_corpus_df(spark, rows), "findings")
    pseudonymized_df = pseudonymize(docs_df, KEY)
    expected = [
        (doc_id, text and text.replace(long_text[-16:], pseudonym(long_text[-16:])))
        for doc_id, text in rows
    ]
    assert_same_rows(pseudonymized_df.select("doc_id", "text"), expected)
    assert collect_sorted_rows(pseudonymized_df.selectExpr("sum(size(findings))")) == [
        (6,)
    ]
    assert_same_rows(
        depseudonymize(pseudonymized_df, KEY).select("doc_id", "text"), rows
    )
    assert pseudonymize(create_corpus_df(spark, []), KEY).count() == 0


def test_query_replaces_contact_details_and_preserves_other_documents(spark, city):
    contact_pattern = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    results_by_id = {
        row.doc_id: row
        for row in queries.pseudonymized_documents(spark, city).collect()
    }
    assert any(row.n_replaced for row in results_by_id.values())
    for row in read_table(city, "documents"):
        result_row = results_by_id[row["doc_id"]]
        assert not any(
            value in result_row.text for value in contact_pattern.findall(row["text"])
        )
        assert (result_row.text == row["text"]) == (result_row.n_replaced == 0)
