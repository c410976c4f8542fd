"""Format-preserving pseudonymization of PII.

Each pseudonym depends only on the value and a secret key, so equal values get the same pseudonym
across documents, tasks and runs without a lookup table or a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from roadledger.llm.feistel import FeistelCipher
from roadledger.llm.frames import Columns, with_computed_columns
from roadledger.llm.personal_formats import PII_FORMATS

FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Every PII value contains a digit or an @ and extends at most this many characters from one.
_CONTEXT_CHARS = 600
_ANCHOR_PATTERN = "[0-9@]"
_ANCHOR_RUN_PATTERN = re.compile(
    f"{_ANCHOR_PATTERN}(?:[^0-9@]{{0,{2 * _CONTEXT_CHARS}}}{_ANCHOR_PATTERN})*"
)


def pseudonymize(
    docs: DataFrame, key: bytes, findings: str | None = "findings"
) -> DataFrame:
    """Replace the PII in each row's ``text`` with pseudonyms.

    Covers card numbers and IBANs with valid checksums, phone numbers, Social Security numbers,
    IPv4 addresses, valid dates from 1900 to 2099, and email addresses. ``findings`` names an output
    column listing each pseudonym's ``kind`` and its ``start`` and ``end`` as code point offsets in
    the new text. Pass None to omit it.

    A null text stays null and has no findings. All rows, including duplicates, and all other
    columns are preserved.
    """
    return _rewrite_documents(docs, FeistelCipher(key), findings)


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize`. The result is exact, except that dates may gain zero padding."""
    return _rewrite_documents(docs, FeistelCipher(key, inverse=True), None)


def rewrite_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the rewritten text and the ``(kind, start, end)`` of each pseudonym in it."""
    fragments, findings, cursor, shift = [], [], 0, 0
    for start, end, kind, pseudonym in sorted(_iter_replacements(text, cipher)):
        fragments += text[cursor:start], pseudonym
        findings.append((kind, start + shift, start + shift + len(pseudonym)))
        cursor = end
        shift = shift + len(pseudonym) - (end - start)
    return "".join([*fragments, text[cursor:]]), findings


def _iter_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    replaced_mask = bytearray(len(text))
    for anchor_run in _ANCHOR_RUN_PATTERN.finditer(text):
        for kind, pattern, rewrite in PII_FORMATS:
            for match in pattern.finditer(
                text,
                anchor_run.start() - _CONTEXT_CHARS,
                anchor_run.end() + _CONTEXT_CHARS,
            ):
                start, end = match.span()
                if not any(replaced_mask[start:end]) and (
                    pseudonym := rewrite(match, cipher)
                ):
                    replaced_mask[start:end] = [True] * (end - start)
                    yield start, end, kind, pseudonym


def _rewrite_documents(
    docs: DataFrame, cipher: FeistelCipher, findings: str | None
) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")

    def rewrite_batch(texts: pa.Array) -> Columns:
        anchor_mask = pc.match_substring_regex(texts, _ANCHOR_PATTERN).fill_null(False)
        results = [
            rewrite_text(text, cipher) for text in texts.filter(anchor_mask).to_pylist()
        ]
        rewritten = pa.array([text for text, _ in results], texts.type)
        spans_iter = (spans for _, spans in results)
        row_spans = [
            next(spans_iter) if has_anchor else []
            for has_anchor in anchor_mask.to_pylist()
        ]
        texts = pc.replace_with_mask(texts, anchor_mask, rewritten)
        return [texts, row_spans] if findings else [texts]

    schema = (
        f"text string, `{findings}` {FINDINGS_SCHEMA}" if findings else "text string"
    )
    return with_computed_columns(docs, [make_valid_utf8("text")], rewrite_batch, schema)
