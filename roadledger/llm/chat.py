"""Format conversations for training, with a loss mask and attachment placeholders.

A turn is rendered as ``<turn:ROLE>``, a newline, its content, ``</turn>`` and a newline. An
attachment is rendered as a numbered placeholder such as ``<image:1/>``. ``&``, ``<`` and ``>`` are
XML-escaped in roles and texts, so message content cannot be mistaken for a marker.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from xml.sax.saxutils import escape, unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
)

from roadledger.llm.frames import BATCH_BYTES, Columns, map_partitions, sanitize_text

PART_FIELDS = {
    "kind": "string",
    "text": "string",
    "reference": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
CHUNK_SCHEMA = (
    "conv_id bigint, section bigint, piece int, is_whole boolean, n_turns bigint, text string, "
    "loss_spans array<struct<start: int, end: int>>, "
    "attachments array<struct<position: int, kind: string, reference: string, n_tokens: bigint>>"
)
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(r"<turn:([^>]*)>\n(.*?)</turn>\n", re.DOTALL)


@dataclass(frozen=True)
class TokenCosts:
    """Settings for how many tokens a model's encoders produce per attachment."""

    patch_pixels: int = 28
    per_audio_second: int = 25
    per_page: int = 256
    of_unknown_size: int = 256


def content_part(kind: str, **fields: Column) -> Column:
    """Build the struct for one part of a turn: ``text``, ``image``, ``audio`` or ``document``."""
    if unknown := fields.keys() - PART_FIELDS.keys():
        raise ValueError(f"parts have no fields {sorted(unknown)}")
    values = dict.fromkeys(PART_FIELDS, lit(None)) | fields | {"kind": lit(kind)}
    return struct(
        *(value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items())
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column to text-only turns, built from their ``text``."""
    return turns.withColumn("parts", array(content_part("text", text=sanitize_text())))


def format_conversations(
    turns: DataFrame,
    costs: TokenCosts = TokenCosts(),
    section_turns: int = 4096,
    piece_chars: int = 1 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``parts`` into ``CHUNK_SCHEMA`` rows.

    ``loss_spans`` cover the assistant's text, excluding markers and placeholders. Spans and
    attachment positions are code point offsets into ``text``.

    A conversation normally produces one row. So that it never has to fit in a single task, it is
    partitioned into one ``section`` per ``section_turns`` turn numbers, and a section starts a new
    chunk (``piece``) after ``piece_chars`` characters. Turns are never split, and concatenating the
    rows by section and chunk gives the full conversation. ``is_whole`` flags the normal case: a
    section 0 row that is the only row of its conversation.

    A null role, text or parts list is treated as empty, and null parts are skipped. A missing kind
    defaults to text, and an unknown kind to document. Null turn numbers sort last. Turns with the
    same number are all kept, ordered by role and content. A null ``conv_id`` is a regular key.
    """

    def build_chunks(rows: Iterable[dict]) -> Iterator[_ChunkBuilder]:
        for section_key, section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            chunk = _ChunkBuilder(section_key, 0, costs)
            is_whole = section_key[1] == 0
            for row in section_rows:
                if row["is_notice"]:
                    is_whole = False
                    continue
                if chunk.length >= piece_chars:
                    yield chunk
                    chunk = _ChunkBuilder(section_key, chunk.number + 1, costs)
                    is_whole = False
                chunk.add_turn(row["role"] or "", row["parts"] or ())
            if chunk.n_turns:
                chunk.is_whole = is_whole
                yield chunk

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_chars = [], 0
        for chunk in build_chunks(
            row for batch in batches for row in batch.to_pylist()
        ):
            buffer.append(chunk.as_row())
            buffered_chars += chunk.length
            if buffered_chars >= BATCH_BYTES:
                yield list(zip(*buffer))
                buffer, buffered_chars = [], 0
        if buffer:
            yield list(zip(*buffer))

    return map_partitions(
        _group_into_sections(turns, section_turns), render_partition, CHUNK_SCHEMA
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse formatted text into ``(role, content)`` pairs, leaving placeholders unchanged."""
    return [
        (unescape(role), unescape(content))
        for role, content in _TURN_PATTERN.findall(text)
    ]


def extract_loss_text(text: str, loss_spans: Iterable[dict]) -> str:
    """Return the unescaped text covered by the loss spans."""
    return "".join(unescape(text[span["start"] : span["end"]]) for span in loss_spans)


def _group_into_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Partition and sort turns by section, adding a sentinel row to section 0 if others exist.

    The sentinels (``is_notice``) come from scanning only the turn numbers, so no text is joined.
    """
    typed_turns = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        make_valid_utf8("role").alias("role"),
        "parts",
    )
    in_other_section = isnull("turn") | ~col("turn").between(
        1 - section_turns, section_turns - 1
    )
    sentinels = (
        typed_turns.filter(in_other_section)
        .select("conv_id", lit(0).alias("section"))
        .distinct()
    )
    is_sentinel = isnull("turn") & isnotnull("section")
    sort_keys = ("conv_id", "section", "turn", "role", "parts")
    return (
        typed_turns.withColumn("section", expr(f"turn div {section_turns:d}"))
        .unionByName(sentinels, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(*map(asc_nulls_last, sort_keys))
        .select("conv_id", "section", is_sentinel.alias("is_notice"), "role", "parts")
    )


class _ChunkBuilder:
    """Visitor that renders the parts of consecutive turns into a single text chunk."""

    def __init__(self, section_key: tuple, number: int, costs: TokenCosts) -> None:
        self.address = section_key
        self.number = number
        self.costs = costs
        self.length = self.n_turns = 0
        self.is_trained = self.is_whole = False
        self.fragments: list[str] = []
        self.loss_spans: list[tuple] = []
        self.attachments: list[tuple] = []

    def add_turn(self, role: str, parts: Iterable[dict | None]) -> None:
        self.n_turns += 1
        self.is_trained = role == TRAINED_ROLE
        self._write(f"<turn:{escape(role)}>\n")
        for part in filter(None, parts):
            getattr(self, f"visit_{part.get('kind') or 'text'}", self.visit_document)(
                part
            )
        self._write("</turn>\n")

    def visit_text(self, part: dict) -> None:
        start = self.length
        self._write(escape(part.get("text") or ""))
        if self.is_trained and self.length > start:
            self.loss_spans.append((start, self.length))

    def visit_image(self, part: dict) -> None:
        patch_counts = (
            _get_attachment_size(part, dim) / self.costs.patch_pixels
            for dim in ("width", "height")
        )
        self._attach("image", part, math.prod(map(math.ceil, patch_counts)))

    def visit_audio(self, part: dict) -> None:
        self._attach(
            "audio",
            part,
            math.ceil(
                _get_attachment_size(part, "seconds") * self.costs.per_audio_second
            ),
        )

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _get_attachment_size(part, "pages") * self.costs.per_page
        )

    def as_row(self) -> tuple:
        content = "".join(self.fragments), self.loss_spans, self.attachments
        return *self.address, self.number, self.is_whole, self.n_turns, *content

    def _attach(self, kind: str, part: dict, n_tokens: int) -> None:
        n_tokens = n_tokens or self.costs.of_unknown_size
        self.attachments.append((self.length, kind, part.get("reference"), n_tokens))
        self._write(f"<{kind}:{len(self.attachments)}/>")

    def _write(self, fragment: str) -> None:
        self.fragments.append(fragment)
        self.length += len(fragment)


def _get_attachment_size(part: dict, field: str) -> float:
    """Return a size field of an attachment, or 0 if it is missing or out of range."""
    size = part.get(field) or 0
    return size if 0 < size < 2**31 else 0
