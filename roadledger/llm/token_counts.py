"""Incremental token counting that applies edits without re-encoding whole documents.

Each document stores a segment tree whose leaves are spans of whole pre-tokens. Leaves meet only at
safe split points, which depend on the two adjacent characters. An edit therefore affects only the
leaves covering it and one character of context on either side, and only those are re-encoded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.llm.byte_bpe import Vocabulary
from roadledger.llm.characters import is_character_start, mark_safe_split_points
from roadledger.llm.frames import Columns, sanitize_text, with_computed_columns
from roadledger.llm.ragged import as_binary, flatten_bytes
from roadledger.llm.segment_tree import SegmentTree

LEAF_BYTES = 96

Edit = tuple[int, int, str]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add ``n_tokens`` for each row's ``text``, and the ``token_tree`` needed to apply edits.

    Null text is treated as empty. All rows are preserved, including duplicates. Existing columns
    with these two names are replaced and all others are kept. No shuffle is required.
    """

    def count_batch(texts: pa.Array) -> Columns:
        return _serialize_trees(
            [
                SegmentTree.over(leaves)
                for leaves in _build_leaves(texts, vocabulary, leaf_bytes)
            ]
        )

    return with_computed_columns(
        docs, [sanitize_text()], count_batch, "n_tokens bigint, token_tree binary"
    )


def apply_edits(
    docs: DataFrame, vocabulary: Vocabulary, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Apply each row's ``edits`` and update its ``text``, ``n_tokens`` and ``token_tree``.

    ``edits`` is a list of ``start``, ``end`` and ``replacement``, with offsets in code points of
    the input text. The result replaces this column with ``reencoded_chars``, and can be stored and
    edited again.

    Edits are applied in order of start offset, with ties in list order. Each is clamped to the
    text and starts no earlier than the previous edit ends. A null list, edit or start is a no-op,
    a null end inserts, and a null replacement deletes. Rows without a tree are fully encoded.
    """

    def edit_batch(
        texts: pa.Array, serialized_trees: pa.Array, edits: pa.Array
    ) -> Columns:
        rows = zip(texts.to_pylist(), serialized_trees.to_pylist(), edits.to_pylist())
        documents = [_Document(*row) for row in rows]
        region_texts = pa.array(
            [region.text for doc in documents for region in doc.regions], pa.string()
        )
        leaves = iter(_build_leaves(region_texts, vocabulary, leaf_bytes))
        return (
            [doc.edited_text() for doc in documents],
            *_serialize_trees([doc.edited_tree(leaves) for doc in documents]),
            [sum(len(region.text) for region in doc.regions) for doc in documents],
        )

    inputs = [sanitize_text(), col("token_tree"), col("edits")]
    schema = "text string, n_tokens bigint, token_tree binary, reencoded_chars bigint"
    return with_computed_columns(docs, inputs, edit_batch, schema).drop("edits")


@dataclass
class _EditRegion:
    """The leaves from ``first`` to ``last`` inclusive, with their character span and edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]
    text: str = ""


class _Document:
    """A text, its segment tree, and the regions affected by its edits."""

    def __init__(
        self, text: str, tree_bytes: bytes | None, edits: list[dict | None] | None
    ) -> None:
        self.text = text
        self.regions = [] if tree_bytes else [_EditRegion(0, 0, 0, len(text), [])]
        placeholder_leaves = np.array([[len(text), 0]])
        self.tree = (
            SegmentTree.from_bytes(tree_bytes)
            if tree_bytes
            else SegmentTree.over(placeholder_leaves)
        )
        for edit in _normalize_edits(edits or (), len(text)):
            first_leaf, start, _ = self.tree.locate(edit[0] - 1)
            last_leaf, _, end = self.tree.locate(edit[1])
            if not self.regions or first_leaf > self.regions[-1].last:
                self.regions.append(_EditRegion(first_leaf, last_leaf, start, end, []))
            region = self.regions[-1]
            region.last, region.end = last_leaf, end
            region.edits.append(edit)
        for region in self.regions:
            region.text = _splice_edits(text, region.start, region.end, region.edits)

    def edited_text(self) -> str:
        edits = [(region.start, region.end, region.text) for region in self.regions]
        return _splice_edits(self.text, 0, len(self.text), edits)

    def edited_tree(self, leaves: Iterator[np.ndarray]) -> SegmentTree:
        """Replace each region's leaves with the next array from ``leaves`` and return the tree."""
        tree = self.tree
        for region, new_leaves in reversed(list(zip(self.regions, leaves))):
            tree = tree.replaced(region.first, region.last + 1, new_leaves)
        return tree


def _build_leaves(
    texts: pa.Array, vocabulary: Vocabulary, leaf_bytes: int
) -> list[np.ndarray]:
    """Split each text at the first safe split point in every ``leaf_bytes`` bytes, and return the
    character and token counts of the spans."""
    data, text_bounds = flatten_bytes(texts)
    split_points = np.flatnonzero(mark_safe_split_points(data, text_bounds)[:-1])
    relative_offsets = split_points - np.repeat(
        text_bounds[:-1], np.diff(np.searchsorted(split_points, text_bounds))
    )
    is_leaf_start = (relative_offsets == 0) | (
        np.diff(relative_offsets // leaf_bytes, prepend=0) != 0
    )
    bounds = np.append(split_points[is_leaf_start], len(data))
    char_bounds = bounds - np.searchsorted(
        np.flatnonzero(~is_character_start(data)), bounds
    )
    token_counts = vocabulary.encode(as_binary(data, bounds)).value_lengths().to_numpy()
    leaves = np.column_stack([np.diff(char_bounds), token_counts])
    return np.split(leaves, np.searchsorted(bounds, text_bounds[1:-1]))


def _normalize_edits(edits: Iterable[dict | None], text_length: int) -> Iterator[Edit]:
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"] or 0, start), text_length)
        yield start, end, edit["replacement"] or ""


def _splice_edits(text: str, start: int, end: int, edits: Iterable[Edit]) -> str:
    fragments = []
    for edit_start, edit_end, replacement in edits:
        fragments += text[start:edit_start], replacement
        start = edit_end
    return "".join([*fragments, text[start:end]])


def _serialize_trees(trees: list[SegmentTree]) -> Columns:
    return [tree.n_tokens for tree in trees], [tree.to_bytes() for tree in trees]
