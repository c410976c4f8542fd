"""Cross-document passage deduplication with a count-min sketch prefilter.

A sketch that can separate unique windows from duplicates grows with the corpus, so it is
distributed. The sketch is hash-partitioned into *shards* and the documents into *blocks*, each
small enough for one task. They exchange packed messages, so the texts are shuffled only once:

1. Each block sends its sparse local sketch to the shards. Each shard merges these into a
   count-min table and returns one bit per entry, marking the candidate duplicates.
   The sketch never underestimates a count, so there are no false negatives.
2. For each candidate window, a block sends the full fingerprint and its smallest document id. The
   shard groups by fingerprint and returns one bit marking whether an earlier document has it.

Windows are pre-aggregated within each block to limit skew: even a passage found in a third of all
documents sends its shard only one or two entries per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from roadledger.llm.frames import select_keyed_texts
from roadledger.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
)
from roadledger.llm.words import HASH_MULTIPLIERS, Words, mix, hash_ngrams
from roadledger.session import get_shuffle_partitions

MIN_BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 3

_ROUTING_SCHEMA = "block int, shard int, entries bigint"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


@dataclass(frozen=True)
class SketchShape:
    """Count-min sketch dimensions: ``depth`` rows of ``cells_per_entry`` counters per entry.

    The defaults give a false positive rate of about 1%. False positives add work to the second
    pass but never change the result.
    """

    depth: int = 4
    cells_per_entry: float = 2.5

    def estimates(self, keys: np.ndarray) -> np.ndarray:
        """Build a sketch from ``keys`` and return the estimated count of each key."""
        width = np.uint64(math.ceil(self.cells_per_entry * len(keys)))
        min_counts = np.full(len(keys), len(keys))
        for multiplier in mix(np.arange(1, self.depth + 1, dtype=np.uint64)) | 1:
            cells = ((keys * multiplier >> 32) * width >> 32).view(np.int64)
            np.minimum(min_counts, np.bincount(cells)[cells], out=min_counts)
        return min_counts


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    sketch: SketchShape = SketchShape(),
    least_block_bytes: int = MIN_BLOCK_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_removed`` and deduplicated ``text``.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization; the
    remaining words are joined by single spaces. Windows are identified by their shard plus 96
    additional hash bits.

    Null texts have no words, and texts shorter than a window keep all their words. Duplicates
    within a document are kept. Rows that share an id each produce a result and are not
    deduplicated against each other. Rows with a null id are dropped, other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Every block writes to every shard. To keep these messages from shrinking to single windows,
    # block size grows with the square root of the corpus size above 1 TB, to 40 MB at 100 TB.
    block_bytes = max(least_block_bytes, 4 * math.isqrt(text_bytes))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_blocks = max(math.ceil(text_bytes / block_bytes), n_partitions)
    n_shards = math.ceil(n_blocks / BLOCKS_PER_SHARD)
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int")
    blocks = (
        texts.withColumn("home", block_id)
        .repartition(n_partitions, "home")
        .groupBy("home")
    )

    def build_block(rows: pa.Table) -> _Block:
        return _Block(rows, window_words, n_shards)

    sketches = blocks.applyInArrow(
        lambda rows: build_block(rows).sketch(), f"{_ROUTING_SCHEMA}, keys binary"
    )
    candidate_flags = sketches.groupBy("shard").applyInArrow(
        lambda messages: _merge_sketches(messages, sketch),
        f"{_ROUTING_SCHEMA}, suspected binary",
    )
    fingerprints = blocks.cogroup(candidate_flags.groupBy("block")).applyInArrow(
        lambda rows, responses: build_block(rows).claims(responses.sort_by("shard")),
        f"{_ROUTING_SCHEMA}, suspected binary, keys binary, checks binary, doc_ids binary",
    )
    duplicate_flags = fingerprints.groupBy("shard").applyInArrow(
        _mark_duplicate_windows,
        f"{_ROUTING_SCHEMA}, suspected binary, claims bigint, beaten binary",
    )
    return blocks.cogroup(duplicate_flags.groupBy("block")).applyInArrow(
        lambda rows, responses: build_block(rows).trimmed(responses.sort_by("shard")),
        _RESULT_SCHEMA,
    )


class _Block:
    """The word windows of a block's documents, ordered deterministically across passes.

    A window key holds the shard id in its upper 32 bits and the sketch key in its lower 32 bits.
    """

    def __init__(self, rows: pa.Table, width: int, n_shards: int) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number, self.width = rows["home"][0], width
        self.ids = rows["doc_id"].to_numpy()
        self.words = Words.between_spaces(rows["text"].combine_chunks())
        self.word_hashes = self.words.hashes()
        self.starts, bounds = self.words.run_starts(width)
        self.owners = np.repeat(self.ids, np.diff(bounds))
        hashes = hash_ngrams(self.word_hashes, width)[self.starts]
        self.keys = ((hashes >> 32) * np.uint64(n_shards) >> 32 << 32) | (
            hashes & 0xFFFFFFFF
        )

    def sketch(self) -> pa.Table:
        """Return this block's sketch entries, packed into one row per shard."""
        entries = self._entries()
        shards, counts = np.unique((entries >> 32).astype(np.int32), return_counts=True)
        keys = _pack_values(entries.astype(np.uint32), lengths_to_bounds(counts))
        block_ids = pa.repeat(self.number, len(shards))
        return pa.table(
            {"block": block_ids, "shard": shards, "entries": counts, "keys": keys}
        )

    def claims(self, responses: pa.Table) -> pa.Table:
        """Append distinct candidate fingerprints and their smallest doc ids to each response."""
        candidates, checksums, _, distinct_indices = self._grouped_suspects(responses)
        keys = self.keys[candidates[distinct_indices]]
        shards = responses["shard"].to_numpy().astype(np.uint64)
        bounds = np.append(np.searchsorted(keys >> 32, shards), len(keys))
        return (
            responses.append_column(
                "keys", _pack_values(keys.astype(np.uint32), bounds)
            )
            .append_column("checks", _pack_values(checksums[distinct_indices], bounds))
            .append_column(
                "doc_ids",
                _pack_values(self.owners[candidates[distinct_indices]], bounds),
            )
        )

    def trimmed(self, responses: pa.Table) -> pa.Table:
        """Remove windows that occur in an earlier document, in this block or any other."""
        candidates, _, first_indices, distinct_indices = self._grouped_suspects(
            responses
        )
        seen_earlier = np.zeros(len(candidates), bool)
        seen_earlier[distinct_indices] = _unpack_bits(
            responses["beaten"], responses["claims"]
        )
        doc_ids = self.owners[candidates]
        duplicate_starts = self.starts[
            candidates[seen_earlier[first_indices] | (doc_ids[first_indices] < doc_ids)]
        ]

        words = self.words
        coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + self.width] -= 1
        retained_indices = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
        bounds = np.searchsorted(retained_indices, words.bounds)
        word_offsets = np.column_stack(
            [words.starts, words.starts + words.lengths]
        ).ravel()
        gaps_and_words = as_binary(words.data, np.append(0, word_offsets))
        retained_words = gaps_and_words.take(2 * retained_indices + 1).cast(pa.binary())
        return pa.table(
            {
                "doc_id": self.ids,
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(bounds),
                "text": pc.binary_join(as_lists(retained_words, bounds), b" ").cast(
                    pa.string()
                ),
            }
        )

    def _entries(self) -> np.ndarray:
        """Return the sorted keys, each at most twice, which is enough to detect duplicates."""
        keys = np.sort(self.keys)
        return np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])

    def _grouped_suspects(self, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the candidate window indices, their checksums, the index of each candidate's
        first occurrence among the candidates, and those indices deduplicated in shard order.
        """
        candidate_keys = self._entries()[
            _unpack_bits(responses["suspected"], responses["entries"])
        ]
        candidates = np.flatnonzero(pc.is_in(self.keys, pa.array(candidate_keys)))
        checksums = hash_ngrams(mix(self.word_hashes), self.width, HASH_MULTIPLIERS[0])[
            self.starts[candidates]
        ]
        group_ids = _assign_group_ids(self.keys[candidates], checksums)
        distinct_indices = np.unique(group_ids, return_index=True)[1]
        shard_order = np.argsort(
            self.keys[candidates[distinct_indices]] >> 32, kind="stable"
        )
        return (
            candidates,
            checksums,
            distinct_indices[group_ids],
            distinct_indices[shard_order],
        )


def _merge_sketches(messages: pa.Table, sketch: SketchShape) -> pa.Table:
    keys, bounds = _unpack_values(messages["keys"], np.uint32)
    candidate_flags = _pack_bits(sketch.estimates(keys) > 1, bounds)
    return messages.drop_columns("keys").append_column("suspected", candidate_flags)


def _mark_duplicate_windows(messages: pa.Table) -> pa.Table:
    keys, bounds = _unpack_values(messages["keys"], np.uint32)
    doc_ids, _ = _unpack_values(messages["doc_ids"], np.int64)
    group_ids = _assign_group_ids(
        keys, _unpack_values(messages["checks"], np.uint64)[0]
    )
    min_doc_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return (
        messages.drop_columns(["keys", "checks", "doc_ids"])
        .append_column("claims", pa.array(np.diff(bounds)))
        .append_column("beaten", _pack_bits(min_doc_ids[group_ids] < doc_ids, bounds))
    )


def _assign_group_ids(keys: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    """Return a group id for each window, shared by windows with the same key and checksum."""
    fingerprints = as_binary(
        np.column_stack([keys, checksums]).ravel(), 2 * np.arange(len(keys) + 1)
    )
    return fingerprints.dictionary_encode().indices.to_numpy()


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return as_binary(values, bounds).cast(pa.binary())


def _unpack_values(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(column.combine_chunks())
    return data.view(dtype), bounds // np.dtype(dtype).itemsize


def _pack_bits(bits: np.ndarray, bounds: np.ndarray) -> pa.Array:
    counts = np.diff(bounds)
    byte_bounds = lengths_to_bounds((counts + 7) // 8)
    aligned = np.zeros(8 * byte_bounds[-1], bool)
    aligned[concat_ranges(8 * byte_bounds[:-1], counts)] = bits
    return _pack_values(np.packbits(aligned), byte_bounds)


def _unpack_bits(column: pa.ChunkedArray, counts: pa.ChunkedArray) -> np.ndarray:
    data, bounds = _unpack_values(column, np.uint8)
    return np.unpackbits(data).view(bool)[
        concat_ranges(8 * bounds[:-1], counts.to_numpy())
    ]
