"""Byte-level BPE encoding and decoding using a merge rank table.

The distinct pre-tokens of a batch are bucketed by length, and each bucket becomes a padded matrix
with one pre-token per row. At each step, every row merges its leftmost lowest-rank pair and
shrinks by one column; rows with no remaining merges are removed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from roadledger.llm.characters import find_pretoken_bounds
from roadledger.llm.frames import Columns, sanitize_text, with_computed_columns
from roadledger.llm.ragged import (
    as_binary,
    as_lists,
    lengths_to_bounds,
    flatten_bytes,
    flat_values,
    concat_ranges,
)
from roadledger.llm.words import GOLDEN_GAMMA

# Maximum pre-token length per bucket, in bytes. A row needs one step per merge, so the rare
# pre-tokens that exceed the last bucket fall back to a heap, which merges in the same order.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 1024)
# Sentinel used both as row padding and as the rank of a pair that cannot be merged.
NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """A BPE vocabulary in which a token's rank is also its id. All 256 bytes must be tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = np.append(merged, np.int32(NO_RANK))

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens are treated as ordinary text."""
        data, text_bounds = flatten_bytes(texts)
        pretoken_bounds = find_pretoken_bounds(data, text_bounds)
        pretokens = as_binary(data, pretoken_bounds).dictionary_encode()
        ids, bounds = flat_values(
            self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        )
        return as_lists(ids, bounds[np.searchsorted(pretoken_bounds, text_bounds)])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        data, bounds = flatten_bytes(self.tokens.take(valid_ids))
        return as_binary(
            data, bounds[lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.ListArray:
        data, bounds = flatten_bytes(pretokens)
        lengths = np.diff(bounds)
        exact_match_ids = pc.index_in(pretokens, self.tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            exact_match_ids < 0, np.searchsorted(BUCKET_WIDTHS, lengths), -1
        )
        source_indices = [np.flatnonzero(exact_match_ids >= 0)]
        encoded = [
            as_lists(
                exact_match_ids[source_indices[0]],
                np.arange(len(source_indices[0]) + 1),
            )
        ]
        for bucket in np.unique(buckets[exact_match_ids < 0]):
            rows = np.flatnonzero(buckets == bucket)
            ids = self._byte_ids[data[concat_ranges(bounds[rows], lengths[rows])]]
            merge_fn = (
                self._merge_in_matrix
                if bucket < len(BUCKET_WIDTHS)
                else self._merge_by_heap
            )
            source_indices.append(rows)
            encoded.append(merge_fn(ids, lengths[rows]))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(source_indices))
        )

    def _merge_in_matrix(
        self, byte_ids: np.ndarray, lengths: np.ndarray
    ) -> pa.ListArray:
        # The last column is always padding. It acts as the right neighbour of a row's last token
        # and, at index -1, as the left neighbour of its first token.
        ids = np.full((len(lengths), lengths.max() + 1), NO_RANK, np.int32)
        ranks, output_ids = ids.copy(), ids.copy()
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = byte_ids
        ranks[:, :-1] = self._ranks(ids[:, :-1], ids[:, 1:])
        active_rows = np.arange(len(lengths))
        while len(active_rows):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active_rows)), merge_pos]
            if (done := min_ranks == NO_RANK).any():
                output_ids[active_rows[done], : ids.shape[1]] = ids[done]
                active_rows, ids, ranks, merge_pos, min_ranks = (
                    arr[~done]
                    for arr in (active_rows, ids, ranks, merge_pos, min_ranks)
                )
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids, ranks = (
                np.where(shift_mask, arr[:, 1:], arr[:, :-1]) for arr in (ids, ranks)
            )
            row_indices = np.arange(len(active_rows))
            ids[row_indices, merge_pos] = min_ranks
            ranks[row_indices, merge_pos] = self._ranks(
                min_ranks, ids[row_indices, merge_pos + 1]
            )
            ranks[row_indices, merge_pos - 1] = self._ranks(
                ids[row_indices, merge_pos - 1], min_ranks
            )
        token_mask = output_ids != NO_RANK
        return as_lists(
            output_ids[token_mask], lengths_to_bounds(token_mask.sum(axis=1))
        )

    def _merge_by_heap(self, byte_ids: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        rank_by_pair = dict(zip(self._pairs.tolist(), self._merged.tolist()))
        ids = np.insert(byte_ids, lengths_to_bounds(lengths), NO_RANK).tolist()
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return rank_by_pair.get(
                (ids[pos] << 32 | ids[next_pos[pos]]) * int(GOLDEN_GAMMA) % 2**64
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(merge_heap, rank << 32 | pos)

        merge_heap: list[int] = []
        for pos in range(len(ids) - 1):
            push_candidate(pos)
        while merge_heap:
            rank, pos = divmod(heapq.heappop(merge_heap), 2**32)
            if get_pair_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = rank, NO_RANK
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        merged = np.array(ids, np.int32)
        token_positions = np.flatnonzero(merged != NO_RANK)
        return as_lists(
            merged[token_positions],
            np.searchsorted(token_positions, lengths_to_bounds(lengths + 1)),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank in the hash table of merges, returning ``NO_RANK`` if absent."""
        pair_indices = self._pairs.get_indexer(_pair_keys(left, right).ravel())
        return self._merged[pair_indices].reshape(left.shape)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each row's full ``text``, adding ``token_ids`` and their count as ``n_tokens``.

    Null text is encoded as an empty string. Existing columns with these two names are replaced;
    all other columns and all rows, including duplicates, are preserved. No shuffle is required.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        ids = vocabulary.encode(texts)
        return ids, ids.value_lengths()

    return with_computed_columns(
        docs, [sanitize_text()], encode_batch, "token_ids array<int>, n_tokens bigint"
    )


def decode_tokens(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, which may end mid-character. Null input yields empty bytes."""

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids).cast(pa.binary())

    return decode(token_ids)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each pair of token ids to a unique, well-distributed 64-bit key."""
    return (left.astype(np.uint64) << 32 | right.astype(np.uint64)) * GOLDEN_GAMMA
