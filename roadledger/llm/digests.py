"""Digests of token ids and formatted conversations, for comparing runs without the full output."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, lower, sha2, struct, when
from pyspark.sql.types import StructType

from roadledger.llm.byte_bpe import Vocabulary, decode_tokens
from roadledger.llm.chat import parse_turns, extract_loss_text
from roadledger.llm.frames import Columns, map_batches, map_partitions
from roadledger.llm.ragged import flat_values

DIGESTS_PER_BATCH = 10_000
CONVERSATION_DIGEST_SCHEMA = (
    "digest struct<n_turns: bigint, turns_sha256: binary, "
    "loss_chars: bigint, loss_sha256: binary, formatted_chars: bigint>"
)


def with_token_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add SHA-256 digests of ``token_ids`` (as little-endian uint32) and of the decoded text."""

    @arrow_udf("string")
    def hash_token_ids(token_ids: pa.Array) -> pa.Array:
        ids, bounds = flat_values(token_ids)
        rows = np.split(ids.astype("<u4"), bounds[1:])[:-1]
        return pa.array([hashlib.sha256(row).hexdigest() for row in rows], pa.string())

    return encoded.withColumns(
        {
            "ids_sha256": hash_token_ids("token_ids"),
            "decoded_sha256": sha2(decode_tokens("token_ids", vocabulary), 256),
        }
    )


def compute_conversation_digests(chunks: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests for each.

    ``turns_sha256`` covers each turn's role and text, both followed by a newline.
    ``loss_sha256`` covers the unescaped text in the loss spans.

    Single-row conversations are hashed map-side, so their text is not shuffled. Hashing is
    sequential, so the chunks of a multi-row conversation stream through one task, batch by batch.
    """

    def digest_unsplit(
        conv_ids: pa.Array, positions: pa.Array, split: pa.Array, unsplit: pa.Array
    ) -> Columns:
        return (
            conv_ids,
            positions,
            split,
            [chunk and _digest_conversation([chunk]) for chunk in unsplit.to_pylist()],
        )

    def resolve_digest(rows: Iterator[dict]) -> dict:
        first = next(rows)
        return first["digest"] or _digest_conversation(
            row["content"] for row in chain([first], rows)
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            (key, resolve_digest(group))
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, DIGESTS_PER_BATCH)):
            yield list(zip(*output_rows))

    is_whole = col("is_whole")
    content = struct("text", "loss_spans")
    projected = chunks.select(
        "conv_id",
        struct(isnull("section").alias("is_last"), "section", "piece").alias("place"),
        when(~is_whole, content).alias("content"),
        when(is_whole, content).alias("whole"),
    )
    digest_schema = StructType.fromDDL(CONVERSATION_DIGEST_SCHEMA)
    sorted_chunks = (
        map_batches(
            projected,
            digest_unsplit,
            StructType([*projected.drop("whole").schema, *digest_schema]),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
        .drop("place")
    )
    return (
        map_partitions(
            sorted_chunks,
            digest_partition,
            f"conv_id bigint, {CONVERSATION_DIGEST_SCHEMA}",
        )
        .select("conv_id", "digest.*")
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _digest_conversation(chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for chunk in chunks:
        for role, text in parse_turns(chunk["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        loss_text = extract_loss_text(chunk["text"], chunk["loss_spans"])
        loss_hash.update(loss_text.encode())
        counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(chunk["text"])
    return counts | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
