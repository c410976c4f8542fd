"""Read and write a corpus as a single stream of token ids, in grammar-compressed shards.

A token folder holds two Parquet tables. ``shards`` has one row per shard: its document ids and
lengths, and the four arrays of its :class:`~roadledger.llm.grammar.Grammar`. Shards are written in
*parts*, one per Spark partition, and store their ``offset`` within the part. ``parts`` holds each
part's start offset in the stream. It is written last, so it also serves as a completion marker.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from roadledger.llm.frames import Columns, map_partitions, sanitize_text
from roadledger.llm.grammar import Grammar, compress
from roadledger.llm.library_tokenizer import LibraryTokenizer
from roadledger.llm.ragged import as_lists, lengths_to_bounds, flat_values
from roadledger.session import get_shuffle_partitions

SHARD_TEXT_BYTES = 6 << 20
SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
# By default, the Parquet writer buffers 100 rows (shards) before checking the row group size.
WRITER_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order.

    ``folder`` must not already contain token files. Null text is treated as empty and produces
    only ``end_id``. All rows are written: duplicate ids are ordered by text, and null ids sort
    last. Other columns are ignored, and empty input produces an empty stream.
    """
    spark = docs.sparkSession
    # Workers reuse broadcast values across tasks, so this caches the tokenizer and its state.
    tokenizer_cache = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for shard in _coalesce_batches(batches, shard_text_bytes):
            if "tokenizer" not in tokenizer_cache.value:
                tokenizer_cache.value["tokenizer"] = LibraryTokenizer(
                    tokenizer_cache.value["definition"]
                )
            ids, bounds = flat_values(
                tokenizer_cache.value["tokenizer"].encode(shard["text"])
            )
            ids = np.insert(ids, bounds[1:], end_id)
            metadata = (
                offset,
                len(ids),
                shard["doc_id"].to_pylist(),
                np.diff(bounds) + 1,
            )
            yield [[value] for value in (*metadata, *compress(ids).to_bytes())]
            offset += len(ids)

    sort_key = asc_nulls_last("doc_id")
    sorted_docs = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(get_shuffle_partitions(spark), sort_key)
        .select("doc_id", sanitize_text().alias("text"))
        .sortWithinPartitions(sort_key, "text")
    )
    shards = map_partitions(sorted_docs, encode_shards, SHARD_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    shards.write.options(**WRITER_OPTIONS).parquet(f"{folder}/shards")

    # With one part per task, this unpartitioned window and the broadcast of its result stay small.
    part_sizes = (
        _read_shards(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decompress all shards and return one row per document.

    The columns are ``doc_id``, ``start`` (offset in the stream), ``n_tokens``, ``ids_crc32``
    (checksum of the ids as little-endian 32-bit integers) and ``token_ids``. Pass
    ``with_ids=False`` to omit ``token_ids`` when only verifying the other columns.
    """

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, grammar in _deserialize_shards(batches):
            ids, bounds = grammar.expand(), lengths_to_bounds(
                np.array(shard["doc_lengths"])
            )
            checksums = [
                zlib.crc32(doc_tokens) for doc_tokens in np.split(ids, bounds[1:-1])
            ]
            columns = [
                shard["doc_ids"],
                shard["start"] + bounds[:-1],
                np.diff(bounds),
                checksums,
            ]
            yield (
                [*columns, as_lists(ids.view(np.int32), bounds)]
                if with_ids
                else columns
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    schema = f"{schema}, token_ids array<int>" if with_ids else schema
    return map_partitions(
        _read_shards_with_offsets(spark, folder), decode_shards, schema
    )


def read_token_span(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the stream range ``[start, stop)``, returning ``start`` and ``token_ids`` per shard.

    Only shards that overlap the range are loaded, and only the overlap is decompressed.
    """

    def extract_span(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, grammar in _deserialize_shards(batches):
            ids = grammar.extract(start - shard["start"], stop - shard["start"])
            yield [max(start, shard["start"])], [ids.view(np.int32)]

    shard_start = col("start")
    shard_end = col("start") + col("n_tokens")
    overlaps = greatest(shard_start, lit(start)) < least(shard_end, lit(stop))
    shards = _read_shards_with_offsets(spark, folder).filter(overlaps)
    # Collect the part ids (at most one per task) so Parquet predicate pushdown skips other parts.
    parts = [row["part"] for row in shards.select("part").distinct().collect()]
    pruned_shards = shards.filter(col("part").isin(parts))
    return map_partitions(
        pruned_shards, extract_span, "start bigint, token_ids array<int>"
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(f"{folder}/shards")


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    parts = spark.read.schema("part int, part_start bigint").parquet(f"{folder}/parts")
    joined = _read_shards(spark, folder).join(broadcast(parts), "part")
    return joined.withColumn("start", col("part_start") + col("offset"))


def _deserialize_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield shard, Grammar.from_bytes(*(shard[name] for name in Grammar._fields))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
