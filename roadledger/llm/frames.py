"""Shared Spark helpers for processing text in Arrow batches and filtering documents by id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.sources.scratch import materialize_with_metrics

BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays are many times larger than the text batch, so Spark's default is too high.
BATCH_BYTES = 2 << 20
# Broadcast threshold: a hash table of this many ids takes a few dozen megabytes.
MOST_BROADCAST_IDS = 1_000_000

Columns = Sequence


def sanitize_text(column: str | Column = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def select_keyed_texts(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Select ``key`` and the sanitized ``text``, dropping rows with a null key."""
    texts = rows.select(
        col(key).cast("bigint").alias(key), sanitize_text().alias("text")
    )
    return texts.where(isnotnull(key))


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` over small, non-empty batches. ``func`` must yield lists of columns.

    Sets the session's Arrow batch size unless the user has already configured it.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_SIZE_CONF, None) is None:
        conf.set(BATCH_SIZE_CONF, str(BATCH_BYTES))
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker may now sit idle for a long time, and its memory counts against the executor's.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_batches(
    rows: DataFrame, func: Callable[..., Columns], schema: str | StructType
) -> DataFrame:
    """Like :func:`map_partitions`, but ``func`` maps one batch's columns to output columns."""
    return map_partitions(
        rows, lambda batches: (func(*batch.columns) for batch in batches), schema
    )


def with_computed_columns(
    rows: DataFrame, inputs: Sequence[Column], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Append the columns ``func`` computes from ``inputs``, replacing any with the same names."""
    new_fields = StructType.fromDDL(schema)
    retained_fields = rows.drop(*new_fields.names).schema.fields
    columns = [*(_quoted_col(field.name) for field in retained_fields), *inputs]
    aliased_df = rows.select(
        *(column.alias(f"_{i}") for i, column in enumerate(columns))
    )
    num_retained = len(retained_fields)
    return map_batches(
        aliased_df,
        lambda *arrays: [*arrays[:num_retained], *func(*arrays[num_retained:])],
        StructType([*retained_fields, *new_fields]),
    )


def select_columns_like(rows: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the same columns as ``reference_df``, in the same order."""
    return rows.select(*map(_quoted_col, reference_df.columns))


def build_id_filter(rows: DataFrame) -> DataFrame:
    """Materialize the ``doc_id`` column for a semi or anti join with the documents.

    The ids are counted and, if there are few enough, broadcast to avoid shuffling the texts.
    """
    ids, metrics = materialize_with_metrics(rows.select("doc_id"), ids=count("*"))
    return broadcast(ids) if metrics["ids"] <= MOST_BROADCAST_IDS else ids


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
