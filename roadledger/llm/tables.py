"""Readers for text tables stored as ``<name>.parquet`` in a folder, and tokenizer path lookup."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(table_path(folder, "documents"))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id`` and ``quality`` (0 or 1)."""
    return spark.read.parquet(table_path(folder, "labels"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(folder, "benchmark"))


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(folder, "embeddings"))


def read_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(folder, "conversations"))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
