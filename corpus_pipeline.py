"""Preprocess raw documents into token ids for language model training.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Quality filtering runs before deduplication so that the retained copy is a good one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from roadledger.llm.byte_bpe import encode_documents
from roadledger.llm.decontamination import drop_contaminated
from roadledger.llm.defaults import (
    load_multilingual_vocabulary,
    get_pseudonym_key,
    train_default_quality_model,
)
from roadledger.llm.digests import with_token_digests
from roadledger.llm.frames import select_columns_like
from roadledger.llm.near_duplicates import drop_near_duplicates
from roadledger.llm.pseudonyms import pseudonymize
from roadledger.llm.quality import drop_low_quality_documents
from roadledger.llm.tables import read_benchmark, read_documents
from roadledger.session import get_or_create_session
from roadledger.sources.scratch import materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``sf_dir`` labels. Null text scores as empty."""
    return drop_low_quality_documents(docs, train_default_quality_model(spark, sf_dir))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their 5-word shingles.

    Each group keeps one row, with the smallest id. Documents without words are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item from ``sf_dir``. Rows with null text are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars``. Rows with null text are unchanged."""
    pseudonymized = pseudonymize(docs, get_pseudonym_key(spark), findings=None)
    if "n_chars" in docs.columns:
        pseudonymized = pseudonymized.withColumn(
            "n_chars", coalesce(length("text"), "n_chars")
        )
    return select_columns_like(pseudonymized, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` with digests of the ids and decoded text. Null text has no tokens."""
    vocabulary = load_multilingual_vocabulary()
    encoded = encode_documents(docs.select("doc_id", "text"), vocabulary)
    return with_token_digests(encoded.drop("text"), vocabulary)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_first_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_pseudonyms", replace_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory and released once the
    next stage's output has been written.
    """
    docs = read_documents(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(get_or_create_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
