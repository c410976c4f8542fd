"""Named queries that run each text operator on a full table, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from roadledger.llm.byte_bpe import encode_documents
from roadledger.llm.decontamination import build_contamination_report
from roadledger.llm.defaults import (
    load_multilingual_vocabulary,
    get_pseudonym_key,
    train_default_quality_model,
)
from roadledger.llm.digests import with_token_digests
from roadledger.llm.lsh_forest import LSHForest
from roadledger.llm.near_duplicates import find_near_duplicate_groups
from roadledger.llm.pseudonyms import pseudonymize
from roadledger.llm.quality import MIN_QUALITY_SCORE, is_held_out, score_quality
from roadledger.llm.repeated_passages import remove_repeated_passages
from roadledger.llm.search import quantize_vectors, find_top_matches
from roadledger.llm.shingles import JaccardThreshold
from roadledger.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    get_tokenizer_path,
)
from roadledger.llm.token_files import read_token_files, write_token_files
from roadledger.sources.scratch import create_scratch_folder


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over 3-word shingles."""
    forest = LSHForest(JaccardThreshold(shingle_words=3, percent=85))
    return find_near_duplicate_groups(read_documents(spark, folder), forest).drop(
        "n_rows"
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document by dropping 13-word windows seen in earlier ones."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder), window_words=13
    )
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return score_quality(docs, train_default_quality_model(spark, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = quantize_vectors(read_embeddings(spark, folder), scale=64)
    return find_top_matches(vectors.filter(col("vec_id") % 20 == 0), vectors, top=20)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_multilingual_vocabulary()
    encoded = encode_documents(
        read_documents(spark, folder).select("doc_id", "text"), vocabulary
    )
    return with_token_digests(encoded.drop("text"), vocabulary).drop("token_ids")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's pseudonymized text and the span of each replacement."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark)).withColumn(
        "n_replaced", size("findings")
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    output_folder = create_scratch_folder(spark)
    docs = read_documents(spark, folder)
    write_token_files(
        docs, get_tokenizer_path("byte_bpe_50k.json"), output_folder, end_id=2
    )
    return read_token_files(spark, output_folder, with_ids=False)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, along with its closest match."""
    return build_contamination_report(
        read_documents(spark, folder), read_benchmark(spark, folder)
    )
