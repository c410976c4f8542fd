"""Train a quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, octet_length, xxhash64

from roadledger.llm.convnet import Network, train
from roadledger.llm.frames import (
    select_keyed_texts,
    sanitize_text,
    with_computed_columns,
)

# Below 0.5 because dropping a good document costs more than keeping a bad one.
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set reserved for model evaluation."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 8_000,
    most_bytes: int = 32 << 20,
    steps: int = 800,
) -> Network:
    """Train a network on the full texts of a sample of documents with a ``quality`` label.

    The sample is capped at ``most_rows`` documents and ``most_bytes`` of text to limit the data
    collected to the driver. Sampling uses a hash of the id, so the same input always produces the
    same model.

    Null labels and labels with no matching document are ignored, and multiple labels for one
    document are averaged. For duplicate ids, the text that sorts last is used.
    """
    texts = select_keyed_texts(docs)
    avg_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("bytes"))
    sort_keys = (xxhash64("doc_id"), "doc_id")
    sample = (
        avg_labels.dropna()
        .join(sizes.filter(col("bytes") <= most_bytes), "doc_id")
        .orderBy(*sort_keys)
        .limit(most_rows)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= most_bytes)
    )
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy(), steps)


def score_quality(
    docs: DataFrame, model: Network, score_col: str = "score"
) -> DataFrame:
    """Add each row's probability of being high quality, based only on its full ``text``.

    A null text is scored as an empty string. All rows, including duplicates, and all columns are
    preserved, except that an existing ``score_col`` column is replaced. No shuffle is needed.
    """
    return with_computed_columns(
        docs,
        [sanitize_text()],
        lambda texts: [model.probabilities(texts).round(9)],
        f"{score_col} double",
    )


def drop_low_quality_documents(
    docs: DataFrame, model: Network, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all their columns."""
    score_col = "score".ljust(max(map(len, docs.columns)) + 1, "_")
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
