"""Near-duplicate detection with a MinHash LSH forest.

1. Compute each text's signature once. Collapse documents with identical shingle sets into the one
   with the smallest id.
2. Generate candidate pairs from the forest. In a dense bucket, each document is compared only with
   its nearest neighbour across all trees and with the cluster centre, so even a huge group of near
   duplicates costs two comparisons per member.
3. Find the remaining similar pairs in dense buckets with an exact search, so that using longer
   prefixes there does not reduce recall.
4. Verify pairs against their full shingle sets and compute the connected components.

Joins on potentially skewed keys shuffle both sides so adaptive query execution can split hot keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    max_by,
    min_by,
    struct,
)

from roadledger.llm.crowds import find_cross_group_edges
from roadledger.llm.frames import (
    Columns,
    build_id_filter,
    select_keyed_texts,
    map_batches,
    select_columns_like,
)
from roadledger.llm.lsh_forest import LSHForest
from roadledger.llm.ragged import as_lists
from roadledger.llm.shingles import JaccardThreshold, verify_candidate_pairs
from roadledger.operators.components import connected_components
from roadledger.operators.skew import join_aggregate
from roadledger.sources.scratch import materialize, materialize_with_cleanup


def find_near_duplicate_groups(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
    shingle size becomes a single shingle. ``component_id`` is the smallest id in the connected
    component of similar texts, and the document with that id is marked ``kept``.

    A null or blank text has no shingles and forms its own group. Rows with a null id are dropped.
    The ``n_rows`` rows that share an id count as one document, represented by the text with the
    smallest digest. Other columns are ignored, and empty input gives an empty result.
    """
    texts = select_keyed_texts(docs)
    signatures = materialize(_compute_signatures(texts, forest))
    nonempty_df = signatures.filter(col("n_shingles") > 0)
    groups = materialize_with_cleanup(
        lambda: _assign_components(texts, nonempty_df, forest)
    )
    component_id = coalesce("smallest", "doc_id")
    return signatures.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    For duplicate ids, the row whose text sorts first is kept. All rows with a null id are kept.
    """
    duplicates = materialize(
        find_near_duplicate_groups(docs, forest).filter(
            ~col("kept") | (col("n_rows") > 1)
        )
    )
    unique_docs = docs.join(build_id_filter(duplicates), "doc_id", "left_anti")
    duplicate_id_docs = docs.join(
        build_id_filter(duplicates.filter("kept")), "doc_id", "left_semi"
    )
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return select_columns_like(unique_docs.union(deduplicated.select("row.*")), docs)


def _compute_signatures(texts: DataFrame, forest: LSHForest) -> DataFrame:
    def compute_batch_signatures(ids: pa.Array, texts: pa.Array) -> Columns:
        shingles, bounds = forest.resemblance.shingle_sets(texts)
        labels = forest.labels(shingles, bounds)
        label_lists = as_lists(labels.ravel(), np.arange(len(bounds)) * labels.shape[1])
        return ids, _hash_shingle_sets(shingles, bounds), np.diff(bounds), label_lists

    schema = "doc_id bigint, digest binary, n_shingles bigint, labels array<bigint>"
    signature = min_by(struct("digest", "n_shingles", "labels"), "digest")
    return (
        map_batches(texts, compute_batch_signatures, schema)
        .groupBy("doc_id")
        .agg(signature.alias("chosen"), count("*").alias("n_rows"))
        .select("doc_id", "chosen.*", "n_rows")
    )


def _assign_components(
    texts: DataFrame, signatures: DataFrame, forest: LSHForest
) -> DataFrame:
    """Map each ``digest`` to the ``smallest`` document id in its connected component."""
    canonical_ids = materialize(
        signatures.groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    unique_signatures = signatures.join(
        canonical_ids, col("doc_id") == col("node"), "left_semi"
    )
    edges = _find_duplicate_edges(
        texts, materialize(forest.neighbours(unique_signatures)), forest.resemblance
    )
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    assignments = canonical_ids.join(
        join_aggregate(components, min_ids, "component"), "node", "left"
    )
    return assignments.select("digest", coalesce("smallest", "node").alias("smallest"))


def _build_shingle_sets(texts: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    def shingle_batch(ids: pa.Array, texts: pa.Array) -> Columns:
        shingles, bounds = threshold.shingle_sets(texts)
        return (
            ids,
            _hash_shingle_sets(shingles, bounds),
            as_lists(shingles.view(np.int64), bounds),
        )

    shingle_sets = map_batches(
        texts, shingle_batch, "doc_id bigint, digest binary, shingles array<bigint>"
    )
    return shingle_sets.groupBy("doc_id").agg(
        min_by("shingles", "digest").alias("shingles")
    )


def _hash_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, bounds[1:-1])
    ]


def _find_duplicate_edges(
    texts: DataFrame, neighbours: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return enough verified edges to connect any two similar documents that share a bucket."""
    centres = materialize(_find_cluster_centres(neighbours.filter(isnull("other"))))
    pairs = neighbours.filter(isnotnull("other"))
    nearest_neighbour = max_by("other", struct("common", "other")).alias("other")
    candidates = materialize(
        pairs.filter(isnull("crowd"))
        .select(greatest("doc_id", "other"), least("doc_id", "other"))
        .toDF("doc_id", "other")
        .union(
            pairs.filter(isnotnull("crowd")).groupBy("doc_id").agg(nearest_neighbour)
        )
        .union(centres)
        .distinct()
    )
    candidate_ids = candidates.select(
        explode(array("doc_id", "other")).alias("doc_id")
    ).distinct()
    shingle_sets = materialize(
        _build_shingle_sets(
            texts.join(build_id_filter(candidate_ids), "doc_id", "left_semi"), threshold
        )
    )
    edges = materialize(verify_candidate_pairs(candidates, shingle_sets, threshold))

    assignments = centres.join(
        edges.withColumn("group", col("other")), ["doc_id", "other"], "left"
    )
    members = assignments.select("doc_id", "other", coalesce("group", "doc_id"))
    members = members.toDF("doc_id", "centre", "group")
    return edges.union(find_cross_group_edges(shingle_sets, members, threshold))


def _find_cluster_centres(members: DataFrame) -> DataFrame:
    """For each document, return the most representative member of its dense buckets as ``other``.

    This centre is the member with the greatest total region depth across all trees. It matches the
    majority at every level, as an original document does among its edited copies.
    """
    weight = F.sum("depth").over(Window.partitionBy("doc_id"))
    weighted_members = members.select("crowd", "doc_id", weight.alias("weight"))
    centres = (
        weighted_members.groupBy("crowd")
        .agg(
            F.max(struct("weight", "doc_id")).alias("centre"), count("*").alias("size")
        )
        .filter(col("size") > 1)
    )
    joined = join_aggregate(weighted_members, centres, "crowd")
    return joined.groupBy("doc_id").agg(F.max("centre")["doc_id"].alias("other"))
