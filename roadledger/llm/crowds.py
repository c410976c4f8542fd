"""Exact similarity join over dense clusters, to find the remaining edges between their groups.

Positional prefix filtering (Xiao, Wang, Lin and Yu, 2008) first prunes documents that cannot match
a document in another group. In a cluster of true duplicates, that is all of them. The rest are
compared in *tiles* of bounded size. Candidate pairs never leave a task: each tile emits only the
edges needed to connect its groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.functions.measures import total
from roadledger.llm.ragged import flat_values, concat_ranges
from roadledger.llm.shingles import JaccardThreshold
from roadledger.operators.skew import join_aggregate
from roadledger.sources.scratch import materialize

# A tile pairs two stripes (hash buckets) of a cluster. Stripe size grows with the square root of
# the cluster size, keeping the tile count linear, until it reaches the document or shingle limit.
FEWEST_STRIPE_DOCUMENTS = 32
STRIPE_DOCUMENTS = 4096
STRIPE_SHINGLES = 1 << 19


def find_cross_group_edges(
    shingle_sets: DataFrame, members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return enough ``(doc_id, other)`` edges to connect every pair of similar members.

    ``shingle_sets`` holds each document's ``shingles``. ``members`` holds its cluster's ``centre``
    and the ``group`` it is already connected to.
    """
    candidates = materialize(
        _find_candidates(shingle_sets.join(members, "doc_id"), threshold)
    )
    return (
        shingle_sets.join(_assign_tiles(candidates), "doc_id")
        .select(explode("tiles").alias("tile"), "doc_id", "group", "shingles")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_tile_edges(tile, threshold),
            "doc_id bigint, other bigint",
        )
    )


def _find_candidates(shingle_sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return candidates keyed so that similar documents from different groups share a ``centre``.

    With shingles sorted from rare to common, the overlap of two sets is at most the number either
    has remaining (``left``) at their first shared shingle. Only each set's rarest shingles matter.
    """
    size, remaining = col("size"), col("left")
    postings = shingle_sets.withColumn(
        "size", F.size("shingles").cast("bigint")
    ).select("doc_id", "centre", "group", "size", explode("shingles").alias("shingle"))
    shared_shingles = postings.groupBy("shingle").count().filter(col("count") > 1)
    by_frequency_desc = Window.partitionBy("doc_id").orderBy(desc("count"), "shingle")
    prefixes = materialize(
        join_aggregate(postings, shared_shingles, "shingle")
        .withColumn("left", row_number().over(by_frequency_desc).cast("bigint"))
        .filter(threshold.reached(remaining, size, remaining))
        .drop("count")
    )
    min_sizes = prefixes.groupBy("shingle").agg(F.min(size).alias("smallest"))
    can_match = threshold.reached(remaining, size, col("smallest"))
    viable = materialize(
        join_aggregate(prefixes, min_sizes, "shingle").filter(can_match)
    )
    shingle_stats = viable.groupBy("shingle").agg(
        max_by("centre", struct(remaining / size, "centre")).alias("centre"),
        (F.min("group") < F.max("group")).alias("is_contested"),
    )
    return (
        join_aggregate(
            viable.drop("centre"), shingle_stats.filter("is_contested"), "shingle"
        )
        .select("centre", "doc_id", "group", "size")
        .distinct()
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign ``tiles`` to each candidate, never pairing two stripes of the centre's own group."""
    is_other_group = col("group") != col("centre")
    other_stripes = col("guests")
    centre_stripes = col("hosts")

    def count_stripes(condition: Column) -> Column:
        n_docs = count_if(condition)
        n_shingles = total(when(condition, col("size")))
        lower_bounds = (n_docs / STRIPE_DOCUMENTS, n_shingles / STRIPE_SHINGLES)
        return ceil(greatest(sqrt(n_docs / FEWEST_STRIPE_DOCUMENTS), *lower_bounds))

    stripe_counts = candidates.groupBy("centre").agg(
        count_stripes(is_other_group).alias("guests"),
        count_stripes(~is_other_group).alias("hosts"),
    )
    doc_hash = xxhash64("doc_id")
    stripe = when(is_other_group, pmod(doc_hash, other_stripes)).otherwise(
        other_stripes + pmod(doc_hash, centre_stripes)
    )
    peers = sequence(
        lit(0),
        when(is_other_group, other_stripes + centre_stripes).otherwise(other_stripes)
        - 1,
    )
    # Tiles also compare within each stripe, so pair a stripe with itself only if it is the only one.
    peers = when(
        other_stripes + centre_stripes > 1, array_remove(peers, stripe)
    ).otherwise(peers)
    tiles = transform(
        peers, lambda peer: xxhash64("centre", sort_array(array(stripe, peer)))
    )
    with_counts = join_aggregate(candidates, stripe_counts, "centre")
    return with_counts.select("doc_id", "group", tiles.alias("tiles"))


def _find_tile_edges(tile: pa.Table, threshold: JaccardThreshold) -> pa.Table:
    """Return the edges between similar documents needed to connect a tile's groups.

    Sets are compared by their symmetric difference from the tile's majority shingles, which is
    usually small.
    """
    ids = tile["doc_id"].to_numpy()
    groups = tile["group"].to_numpy().copy()
    shingles, bounds = flat_values(tile["shingles"].combine_chunks())
    distinct, counts = np.unique(shingles, return_counts=True)
    majority = distinct[2 * counts > len(ids)]
    diffs = [
        np.setxor1d(row, majority, True) for row in np.split(shingles, bounds[1:-1])
    ]
    sizes = np.diff(bounds)
    diff_sizes = np.array(list(map(len, diffs)))
    all_diffs = np.concatenate(diffs)
    postings = np.repeat(np.arange(len(ids)), diff_sizes)[np.argsort(all_diffs)]
    all_diffs.sort()

    edges = []
    for doc, diff in enumerate(diffs):
        start = np.searchsorted(all_diffs, diff)
        stop = np.searchsorted(all_diffs, diff, side="right")
        diff_overlap = np.bincount(
            postings[concat_ranges(start, stop - start)], minlength=len(ids)
        )
        overlap = (sizes[doc] + sizes - len(diff) - diff_sizes) // 2 + diff_overlap
        is_new_match = threshold.reached(overlap, sizes[doc], sizes) & (
            groups != groups[doc]
        )
        if is_new_match.any():
            matched_groups, first_idx = np.unique(
                groups[is_new_match], return_index=True
            )
            edges += [(ids[doc], other) for other in ids[is_new_match][first_idx]]
            groups[np.isin(groups, matched_groups)] = groups[doc]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["doc_id", "other"]
    )
