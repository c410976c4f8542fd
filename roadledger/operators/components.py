"""Connected components using randomized contraction.

In each iteration, every node merges into the lowest-ranked node reachable within a task, and the
edges are rewritten to connect the merged nodes. Ranks are randomized each time, so the graph
shrinks by a constant factor per iteration even if it is one long path (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020). Edges are range-partitioned by node id, which in
practice resolves nearly all of a graph in the first iteration.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, min_by

from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.sources.scratch import materialize, materialize_with_metrics, release

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
BATCHES_PER_CHUNK = 256

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges`` (two non-null bigint columns).

    Each component is identified by the id of an arbitrary member node.
    """
    edges = materialize(edges.toDF("one", "other"))
    mappings = []
    for seed in itertools.count():
        mapping, metrics = materialize_with_metrics(
            _merge_nodes(edges, seed), disputed=count_if("disputed")
        )
        if not metrics["disputed"]:
            break
        mappings.append(mapping)
        stale_df = edges
        edges = materialize(_contract_edges(edges, mapping.drop("disputed")))
        release(stale_df)
    release(edges)

    components = mapping
    for mapping in reversed(mappings):
        stale_df = components
        next_mapping = components.drop("disputed").toDF("component", "merged_into")
        component = coalesce("merged_into", "component").alias("component")
        joined_df = salted_join(mapping, next_mapping, ["component"], "left")
        components = materialize(joined_df.select("node", component))
        release(stale_df, mapping)
    return components.drop("disputed")


def _merge_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked root, flagging nodes with conflicting local roots."""
    symmetric_edges = edges.union(edges.select("other", "one"))
    return (
        symmetric_edges.repartitionByRange("one", "other")
        .sortWithinPartitions("one", "other")
        .mapInArrow(_make_root_finder(seed), "node bigint, root bigint, rank bigint")
        .groupBy("node")
        .agg(
            min_by("root", "rank").alias("component"),
            (F.min("rank") != F.max("rank")).alias("disputed"),
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    hot_nodes = find_hot_keys(edges, ["one"], ["other"])
    for endpoint in ("one", "other"):
        edges = salted_join(
            edges,
            mapping.toDF(endpoint, f"{endpoint}_merged"),
            [endpoint],
            hot=hot_nodes,
        )
    endpoints = ("one_merged", "other_merged")
    return (
        edges.select(
            least(*endpoints).alias("one"), greatest(*endpoints).alias("other")
        )
        .filter(col("one") != col("other"))
        .distinct()
    )


def _make_root_finder(seed: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that runs union-find on each chunk of a partition."""
    # Multiplying by an odd number, with overflow, permutes the 64-bit ids.
    multiplier = random.Random(seed).getrandbits(63) | 1

    def find_roots(batches: Batches) -> Batches:
        while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ranks, first_idx, inverse = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            root = np.arange(len(ranks))
            src, dst = np.split(inverse, 2)
            while (src != dst).any():
                np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
                while (root != root[root]).any():
                    root = root[root]
                src, dst = root[src], root[dst]
            yield pa.record_batch(
                {"node": nodes, "root": nodes[root], "rank": ranks[root]}
            )

    return find_roots
