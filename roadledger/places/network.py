"""Graph analyses with streets as nodes and intersections with crashes as edges."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    size,
    sort_array,
)

from roadledger.functions.measures import casualty_count, total
from roadledger.functions.text import tidy
from roadledger.operators.crashes import INTERSECTION_KEYS, filter_intersection_crashes
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.session import create_small_dataframe
from roadledger.sources.scratch import materialize, materialize_with_metrics, release

DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 4

PICK_SCHEMA = (
    "pick int, street string, added_casualties bigint,"
    " covered_casualties bigint, covered_share double"
)


def compute_street_pagerank(crashes: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each street's PageRank, weighting edges by the intersection's crash count."""
    edges = materialize(
        filter_intersection_crashes(crashes)
        .groupBy(*INTERSECTION_KEYS)
        .agg(count("*").alias("weight"))
        .selectExpr(
            "stack(2, street_a, street_b, street_b, street_a) AS (street, source)",
            "weight",
        )
    )
    hot_keys = find_hot_keys(edges, ["source"])
    # Edges are symmetric, so degrees can be aggregated along with the scores, avoiding a join.
    degree_aggs = [count("*").alias("neighbours"), F.sum("weight").alias("crash_count")]
    streets, metrics = materialize_with_metrics(
        edges.groupBy("street").agg(*degree_aggs), count=count("*")
    )
    uniform_score = 1 / max(metrics["count"], 1)

    ranks = streets.withColumn("score", lit(uniform_score))
    score = (1 - DAMPING) * uniform_score + DAMPING * F.sum(
        col("per_crash") * col("weight")
    )
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
            release(streets)
            streets = ranks
        source_scores = ranks.selectExpr(
            "street AS source", "score / crash_count AS per_crash"
        )
        contributions = salted_join(edges, source_scores, ["source"], hot=hot_keys)
        ranks = contributions.groupBy("street").agg(*degree_aggs, score.alias("score"))
    return ranks


def select_max_coverage_streets(
    crashes: DataFrame, num_streets: int = 15, shortlist: int = 100
) -> DataFrame:
    """Greedily select up to ``num_streets`` streets, each adding the most uncovered casualties.

    ``shortlist`` is the number of candidates per pass. It affects only the number of passes, not
    the result.
    """
    streets = array_compact(array(tidy("on_street_name"), tidy("cross_street_name")))
    locations, metrics = materialize_with_metrics(
        crashes.filter(casualty_count() > 0)
        .groupBy(sort_array(array_distinct(streets)).alias("streets"))
        .agg(F.sum(casualty_count()).alias("casualties")),
        casualties=total("casualties"),
    )
    selected: dict[str, int] = {}
    while len(selected) < num_streets:
        picks = dict(
            islice(
                _iter_greedy_picks(locations, list(selected), shortlist),
                num_streets - len(selected),
            )
        )
        if not picks:
            break
        selected |= picks
    cumulative_coverage = zip(selected.items(), accumulate(selected.values()))
    rows = [
        (pick, street, gain, covered, covered / metrics["casualties"])
        for pick, ((street, gain), covered) in enumerate(cumulative_coverage, start=1)
    ]
    return create_small_dataframe(crashes.sparkSession, rows, PICK_SCHEMA)


def _iter_greedy_picks(
    locations: DataFrame, selected: Collection[str], shortlist: int
) -> Iterator[tuple[str, int]]:
    """Yield the next streets and their marginal gains from the top ``shortlist`` candidates.

    Selecting a street can only lower the gains of others, so the initial gain of the best excluded
    street is an upper bound for all excluded streets. The best candidate is the global best as
    long as it outranks that street; iteration stops once it does not.
    """
    uncovered = locations.filter(
        ~exists("streets", lambda street: street.isin(*selected))
    )
    top_streets = (
        uncovered.select(explode("streets").alias("street"), "casualties")
        .groupBy("street")
        .agg(F.sum("casualties").alias("gain"))
        .orderBy(desc("gain"), "street")
        .take(shortlist + 1)
    )
    gains = dict(top_streets[:shortlist])
    best_excluded = top_streets[shortlist:]

    def is_candidate(street: Column) -> Column:
        return street.isin(*gains)

    # Safe to collect: there is at most one row per pair of candidate streets.
    intersections = uncovered.filter(
        (size("streets") == 2) & forall("streets", is_candidate)
    )
    overlaps = {
        frozenset(row.streets): row.casualties for row in intersections.collect()
    }
    while gains:
        best_street, gain = min(
            [*gains.items(), *best_excluded], key=lambda item: (-item[1], item[0])
        )
        if best_street not in gains or gain == 0:
            return
        yield best_street, gains.pop(best_street)
        for street in gains:
            gains[street] -= overlaps.get(frozenset((best_street, street)), 0)
