"""Tests that skew-aware operators return the same rows as their standard Spark equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lag,
    lead,
    spark_partition_id,
    when,
)

from roadledger.operators.components import connected_components
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.ranking import top_n_per_group
from roadledger.operators.sequences import SEGMENT, Sequences
from roadledger.operators.series import fill_gaps, assign_run_ids
from roadledger.operators.skew import (
    HotKeys,
    find_hot_keys,
    join_aggregate,
    salted_join,
    two_sided_salted_join,
)
from roadledger.session import create_small_dataframe, temporary_settings
from tests.support.results import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, with a third on key 0 and about ten on each other key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 2000 + 1)
    return spark.range(30_000, numPartitions=6).select(key.alias("key"), "id")


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert collect_sorted_rows(
        skewed.filter(hot_keys.include(["key"])).select("key").distinct()
    ) == [(0,)]
    assert (
        find_hot_keys(skewed, ["id"])
        == find_hot_keys(skewed.limit(0), ["key"])
        == HotKeys({})
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    "keys", [[0, 0, 1, None], [1, 2]], ids=["hot matched", "hot unmatched"]
)
def test_salted_join_matches_standard_join(spark, skewed, how, keys):
    right_df = create_small_dataframe(
        spark, [(key, "x") for key in keys], "key bigint, tag string"
    )
    expected_df = skewed.join(right_df, "key", how)
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how), collect_sorted_rows(expected_df)
    )


def test_two_sided_salted_join_returns_each_match_once(spark, small_hot_keys):
    left_df = spark.range(300).selectExpr("greatest(id, 200) AS key", "id AS a")
    right_df = spark.range(100, 400).selectExpr(
        "least(greatest(id, 200), 290) AS key", "id AS b"
    )
    hot_keys = (find_hot_keys(df, ["key"]) for df in (left_df, right_df))
    expected_df = left_df.join(right_df, "key")
    assert_same_rows(
        two_sided_salted_join(left_df, right_df, ["key"], *hot_keys),
        collect_sorted_rows(expected_df),
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="equal types"):
        salted_join(skewed, create_small_dataframe(spark, [(0,)], "key int"), ["key"])


def test_salted_join_reduces_partition_skew(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()

    def get_max_partition_size(df):
        return max(
            size for _, size in df.groupBy(spark_partition_id()).count().collect()
        )

    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert get_max_partition_size(skewed.join(key_counts_df, "key")) > 10_000
        assert (
            get_max_partition_size(salted_join(skewed, key_counts_df, ["key"])) < 6_000
        )


def test_sequences_match_standard_window_functions(skewed):
    sequences = Sequences(["key"], ["id"])
    segmented_df = sequences.cut(skewed, find_hot_keys(skewed, ["key"]))
    assert (
        segmented_df.groupBy("key", SEGMENT).count().agg(F.max("count")).first()[0]
        < 3_000
    )

    # Filter out entire segments to check that values carry across the resulting gaps.
    row_filter = ~col("id").between(5_000, 20_000)
    result_df = sequences.with_next(
        sequences.with_previous(segmented_df.filter(row_filter), "id", "lag"),
        "id",
        "lead",
    )
    result_df = sequences.with_running_sum(result_df, col("id"), "so_far")
    result_df = sequences.with_group_sum(result_df, col("id"), "whole")

    window = Window.partitionBy("key").orderBy("id")
    expected_df = skewed.filter(row_filter).select(
        "*",
        *(window_func("id").over(window) for window_func in (lag, lead, F.sum)),
        F.sum("id").over(Window.partitionBy("key")),
    )
    assert_same_rows(result_df.drop(SEGMENT), collect_sorted_rows(expected_df))


def test_distinct_id_counts_are_exact_across_bigint_range(spark):
    ids = [0, 0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    df = create_small_dataframe(
        spark, [*(("a", id_) for id_ in ids), (None, None)], "key string, id bigint"
    )
    counts_df = count_distinct_ids(
        df,
        ["key"],
        "id",
        {"all": True, "negative": col("id") < 0},
        {"rows": count("*")},
    )
    assert collect_sorted_rows(counts_df) == [("a", 8, 4, 10), (None, 0, 0, 1)]


def test_connected_components_handles_long_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(3)
    node_ids = iter(rng.sample(range(-(2**61), 2**61), 4_000))
    node_groups = [
        [next(node_ids) for _ in range(size)]
        for size in (1_500, 1_500, 1, 2, *[7] * 100)
    ]
    edges = [(node_groups[0][0], leaf) for leaf in node_groups[0]]
    for chain in node_groups[1:]:
        edges += zip(chain, [chain[0], *chain])
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        components_df = connected_components(
            create_small_dataframe(spark, edges * 2, "a bigint, b bigint")
        )
        members = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(
        map(sorted, node_groups)
    )
    assert all(component in nodes for component, nodes in members)


def test_fills_leading_interior_and_trailing_gaps(spark):
    counts_df = create_small_dataframe(
        spark, [(None, 1, 5), (None, 3, 7), ("a", 4, 1)], "k string, t int, n int"
    )
    filled_rows = collect_sorted_rows(fill_gaps(counts_df, ["k"], "t", range(5)))
    assert [n for _, _, n in filled_rows] == [0, 0, 0, 0, 1, 0, 5, 0, 7, 0]


def test_nested_interval_does_not_split_run(spark):
    intervals = [("k", 0, 100), ("k", 5, 6), ("k", 110, 110), ("k", 121, 130)]
    runs_df = assign_run_ids(
        create_small_dataframe(spark, intervals, "k string, first int, last int"),
        ["k"],
        10,
    )
    assert collect_sorted_rows(runs_df, "first", "run") == [
        (0, 0),
        (5, 0),
        (110, 0),
        (121, 1),
    ]


def test_top_n_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 3))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_join_aggregate_uses_aqe_skew_join_for_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    key_counts_df = df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporary_settings(spark, NO_BROADCAST_OR_COALESCE_CONF | skew_join_conf):
        joined_df = join_aggregate(df, key_counts_df, "key")
        assert_same_rows(joined_df, collect_sorted_rows(df.join(key_counts_df, "key")))
        assert "skew=true" in get_physical_plan(joined_df)
