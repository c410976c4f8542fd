"""Contributing factor analysis across all four vehicles in a crash report."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_get,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    year,
)

from roadledger.functions.measures import is_harmful, total, totals
from roadledger.functions.text import (
    FACTOR_COLUMNS,
    VEHICLE_TYPE_COLUMNS,
    named_factor,
    tidy,
)
from roadledger.operators.ranking import top_n_per_group
from roadledger.sources.scratch import materialize_with_metrics


def rank_top_factors(crashes: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the most frequent factors per borough and year, counting each once per report."""
    group_key = struct(
        tidy("borough").alias("borough"), year("crash_date").alias("year")
    )
    keyed_crashes = crashes.withColumn("group", group_key)
    distinct_factors = array_distinct(array(*map(named_factor, FACTOR_COLUMNS)))
    factor_counts = (
        keyed_crashes.select(
            "group", "injured", explode(distinct_factors).alias("factor")
        )
        .filter(isnotnull("factor"))
        .groupBy("group", "factor")
        .agg(count("*").alias("crash_count"), *totals("injured"))
    )
    share = col("crash_count") / col("count")
    return (
        top_n_per_group(
            factor_counts, ["group"], [desc("crash_count"), "factor"], top_n
        )
        .join(keyed_crashes.groupBy("group").count(), "group")
        .select(
            "group.*", "place", "factor", "crash_count", "injured", share.alias("share")
        )
    )


def mine_casualty_itemsets(
    crashes: DataFrame, min_support: Fraction = Fraction(1, 1000), min_count: int = 5
) -> DataFrame:
    """Mine frequent itemsets of vehicle types and factors, with casualty confidence and lift.

    A report has at most eight items, so its subsets can be enumerated directly, which takes fewer
    passes than a level-wise (Apriori) search. Identical baskets are merged first, and infrequent
    items are pruned because no frequent itemset can contain them.
    """
    items = [
        *(concat(lit("type="), tidy(name)) for name in VEHICLE_TYPE_COLUMNS),
        *(concat(lit("factor="), named_factor(name)) for name in FACTOR_COLUMNS),
    ]
    baskets, metrics = materialize_with_metrics(
        crashes.groupBy(sort_array(array_distinct(array(*items))).alias("items")).agg(
            count("*").alias("support"), count_if(is_harmful()).alias("harmful")
        ),
        rows=total("support"),
        harmful_share=try_divide(F.sum("harmful"), F.sum("support")),
    )
    is_frequent = col("support") >= max(
        min_count, math.ceil(metrics["rows"] * min_support)
    )

    # Safe to collect: at most 8 / min_support items can be frequent.
    frequent_items_df = _merged(baskets, explode("items")).filter(
        is_frequent & isnotnull("items")
    )
    frequent_items = [row["items"] for row in frequent_items_df.collect()]
    pruned_baskets = _merged(
        baskets, F.filter("items", lambda item: item.isin(frequent_items))
    )

    subset_masks = pruned_baskets.filter(size("items") > 0).withColumn(
        "choice", explode(expr("sequence(1, shiftleft(1, size(items)) - 1)"))
    )
    subset_items = F.filter("items", lambda _, index: bit_get("choice", index) == 1)
    confidence = col("harmful") / col("support")
    return (
        _merged(subset_masks, subset_items)
        .filter(is_frequent)
        .select(
            array_join("items", " & ").alias("item_set"),
            "support",
            "harmful",
            confidence.alias("confidence"),
            try_divide(confidence, lit(metrics["harmful_share"])).alias("lift"),
        )
    )


def _merged(baskets: DataFrame, items: Column) -> DataFrame:
    """Regroup baskets by the ``items`` expression and sum their counts."""
    return (
        baskets.withColumn("items", items)
        .groupBy("items")
        .agg(*totals("support", "harmful"))
    )
