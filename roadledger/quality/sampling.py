"""Sampling of crash reports for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, struct, xxhash64, year

from roadledger.functions.text import tidy
from roadledger.operators.crashes import drop_null_collision_ids
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.ranking import top_n_per_group


def stratified_sample(
    crashes: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` crashes per year and borough.

    Crashes are ranked by a hash of their ID, so duplicates do not affect selection probability
    and the same ``seed`` gives the same sample on any cluster. Use the sampling ``weight`` to
    extrapolate findings to the population.
    """
    stratum = struct(year("crash_date").alias("year"), tidy("borough").alias("borough"))
    population = drop_null_collision_ids(crashes).select(
        stratum.alias("stratum"), "collision_id"
    )
    stratum_sizes = count_distinct_ids(
        population, ["stratum"], "collision_id", {"stratum_size": True}
    )
    sort_hash = xxhash64(lit(seed), "stratum", "collision_id")
    return (
        top_n_per_group(
            population.distinct(), ["stratum"], [sort_hash, "collision_id"], sample_size
        )
        .join(stratum_sizes, "stratum")
        .select(
            "stratum.*",
            col("place").alias("draw"),
            "collision_id",
            "stratum_size",
            (col("stratum_size") / least("stratum_size", lit(sample_size))).alias(
                "weight"
            ),
        )
    )
