"""Crash involvement and severity by vehicle and driver attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    percentile,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from roadledger.functions.measures import (
    has_plausible_model_year,
    is_casualty,
    is_harmful,
    totals,
)
from roadledger.functions.text import tidy
from roadledger.operators.columns import with_column_no_inline
from roadledger.operators.crashes import (
    CRASH_KEYS,
    drop_null_collision_ids,
    aggregate_crash_reports,
)
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.skew import salted_join
from roadledger.session import get_shuffle_partitions

# Crashes with more vehicle types than this generate their pairs in square tiles of this size.
TYPES_PER_TILE = 256

# Regexes that identify the damaged part, and the collision manner implied by each pair of parts.
DAMAGE_PATTERNS = {"front": "front", "rear": "rear|back", "side": r"\bside\b"}
COLLISION_MANNERS = {
    ("front", "front"): "head-on",
    ("front", "rear"): "rear-end",
    ("front", "side"): "angle",
    ("rear", "rear"): "reversing",
    ("rear", "side"): "reversing",
    ("side", "side"): "sideswipe",
}

AGE_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9}


def filter_typed_vehicles(vehicles: DataFrame) -> DataFrame:
    """Normalize the vehicle type and drop rows with a null collision ID or type."""
    normalized = with_column_no_inline(
        drop_null_collision_ids(vehicles), "vhc_type", tidy("vhc_type")
    )
    return normalized.filter(isnotnull("vhc_type"))


def vulnerable_road_user_conditions() -> dict[str, Column]:
    """Return the pedestrian and bicyclist conditions, keyed by output column name."""
    person_type = col("person_type")
    return {
        "pedestrians": person_type == "Pedestrian",
        "bicyclists": person_type == "Bicyclist",
    }


def count_vehicle_type_pairs(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Count total crashes and crashes with casualties for each co-occurring vehicle type pair.

    To avoid a self-join on vehicles, each crash is reduced to its set of types and identical sets
    are merged, so each set emits every output pair once. A placeholder ID can have thousands of
    types, so its pairs are split into tiles and distributed across tasks to avoid skew.
    """
    casualty_crashes = (
        drop_null_collision_ids(crashes)
        .filter(is_harmful())
        .select(*CRASH_KEYS)
        .distinct()
    )
    type_sets = (
        filter_typed_vehicles(vehicles)
        .groupBy("collision_id", "vhc_type")
        .agg((F.min("unique_id") != F.max("unique_id")).alias("several"))
        .groupBy("collision_id")
        .agg(sort_array(collect_list(struct("vhc_type", "several"))).alias("mix"))
        .join(casualty_crashes.withColumn("harmful", lit(True)), "collision_id", "left")
        .groupBy("mix")
        .agg(count("*").alias("crash_count"), count("harmful").alias("injury_crashes"))
    )

    def explode_tile_offsets(start: Column) -> Column:
        return explode(sequence(start, size("mix"), lit(TYPES_PER_TILE)))

    tiles = (
        type_sets.withColumn("row", explode_tile_offsets(lit(1)))
        .withColumn("column", explode_tile_offsets(col("row")))
        .select(
            F.slice("mix", "row", TYPES_PER_TILE).alias("a"),
            F.slice("mix", "column", TYPES_PER_TILE).alias("b"),
            "crash_count",
            "injury_crashes",
        )
        .repartition(get_shuffle_partitions(vehicles.sparkSession), "a", "b")
    )
    type_a = col("a.vhc_type")
    type_b = col("b.vhc_type")
    return (
        tiles.withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .filter((type_a < type_b) | ((type_a == type_b) & col("a.several")))
        .groupBy(type_a.alias("type_a"), type_b.alias("type_b"))
        .agg(*totals("crash_count", "injury_crashes"))
    )


def compute_injury_rates_by_manner(
    vehicles: DataFrame, crashes: DataFrame
) -> DataFrame:
    """Compute the share of two-vehicle crashes with casualties by year and collision manner.

    Reports do not record the manner, so it is inferred from the two vehicles' damage locations.
    """
    part_codes = {name: index for index, name in enumerate(DAMAGE_PATTERNS)}
    damage = lower("vhc_dmg")
    part_cases = (
        when(damage.rlike(pattern), part_codes[name])
        for name, pattern in DAMAGE_PATTERNS.items()
    )
    part_pair = when(count("part") == 2, array(F.min("part"), F.max("part")))
    manner_cases = (
        when(part_pair == lit([part_codes[a], part_codes[b]]), name)
        for (a, b), name in COLLISION_MANNERS.items()
    )
    return (
        drop_null_collision_ids(vehicles)
        .groupBy("collision_id", "unique_id")
        .agg(F.min(coalesce(*part_cases)).alias("part"))
        .groupBy("collision_id")
        .agg(
            count("*").alias("vehicles"),
            coalesce(*manner_cases, lit("unknown")).alias("manner"),
        )
        .filter(col("vehicles") == 2)
        .join(aggregate_crash_reports(crashes), "collision_id")
        .groupBy(F.year("crash_date").alias("year"), "manner")
        .agg(
            count("*").alias("crash_count"),
            count_if(is_harmful()).alias("harmful_crashes"),
        )
        .withColumn("harm_rate", col("harmful_crashes") / col("crash_count"))
    )


def count_vulnerable_casualties(vehicles: DataFrame, persons: DataFrame) -> DataFrame:
    """Count pedestrian and cyclist casualties in crashes involving each vehicle type."""
    casualties = drop_null_collision_ids(persons).filter(is_casualty())
    casualties = casualties.filter(
        greatest(*vulnerable_road_user_conditions().values())
    )
    casualty_counts = count_distinct_ids(
        casualties, CRASH_KEYS, "unique_id", vulnerable_road_user_conditions()
    )
    rate = 1000 * (col("pedestrians") + col("bicyclists")) / col("crash_count")
    return (
        filter_typed_vehicles(vehicles)
        .select("collision_id", "vhc_type")
        .distinct()
        .join(casualty_counts, "collision_id", "left")
        .groupBy("vhc_type")
        .agg(count("*").alias("crash_count"), *totals("pedestrians", "bicyclists"))
        .withColumn("per_1000_crashes", rate)
    )


def compute_severity_by_license(vehicles: DataFrame, crashes: DataFrame) -> DataFrame:
    """Count injury and fatal crashes, with their combined rate, by driver license status and sex."""
    group_keys = ["dr_lic_status", "dr_sex"]
    severity = when(col("killed") > 0, "fatal").when(col("injured") > 0, "injury")
    crash_severities = aggregate_crash_reports(crashes).select(
        *CRASH_KEYS, severity.alias("severity")
    )
    drivers = drop_null_collision_ids(vehicles).select(
        "unique_id", *CRASH_KEYS, *group_keys
    )
    unpivoted_ids = salted_join(drivers, crash_severities, CRASH_KEYS).unpivot(
        [*group_keys, "severity"], ["unique_id", "collision_id"], "id_column", "id"
    )
    is_collision_id = col("id_column") == "collision_id"
    count_conditions = {
        "drivers": ~is_collision_id,
        "crash_count": is_collision_id,
        "injury_crashes": is_collision_id & (col("severity") == "injury"),
        "fatal_crashes": is_collision_id & (col("severity") == "fatal"),
    }
    harm_rate = (col("injury_crashes") + col("fatal_crashes")) / col("crash_count")
    return count_distinct_ids(
        unpivoted_ids, group_keys, "id", count_conditions
    ).withColumn("harm_rate", harm_rate)


def compute_age_distribution(vehicles: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of vehicle age by crash year and vehicle type.

    Ages are integers, so the percentiles are computed from a small histogram per group.
    """
    year = F.year("crash_date")
    age = greatest(year - col("vhc_year"), lit(0))
    return (
        vehicles.filter(has_plausible_model_year())
        .groupBy(
            year.alias("year"), tidy("vhc_type").alias("vhc_type"), age.alias("age")
        )
        .count()
        .groupBy("year", "vhc_type")
        .agg(
            F.sum("count").alias("vehicle_count"),
            (F.sum(col("age") * col("count")) / F.sum("count")).alias("mean_age"),
            *(
                percentile("age", quantile, col("count")).alias(name)
                for name, quantile in AGE_PERCENTILES.items()
            ),
        )
    )
