"""Clustering of crashes into typical scenarios using latent class analysis.

A scenario is a latent class within which the features below are independent, so scenarios capture
circumstances that tend to co-occur. The model needs only the crash count for each feature
combination. Contributing factors are free text and every distinct value is retained; the other
features have at most 2,304 combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    greatest,
    lit,
    lower,
    map_from_arrays,
    some,
    sort_array,
    struct,
    when,
)

from roadledger.functions.clock import is_weekend, part_of_day
from roadledger.functions.measures import is_harmful
from roadledger.functions.text import (
    FACTOR_COLUMNS,
    VEHICLE_TYPE_COLUMNS,
    listed_vehicle_count,
    named_factor,
    tidy,
)
from roadledger.models.latent_classes import assign_latent_classes
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.skew import salted_join
from roadledger.session import create_small_dataframe
from roadledger.sources.scratch import materialize, materialize_with_metrics
from roadledger.sources.tables import Records

FEATURES = (
    "time",
    "day",
    "site",
    "vehicles",
    "vehicle_class",
    "factor",
    "people",
    "outcome",
)
FIXED_CARDINALITY_FEATURES = tuple(
    feature for feature in FEATURES if feature != "factor"
)
MAX_CHILD_AGE = 14

# Keywords that identify each vehicle class. A crash is assigned the first class that matches.
VEHICLE_CLASSES = {
    "motorcycle": ("motorcyc", "motorbike", "moped", "scooter"),
    "bicycle": ("bike", "bicyc"),
    "truck or bus": ("truck", "bus", "tractor", "dump", "mixer", "flatbed", "engine"),
}

# A scenario is named after the values whose share in it exceeds their overall share by this margin.
MIN_EXCESS_SHARE = 0.1


def assign_scenarios(
    records: Records, num_scenarios: int = 6, seed: int = 0
) -> DataFrame:
    """Return one row per collision id with its features, most likely scenario and ``probability``.

    ``segment`` ranks the scenarios by descending size, and ``scenario`` lists the feature values
    that are overrepresented compared with all crashes.
    """
    value_aggs = {
        feature: sort_array(collect_set(feature))
        for feature in FIXED_CARDINALITY_FEATURES
    }
    features_df, categories = materialize_with_metrics(
        build_crash_features(records), **value_aggs
    )
    if not all(categories.values()):
        default_exprs = ("0 AS segment", "'' AS scenario", "0D AS probability")
        return features_df.selectExpr("collision_id", *default_exprs, *FEATURES)
    cell = lit(0)
    for feature in FIXED_CARDINALITY_FEATURES:
        cell = (
            cell * len(categories[feature])
            + array_position(lit(categories[feature]), col(feature))
            - 1
        )
    features_df = features_df.withColumn("cell", cell.cast("int"))

    join_keys = ["factor", "cell"]
    counts = materialize(features_df.groupBy(*FEATURES, "cell").count())
    cardinalities = [len(categories[feature]) for feature in FIXED_CARDINALITY_FEATURES]
    classes = materialize(
        assign_latent_classes(counts, cardinalities, num_scenarios, seed).drop("count")
    )
    # Safe to broadcast: the lookup table has one row per scenario.
    scenarios = classes.join(
        broadcast(_build_scenario_names(counts.join(classes, join_keys))), "class"
    )
    return salted_join(features_df, scenarios, join_keys).select(
        "collision_id", "segment", "scenario", "probability", *FEATURES
    )


def build_crash_features(records: Records) -> DataFrame:
    """Build each crash's features from its latest report and its vehicle and person records."""
    site = when(tidy("on_street_name").isNull(), "off street").when(
        tidy("cross_street_name").isNull(), "mid-block"
    )
    report = struct(
        "crash_date",
        part_of_day().alias("time"),
        when(is_weekend(), "weekend").otherwise("weekday").alias("day"),
        site.otherwise("intersection").alias("site"),
        coalesce(*map(named_factor, FACTOR_COLUMNS), lit("none")).alias("factor"),
        when(is_harmful(), "casualties").otherwise("damage only").alias("outcome"),
        listed_vehicle_count().alias("listed"),
        *(_has_vehicle_class(name).alias(f"lists_{name}") for name in VEHICLE_CLASSES),
    )
    crashes = _with_vehicle_types(records.crashes, VEHICLE_TYPE_COLUMNS)
    latest_reports = crashes.groupBy("collision_id").agg(F.max(report).alias("report"))

    class_flags = {name: _has_vehicle_class(name) for name in VEHICLE_CLASSES}
    vehicles = _with_vehicle_types(records.vehicles, ["vhc_type"])
    vehicles = count_distinct_ids(
        vehicles, CRASH_KEYS, "unique_id", {"recorded": True, **class_flags}
    )
    person_flags = {
        "pedestrian": col("person_type") == "Pedestrian",
        "bicyclist": col("person_type") == "Bicyclist",
        "child": col("age").between(0, MAX_CHILD_AGE),
    }
    persons = drop_null_collision_ids(records.persons).groupBy("collision_id")
    persons = persons.agg(
        *(some(flag).alias(name) for name, flag in person_flags.items())
    )

    vehicle_count = greatest("listed", "recorded")
    has_class = {
        name: col(f"lists_{name}") | (col(name) > 0) for name in VEHICLE_CLASSES
    }
    return (
        latest_reports.select("collision_id", "report.*")
        .join(vehicles, "collision_id", "left")
        .join(persons, "collision_id", "left")
        .withColumns(
            {
                "vehicles": when(
                    vehicle_count < 3, vehicle_count.cast("string")
                ).otherwise("3 or more"),
                "vehicle_class": _first_matching_label(has_class, otherwise="light"),
                "people": _first_matching_label(
                    {name: col(name) for name in person_flags}, otherwise="adults"
                ),
            }
        )
        .select("collision_id", *FEATURES)
    )


def _with_vehicle_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return drop_null_collision_ids(df).withColumn(
        "types", lower(concat_ws("/", *columns))
    )


def _has_vehicle_class(name: str) -> Column:
    return greatest(
        *(col("types").contains(keyword) for keyword in VEHICLE_CLASSES[name])
    )


def _first_matching_label(conditions: dict[str, Column], otherwise: str) -> Column:
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(otherwise),
    )


def _build_scenario_names(classified_df: DataFrame) -> DataFrame:
    """Derive each class's ``segment`` and ``scenario`` from its feature combination counts."""
    sizes = dict(classified_df.groupBy("class").sum("count").collect())
    class_size = map_from_arrays(lit(list(sizes)), lit(list(sizes.values())))[
        col("class")
    ]
    overall_share = F.sum("crashes").over(Window.partitionBy("trait")) / sum(
        sizes.values()
    )
    # Safe to collect: fewer than ten values per feature can each exceed 10% of a class.
    overrepresented = (
        classified_df.unpivot(["class", "count"], list(FEATURES), "facet", "value")
        .groupBy("class", concat_ws(": ", "facet", "value").alias("trait"))
        .agg(F.sum("count").alias("crashes"))
        .withColumn("excess", col("crashes") / class_size - overall_share)
        .filter(col("excess") > MIN_EXCESS_SHARE)
        .orderBy(desc("excess"), "trait")
        .collect()
    )
    names = []
    for segment, class_id in enumerate(
        sorted(sizes, key=lambda class_id: (-sizes[class_id], class_id)), 1
    ):
        labels = [row.trait for row in overrepresented if row["class"] == class_id]
        names.append((class_id, segment, ", ".join(labels[:4]) or "like most crashes"))
    return create_small_dataframe(
        classified_df.sparkSession, names, "class int, segment int, scenario string"
    )
