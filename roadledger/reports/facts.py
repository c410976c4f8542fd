"""Denormalized fact table with one row per crash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    posexplode_outer,
    sort_array,
    when,
)

from roadledger.functions.measures import known_age, zero_if_null
from roadledger.functions.text import tidy
from roadledger.operators.crashes import (
    CRASH_KEYS,
    drop_null_collision_ids,
    aggregate_crash_reports,
)
from roadledger.operators.id_counts import (
    count_set_bits,
    count_distinct_ids,
    id_bitmask,
    id_word,
)
from roadledger.reports.vehicles import vulnerable_road_user_conditions
from roadledger.sources.tables import Records


def crash_facts(records: Records) -> DataFrame:
    """Build one row per crash with casualties and a summary of distinct vehicles and persons.

    Each table is scanned once and pre-aggregated to one row per crash. The joins are therefore
    one-to-one and need no extra shuffle, and a placeholder ID causes no join skew.
    """
    person_conditions = {"person_count": True, **vulnerable_road_user_conditions()}
    min_age_agg = {"youngest_age": (F.min(known_age()), F.min)}
    persons = drop_null_collision_ids(records.persons)
    persons = count_distinct_ids(
        persons, CRASH_KEYS, "unique_id", person_conditions, merged=min_age_agg
    )
    crashes = aggregate_crash_reports(records.crashes)
    count_columns = ["vehicle_count", "unlicensed_drivers", *person_conditions]
    vehicle_types = coalesce("vehicle_types", array()).alias("vehicle_types")
    return (
        crashes.join(
            _summarise_vehicles(drop_null_collision_ids(records.vehicles)),
            "collision_id",
            "left",
        )
        .join(persons, "collision_id", "left")
        .fillna(0, count_columns)
        .select(*crashes.columns, *count_columns, "youngest_age", vehicle_types)
    )


def _summarise_vehicles(vehicles: DataFrame) -> DataFrame:
    """Aggregate vehicle counts and types per crash.

    Exploding the types repeats each ID bitmap word, so only its first row is counted.
    """
    vehicle_bit = id_bitmask("unique_id")
    unlicensed_bit = when(col("dr_lic_status") == "Unlicensed", vehicle_bit)

    def count_ids_once(bitmap_col: str) -> Column:
        return count_set_bits(when(zero_if_null("place") == 0, col(bitmap_col))).alias(
            bitmap_col
        )

    return (
        vehicles.groupBy(*CRASH_KEYS, id_word("unique_id"))
        .agg(
            bit_or(vehicle_bit).alias("vehicle_count"),
            bit_or(unlicensed_bit).alias("unlicensed_drivers"),
            collect_set(tidy("vhc_type")).alias("types"),
        )
        .select("*", posexplode_outer("types").alias("place", "type"))
        .groupBy(*CRASH_KEYS)
        .agg(
            count_ids_once("vehicle_count"),
            count_ids_once("unlicensed_drivers"),
            sort_array(collect_set("type")).alias("vehicle_types"),
        )
    )
