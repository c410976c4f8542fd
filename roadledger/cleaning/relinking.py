"""Link vehicle and person records without a valid crash id to their crashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    isnull,
    lit,
    when,
)

from roadledger.functions.clock import crash_epoch_seconds
from roadledger.functions.measures import is_casualty, zero_if_null
from roadledger.functions.text import VEHICLE_TYPE_COLUMNS, tidy
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.skew import salted_join
from roadledger.session import run_concurrently
from roadledger.sources.datasets import PERSONS, VEHICLES
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import Records

# An id that appears on more distinct dates than this is treated as a placeholder.
MAX_DISTINCT_DAYS_PER_ID = 30


def relink_records(records: Records) -> DataFrame:
    """Find candidate crashes for each record with a null or placeholder crash id.

    A crash matches if it has the same date, valid time and ``detail``: it lists the vehicle's type,
    or reports an injury or fatality consistent with the person's outcome. ``candidates`` counts the
    matching crashes, and ``linked_id`` is set only when there is exactly one.
    """
    outcomes = [when(col(name.lower()) > 0, name) for name in ("Injured", "Killed")]
    vehicle_types = list(map(tidy, VEHICLE_TYPE_COLUMNS))
    match_specs = [
        (VEHICLES.kind, records.vehicles, tidy("vhc_type"), vehicle_types),
        (
            PERSONS.kind,
            records.persons,
            when(is_casualty(), col("person_inj")),
            outcomes,
        ),
    ]
    spark = records.crashes.sparkSession
    vehicles, persons = run_concurrently(
        spark, lambda spec: _match_to_crashes(records.crashes, *spec), match_specs
    )
    return vehicles.union(persons)


def _match_to_crashes(
    crashes: DataFrame,
    kind: str,
    df: DataFrame,
    record_detail: Column,
    crash_details: list[Column],
) -> DataFrame:
    """Match records to crashes, pre-aggregated by timestamp and detail to avoid join fan-out."""
    placeholder_ids = materialize(
        drop_null_collision_ids(df)
        .groupBy(*CRASH_KEYS)
        .agg(count_distinct("crash_date").alias("days"))
        .filter(col("days") > MAX_DISTINCT_DAYS_PER_ID)
    )
    record_cols = ["unique_id", *CRASH_KEYS, "crash_date"]
    join_keys = ["moment", "detail"]
    no_detail = lit("")
    timestamp = crash_epoch_seconds().alias("moment")
    keyed = df.select(
        *record_cols, timestamp, coalesce(record_detail, no_detail).alias("detail")
    )
    unmatched = materialize(
        salted_join(keyed, placeholder_ids, CRASH_KEYS, "semi").unionByName(
            keyed.filter(isnull("collision_id"))
        )
    )
    details = array(no_detail, *crash_details).alias("all")
    candidates = drop_null_collision_ids(crashes).select(
        *CRASH_KEYS, timestamp, details
    )
    candidate_counts = count_distinct_ids(
        salted_join(candidates, placeholder_ids, CRASH_KEYS, "anti").withColumn(
            "detail", explode("all")
        ),
        join_keys,
        "collision_id",
        {"candidates": True},
        merged={"first_id": (F.min("collision_id"), F.min)},
    )
    return salted_join(unmatched, candidate_counts, join_keys, "left").select(
        lit(kind).alias("kind"),
        *record_cols,
        zero_if_null("candidates").alias("candidates"),
        when(col("candidates") == 1, col("first_id")).alias("linked_id"),
    )
