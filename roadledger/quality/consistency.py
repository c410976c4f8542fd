"""Consistency checks within and across the three datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
    year,
)

from roadledger.operators.crashes import (
    CRASH_KEYS,
    drop_null_collision_ids,
    aggregate_crash_reports,
)
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.repeats import split_duplicates
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.sources.datasets import CRASHES, PERSONS, VEHICLES, Dataset
from roadledger.sources.tables import Records


def find_coverage_gaps(records: Records) -> DataFrame:
    """Find collision IDs missing from one or two datasets. An ``orphan`` has no crash report."""
    count_columns = {
        "crash_rows": CRASHES,
        "vehicle_rows": VEHICLES,
        "person_rows": PERSONS,
    }
    return (
        records.stack(
            lambda _, df: drop_null_collision_ids(df).select(
                "collision_id", "crash_date"
            )
        )
        .groupBy("collision_id")
        .agg(
            *(
                count_if(col("kind") == dataset.kind).alias(name)
                for name, dataset in count_columns.items()
            ),
            F.min("crash_date").alias("first_date"),
        )
        .filter(least(*count_columns) == 0)
        .withColumn("orphan", col("crash_rows") == 0)
    )


def find_placeholder_ids(records: Records, min_days: int = 5) -> DataFrame:
    """Find collision IDs that appear on too many distinct dates to be a single crash.

    Placeholder IDs are entered when the real ID is unknown and distort all per-crash metrics.
    """
    return (
        records.stack(
            lambda _, df: drop_null_collision_ids(df).select(
                "collision_id", "crash_date"
            )
        )
        .groupBy("collision_id", "crash_date")
        .count()
        .groupBy("collision_id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("day_count"),
            F.min("crash_date").alias("first_date"),
            F.max("crash_date").alias("last_date"),
        )
        .filter(col("day_count") >= min_days)
    )


def find_casualty_mismatches(crashes: DataFrame, persons: DataFrame) -> DataFrame:
    """Find crashes whose reported injured or killed counts differ from their person records."""
    injury_status = col("person_inj")
    person_counts = count_distinct_ids(
        drop_null_collision_ids(persons),
        CRASH_KEYS,
        "unique_id",
        {
            "listed_injured": injury_status == "Injured",
            "listed_killed": injury_status == "Killed",
        },
    )
    return (
        aggregate_crash_reports(crashes)
        .join(person_counts, "collision_id")
        .filter("injured != listed_injured OR killed != listed_killed")
        .select(
            "collision_id",
            col("injured").alias("reported_injured"),
            "listed_injured",
            col("killed").alias("reported_killed"),
            "listed_killed",
        )
    )


def find_timestamp_mismatches(records: Records) -> DataFrame:
    """Find vehicle and person rows whose date and time match none of their crash's reports.

    ``mismatch`` indicates whether the ``date`` or only the ``time`` differs. ``other_year`` flags
    rows stored under a different year than their crash. Each lookup is unique on its join key,
    which prevents fan-out for crashes with many reports.
    """
    # Wrapping the time in a struct makes the join null-safe.
    time_struct = struct("crash_time").alias("time")
    date_keys = (*CRASH_KEYS, "crash_date")
    time_keys = (*date_keys, "time")

    def select_timestamps(dataset: Dataset, df: DataFrame) -> DataFrame:
        kind = lit(dataset.kind).alias("kind")
        return drop_null_collision_ids(df).select(
            kind, "unique_id", *date_keys, time_struct
        )

    reports = drop_null_collision_ids(records.crashes).select(*date_keys, time_struct)
    report_dates = (
        reports.select(*date_keys).distinct().withColumn("same_day", lit(True))
    )
    report_years = reports.groupBy(*CRASH_KEYS).agg(
        collect_set(year("crash_date")).alias("years")
    )

    child_rows = select_timestamps(VEHICLES, records.vehicles).union(
        select_timestamps(PERSONS, records.persons)
    )
    hot_keys = find_hot_keys(child_rows, time_keys, date_keys, CRASH_KEYS)
    unmatched = salted_join(child_rows, reports.distinct(), time_keys, "anti", hot_keys)
    mismatches = salted_join(unmatched, report_years, CRASH_KEYS, "inner", hot_keys)
    return salted_join(mismatches, report_dates, date_keys, "left", hot_keys).select(
        "kind",
        "unique_id",
        *date_keys,
        "time.crash_time",
        when(col("same_day"), "time").otherwise("date").alias("mismatch"),
        (~array_contains("years", year("crash_date"))).alias("other_year"),
    )


def find_duplicate_keys(records: Records) -> DataFrame:
    """Find duplicate record IDs. One version means exact duplicates; more indicate a conflict."""

    def summarize_duplicates(dataset: Dataset, df: DataFrame) -> DataFrame:
        return (
            split_duplicates(dataset, df)
            .versions.groupBy(col(dataset.record_id).alias("record_id"))
            .agg(
                F.sum("copies").alias("row_count"),
                count("*").alias("versions"),
                year(F.min("crash_date")).alias("first_year"),
                year(F.max("crash_date")).alias("last_year"),
            )
        )

    return records.stack(summarize_duplicates)
