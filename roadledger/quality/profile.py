"""Data profiling and completeness checks by dataset and year."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    substring,
    trim,
    unix_date,
    when,
)

from roadledger.functions.clock import has_valid_time
from roadledger.functions.geo import has_valid_coordinates
from roadledger.functions.measures import (
    has_plausible_model_year,
    known_age,
    zero_if_null,
    total,
)
from roadledger.operators.id_counts import count_set_bits, id_bitmask, id_word
from roadledger.operators.series import fill_gaps
from roadledger.operators.years import filter_by_years, with_year
from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import DATASETS, REPORTING_YEARS, Dataset, Field
from roadledger.sources.tables import Records

MAX_OCCUPANTS = 100
# A gap is at least MIN_GAP_DAYS consecutive days below the daily mean / LOW_VOLUME_DIVISOR.
LOW_VOLUME_DIVISOR = 10
MIN_GAP_DAYS = 3


def compute_yearly_stats(records: Records) -> DataFrame:
    """Compute row counts, distinct crashes and maximum rows per crash by dataset and year."""
    rows_per_crash = when(isnotnull("collision_id"), col("count"))
    return (
        records.stack(
            lambda _, df: with_year(df).groupBy("year", "collision_id").count()
        )
        .groupBy("kind", "year")
        .agg(
            total("count").alias("row_count"),
            total(rows_per_crash).alias("rows_with_id"),
            count("collision_id").alias("distinct_crashes"),
            zero_if_null(F.max(rows_per_crash)).alias("largest_crash_rows"),
        )
    )


def profile_columns(records: Records) -> DataFrame:
    """Compute null, blank and exact distinct counts per dataset, year and column.

    Each table is scanned once. Numeric values stay numeric, since casting them to strings would
    cost more than counting them. Distinct integers are counted with bitmaps.
    """
    is_null = isnull("text") & isnull("id_word") & isnull("fraction")
    is_string_or_double = isnotnull("text") | isnotnull("fraction")
    value_bit = coalesce(id_bitmask("whole"), is_string_or_double.cast("bigint"))

    def profile_dataset(dataset: Dataset, df: DataFrame) -> DataFrame:
        fields = [field for field in dataset.fields if field.name != "crash_date"]
        stack_args = ", ".join(
            _cell(index, field) for index, field in enumerate(fields)
        )
        column_name = lit([field.name for field in fields])[col("number")]
        return (
            with_year(df)
            .selectExpr(
                "year",
                f"stack({len(fields)}, {stack_args}) AS (number, text, whole, fraction)",
            )
            .groupBy("year", "number", "text", id_word("whole"), "fraction")
            .agg(count("*").alias("rows"), bit_or(value_bit).alias("bits"))
            .groupBy("year", column_name.alias("column_name"))
            .agg(
                total("rows").alias("row_count"),
                total(when(is_null, col("rows"))).alias("null_count"),
                total(when(trim("text") == "", col("rows"))).alias("blank_count"),
                count_set_bits("bits").alias("distinct_count"),
            )
        )

    return records.stack(profile_dataset)


def _cell(index: int, field: Field) -> str:
    """Build a column's ``stack`` arguments: its index, then its value in one of 3 typed slots."""
    target_type = "bigint" if field.type.sql == "int" else field.type.sql
    casts = (
        f"CAST({field.name if sql_type == target_type else 'NULL'} AS {sql_type})"
        for sql_type in ("string", "bigint", "double")
    )
    return ", ".join((str(index), *casts))


def count_implausible_values(records: Records) -> DataFrame:
    """Count checked and failed rows per plausibility rule and year, skipping missing values."""
    results = (
        _apply_rules(
            records.crashes,
            casualties=least("injured", "killed") >= 0,
            coordinates=when(
                coalesce("latitude", "longitude").isNotNull(), has_valid_coordinates()
            ),
        ),
        _apply_rules(
            records.vehicles,
            vehicle_year=has_plausible_model_year(),
            occupants=col("vhc_occupants").between(0, MAX_OCCUPANTS),
        ),
        _apply_rules(
            records.persons, age=when(isnotnull("age"), known_age().isNotNull())
        ),
    )
    return reduce(DataFrame.unionByName, results)


def _apply_rules(df: DataFrame, **rules: Column) -> DataFrame:
    """Count checked and failed rows per rule and year, skipping rows where a rule is null."""
    rule_counts = (
        struct(
            lit(name).alias("rule"),
            count(condition).alias("checked"),
            count_if(~condition).alias("failed"),
        )
        for name, condition in rules.items()
    )
    return (
        with_year(df)
        .groupBy("year")
        .agg(array(*rule_counts).alias("tallies"))
        .select("year", inline("tallies"))
        .select("rule", "year", "checked", "failed")
    )


def detect_default_times(crashes: DataFrame, z_threshold: float = 5) -> DataFrame:
    """Detect each year's overrepresented times of day, which suggest a form's default value.

    These crashes are assigned to the wrong hour in the hourly mart. ``expected`` accounts for
    both peak hours and the tendency to round times to five minutes.
    """

    def sum_crashes_by(*keys: str) -> Column:
        return F.sum("crash_count").over(Window.partitionBy("year", *keys))

    expected = sum_crashes_by("hour") / sum_crashes_by() * sum_crashes_by("minute")
    # Variance stabilization: sqrt(count) has a standard deviation of about 0.5 at any scale.
    is_outlier = sqrt("crash_count") - sqrt("expected") >= z_threshold / 2
    return (
        with_year(crashes.filter(has_valid_time()))
        .groupBy("year", substring("crash_time", 1, 5).alias("time_of_day"))
        .agg(count("*").alias("crash_count"))
        .selectExpr(
            "*", "left(time_of_day, 2) AS hour", "right(time_of_day, 2) AS minute"
        )
        .select("year", "time_of_day", "crash_count", expected.alias("expected"))
        .filter(is_outlier)
    )


def find_low_volume_periods(
    records: Records, years: range = REPORTING_YEARS
) -> DataFrame:
    """Find consecutive days when a dataset has few or no rows, suggesting a failed delivery."""
    days = range(_year_start_epoch_day(years.start), _year_start_epoch_day(years.stop))
    epoch_day = unix_date("crash_date").alias("day")
    record_days = records.stack(
        lambda _, df: filter_by_years(df, years).select(epoch_day, lit(1).alias("rows"))
    )
    # Seed every series so that an empty dataset is reported as one long gap.
    seed_rows = [(dataset.kind, days[0], 0) for dataset in DATASETS]
    daily_counts = (
        record_days.union(
            create_small_dataframe(
                record_days.sparkSession, seed_rows, "kind string, day int, rows int"
            )
        )
        .groupBy("kind", "day")
        .agg(F.sum("rows").alias("rows"))
    )
    dataset_window = Window.partitionBy("kind")
    total_rows = greatest(F.sum("rows").over(dataset_window), lit(1))
    return (
        fill_gaps(daily_counts, ["kind"], "day", days)
        .withColumn(
            "is_thin", col("rows") * LOW_VOLUME_DIVISOR * len(days) < total_rows
        )
        .filter("is_thin")
        .withColumn(
            "run", col("day") - row_number().over(dataset_window.orderBy("day"))
        )
        .groupBy("kind", "run")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_day"),
            date_from_unix_date(F.max("day")).alias("last_day"),
            count("*").cast("int").alias("day_count"),
            F.sum("rows").alias("row_count"),
        )
        .filter(col("day_count") >= MIN_GAP_DAYS)
        .drop("run")
    )


def _year_start_epoch_day(year: int) -> int:
    return (datetime.date(year, 1, 1) - datetime.date(1970, 1, 1)).days
