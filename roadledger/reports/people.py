"""Casualty demographics and injury rates by safety equipment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when, year

from roadledger.functions.measures import is_casualty, known_age

AGE_BAND_YEARS = 10
MAX_AGE_BAND = 80


def compute_injury_rates_by_equipment(persons: DataFrame) -> DataFrame:
    """Compute occupant casualty rates by equipment and ejection, and risk relative to the rest."""
    group_counts = (
        persons.filter(col("person_type") == "Occupant")
        .groupBy("safety_equip", "ejection")
        .agg(
            count("*").alias("occupants"),
            count_if(col("person_inj") == "Injured").alias("injured"),
            count_if(col("person_inj") == "Killed").alias("killed"),
        )
    )
    occupants = col("occupants")
    casualties = col("injured") + col("killed")
    grand_totals = struct(
        F.sum(casualties).alias("harmed"), F.sum(occupants).alias("occupants")
    )
    reference_rate = try_divide(
        col("all.harmed") - casualties, col("all.occupants") - occupants
    )
    return (
        group_counts.withColumns(
            {
                "harm_rate": casualties / occupants,
                "all": group_counts.agg(grand_totals).scalar(),
            }
        )
        .withColumn("relative_risk", try_divide("harm_rate", reference_rate))
        .drop("all")
    )


def count_casualties_by_age(persons: DataFrame) -> DataFrame:
    """Count casualties by year, road user type and age band, pivoted by sex."""
    age, sex = known_age(), col("sex")
    age_band = when(age >= MAX_AGE_BAND, MAX_AGE_BAND).otherwise(
        age - age % AGE_BAND_YEARS
    )
    return (
        persons.filter(is_casualty())
        .groupBy(
            year("crash_date").alias("year"), "person_type", age_band.alias("age_band")
        )
        .agg(
            count_if(sex == "M").alias("male"),
            count_if(sex == "F").alias("female"),
            count_if(sex.isNull() | ~sex.isin("M", "F")).alias("unknown_sex"),
            count_if(col("person_inj") == "Killed").alias("killed"),
        )
    )
