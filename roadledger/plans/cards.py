"""Dashboard cards: small queries over the marts.

Cards are defined in SQL so that one definition serves both Spark jobs and a dashboard tool that
queries the catalog.

The three vehicle categories and the 84 months are sorted in a single partition. A multi-partition
sort would run the final aggregation twice, the first time only to sample range partition bounds.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from functools import reduce
from inspect import cleandoc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from roadledger.functions.measures import meets_min_share
from roadledger.session import create_small_dataframe
from roadledger.sources.warehouse import Warehouse

DEFINITIONS_TABLE = "card_definitions"
DEFINITION_SCHEMA = (
    "card string, title string, chart string, settings string, query string"
)

MIN_SLICE_SHARE = Fraction(5, 100)


@dataclass(frozen=True)
class Card:
    """A dashboard chart and its SQL query. ``{mart}`` is a placeholder for the source mart."""

    name: str
    title: str
    chart: str
    mart: str
    query: str
    settings: Mapping[str, float] = field(default_factory=dict)

    def answer(self, mart: DataFrame) -> DataFrame:
        return mart.sparkSession.sql(self.query, mart=mart)


TOTALS_CARD = Card(
    name="totals",
    title="Crashes, vehicles and persons on record",
    chart="number",
    mart="dataset_overview",
    query="""
        SELECT sum(total_crashes_am) AS total_crashes,
               sum(total_vhc_am) AS total_vehicles,
               sum(total_person_am) AS total_persons
        FROM {mart}
    """,
)

VEHICLE_TYPES_CARD = Card(
    name="vehicle_types",
    title="Crashes by category of the first vehicle",
    chart="pie",
    mart="sum_all",
    settings={"smallest_slice": float(MIN_SLICE_SHARE)},
    query="""
        SELECT /*+ REPARTITION(1) */
               decode(lower(vhc_type),
                      'passenger vehicle', 'Passenger Vehicle',
                      'station wagon/sport utility vehicle', 'SUV/Station Wagon',
                      'Other') AS vehicle_category,
               sum(vhc_type_am) AS amount
        FROM {mart}
        WHERE vhc_type IS NOT NULL
        GROUP BY ALL
        ORDER BY amount DESC, vehicle_category
    """,
)

TOP_FACTORS_CARD = Card(
    name="top_factors",
    title="The ten leading factors of the first vehicle",
    chart="bar",
    mart="sum_all",
    query="""
        SELECT contr_f AS contributing_factor, sum(contr_f_am) AS amount
        FROM {mart}
        WHERE contr_f IS NOT NULL
        GROUP BY ALL
        ORDER BY amount DESC, contributing_factor
        LIMIT 10
    """,
)

# Dashboards expect the series name crashes_with_injuries, although it counts injured people.
BY_MONTH_CARD = Card(
    name="by_month",
    title="Crashes and injured people per month, 2016 to 2022",
    chart="line",
    mart="crashes_per_hour",
    query="""
        SELECT /*+ REPARTITION(1) */
               format_string('%d-%02d', year, month) AS date,
               sum(all_amount) AS total_crashes,
               sum(injured_am) AS crashes_with_injuries
        FROM {mart}
        WHERE year BETWEEN 2016 AND 2022
        GROUP BY year, month
        ORDER BY date
    """,
)

CARDS = (TOTALS_CARD, VEHICLE_TYPES_CARD, TOP_FACTORS_CARD, BY_MONTH_CARD)


def publish_cards(warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored card definitions, resolving ``{mart}`` to this warehouse's marts."""
    definitions = [
        (
            card.name,
            card.title,
            card.chart,
            json.dumps(card.settings),
            cleandoc(card.query).format(mart=warehouse.mart_name(card.mart)),
        )
        for card in CARDS
    ]
    df = create_small_dataframe(warehouse.spark, definitions, DEFINITION_SCHEMA)
    return warehouse.save(DEFINITIONS_TABLE, df.coalesce(1))


def run_card_queries(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all card query results into ``card``, ``label``, ``amount`` and ``injured`` columns."""
    results = {card.name: card.answer(marts[card.mart]) for card in CARDS}
    results[TOTALS_CARD.name] = (
        results[TOTALS_CARD.name]
        .toDF("Total Crashes", "Total Vehicles", "Total Persons")
        .unpivot([], None, "label", "amount")
    )
    card_dfs = (
        df.toDF(*("label", "amount", "injured")[: len(df.columns)]).select(
            lit(name).alias("card"), "*"
        )
        for name, df in results.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), card_dfs
    )


def build_vehicle_type_slices(joint_counts: DataFrame) -> DataFrame:
    """Count crashes per first vehicle type, as pie chart ``label`` and ``amount`` columns."""
    return (
        joint_counts.filter(isnotnull("vhc_type"))
        .groupBy(col("vhc_type").alias("label"))
        .agg(F.sum("vhc_type_am").alias("amount"))
    )


def collapse_small_slices(
    slices: DataFrame, min_share: Fraction = MIN_SLICE_SHARE
) -> DataFrame:
    """Merge slices below ``min_share`` of the total into ``Other``."""
    total_amount = slices.agg(F.sum("amount")).scalar()
    meets_threshold = meets_min_share(col("amount"), total_amount, min_share)
    return (
        slices.withColumn(
            "label", when(meets_threshold, col("label")).otherwise("Other")
        )
        .groupBy("label")
        .agg(F.sum("amount").alias("amount"))
    )
