"""Entry points that fit and apply each model to a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.models import forecasts, imputation, injuries
from roadledger.models.scenarios import assign_scenarios
from roadledger.sources.tables import read_crashes, read_persons, read_records


def injury_crash_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an injury classifier on crashes before 2022 and score the later ones."""
    return injuries.injury_probabilities(read_crashes(spark, sf_dir))


def injury_odds_ratios(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate injury odds ratios for safety equipment, ejection, age, sex and person type."""
    return injuries.compute_odds_ratios(read_persons(spark, sf_dir))


def borough_from_coordinates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn borough boundaries from earlier crashes and predict the borough of all others."""
    return imputation.estimate_boroughs(read_crashes(spark, sf_dir))


def impute_person_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing and invalid ages, and evaluate the estimates on later years."""
    return imputation.estimate_ages(read_persons(spark, sf_dir))


def monthly_crash_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each borough's monthly crash counts for 2023, alongside the actuals."""
    return forecasts.monthly_forecast(read_crashes(spark, sf_dir))


def intersection_risk_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each intersection's crash count for 2023, limiting the effect of outlier years."""
    return forecasts.intersection_forecast(read_crashes(spark, sf_dir))


def crash_scenario_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster crashes into typical scenarios and return each crash's assignment."""
    return assign_scenarios(read_records(spark, sf_dir))
