"""Logistic regression models of injury risk at the crash and person level."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    xxhash64,
    year,
)

from roadledger.functions.clock import is_weekend, part_of_day
from roadledger.functions.measures import MAX_AGE, is_casualty
from roadledger.functions.text import (
    FACTOR_COLUMNS,
    VEHICLE_TYPE_COLUMNS,
    listed_vehicle_count,
    tidy,
)
from roadledger.models.features import TEST_START_DATE, fit_and_predict
from roadledger.operators.columns import with_column_no_inline
from roadledger.session import create_small_dataframe
from roadledger.sources.scratch import materialize_with_metrics

# The injury rate drifts over time, so the most recent training years get an indicator feature,
# which is also set for the scored rows.
RECENT_YEARS = 2
# L2 regularization strength, relative to the log loss summed over all rows.
L2_PENALTY = 10

ODDS_TERMS = {
    "pedestrian": "person_type = 'Pedestrian'",
    "bicyclist": "person_type = 'Bicyclist'",
    "unprotected": "safety_equip = 'None'",
    "ejected": "ejection = 'Ejected'",
    "female": "sex = 'F'",
    "child": "age BETWEEN 0 AND 14",
    "senior": f"age BETWEEN 65 AND {MAX_AGE}",
}
ODDS_SCHEMA = "term string, term_rows bigint, odds_ratio double"


def injury_probabilities(
    crashes: DataFrame, cutoff: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Predict the probability of injury for each crash on or after ``cutoff``.

    Trains a logistic regression on the earlier crashes. Rows with identical features and label are
    first aggregated into one weighted example, so the solver iterates over a much smaller table.
    """
    derived_features = _build_feature_columns(cutoff)
    feature_groups = {
        **dict.fromkeys(VEHICLE_TYPE_COLUMNS, "type"),
        **dict.fromkeys(FACTOR_COLUMNS, "factor"),
        **{name: name for name in derived_features},
    }
    labeled_df = crashes.filter(isnotnull("injured")).select(
        "collision_id",
        "crash_date",
        (col("injured") > 0).cast("int").alias("label"),
        *(tidy(name).alias(name) for name in (*VEHICLE_TYPE_COLUMNS, *FACTOR_COLUMNS)),
        *(expr.alias(name) for name, expr in derived_features.items()),
    )
    is_training = col("crash_date") < cutoff
    train_df, metrics = materialize_with_metrics(
        labeled_df.filter(is_training)
        .groupBy(*feature_groups, "label")
        .agg(count("*").alias("weight")),
        share=coalesce(F.sum(col("label") * col("weight")) / F.sum("weight"), lit(0.5)),
        rows=F.sum("weight"),
        varies=F.min(xxhash64(*feature_groups)) < F.max(xxhash64(*feature_groups)),
    )
    # Fusing normalization and scoring would generate a method too large for the JVM to compile.
    test_df = with_column_no_inline(
        labeled_df.filter(~is_training), "row", struct("*")
    ).select("row.*")
    probability = lit(metrics["share"])
    if metrics["varies"] and 0 < metrics["share"] < 1:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=L2_PENALTY / metrics["rows"],
            standardization=False,
            tol=1e-4,
        )
        test_df = fit_and_predict(estimator, train_df, feature_groups, test_df)
        probability = vector_to_array(col("probability"))[1]
    return test_df.select(
        "collision_id", "crash_date", "label", probability.alias("probability")
    )


def _build_feature_columns(cutoff: datetime.date) -> dict[str, Column]:
    return {
        "vehicles": listed_vehicle_count(),
        "time": part_of_day(),
        "weekend": is_weekend(),
        "junction": isnotnull("cross_street_name"),
        "recent": year("crash_date") >= cutoff.year - RECENT_YEARS,
    }


def compute_odds_ratios(persons: DataFrame) -> DataFrame:
    """Compute the adjusted odds ratio of being a casualty for each term in :data:`ODDS_TERMS`.

    Seven binary terms give at most 128 covariate patterns. Their counts are sufficient statistics
    for the regression, so one table scan gives an exact fit. Unless both outcomes are present,
    there is no optimum and the result is empty.
    """
    indicators = (
        F.expr(f"if({predicate}, 1, 0)").alias(name)
        for name, predicate in ODDS_TERMS.items()
    )
    pattern_counts = (
        persons.filter(isnotnull("person_inj"))
        .groupBy(*indicators)
        .agg(lit(1).alias("intercept"), count("*"), count_if(is_casualty()))
    )
    table = np.array(pattern_counts.collect(), dtype=np.int64).reshape(
        -1, len(pattern_counts.columns)
    )
    design = table[:, :-2]
    trials = table[:, -2]
    events = table[:, -1]
    rows = []
    if 0 < events.sum() < trials.sum():
        penalty = np.array([1.0] * len(ODDS_TERMS) + [0.0])
        odds_ratios = np.exp(fit_logistic(design, trials, events, penalty))
        rows = zip(
            [*ODDS_TERMS, "intercept"], (trials @ design).tolist(), odds_ratios.tolist()
        )
    return create_small_dataframe(persons.sparkSession, rows, ODDS_SCHEMA)


def fit_logistic(
    design: np.ndarray, trials: np.ndarray, events: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit coefficients that minimize the summed log loss plus ``penalty @ coefficients**2 / 2``.

    Uses Newton's method, halving each step until it no longer increases the loss.
    """

    def loss(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        log_loss = events @ np.logaddexp(0, -logits) + (trials - events) @ np.logaddexp(
            0, logits
        )
        return log_loss + penalty @ coefficients**2 / 2

    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        gradient = design.T @ (trials * probs - events) + penalty * coefficients
        hessian = design.T * (trials * probs * (1 - probs)) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) * (1 + 1e-12):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-12:
            break
    return coefficients
