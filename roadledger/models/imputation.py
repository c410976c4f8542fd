"""Imputation of missing ages and boroughs.

Both jobs return the rows not used for training. A row's ``purpose`` is ``fill`` if its value is
missing, and ``test`` if it is known, so that every run can be evaluated on held-out data.
"""

from __future__ import annotations

import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from roadledger.functions.geo import has_valid_coordinates, grid_cell_index
from roadledger.functions.measures import MAX_AGE, known_age
from roadledger.models.features import TEST_START_DATE, fit_and_predict
from roadledger.operators.crashes import with_normalized_borough
from roadledger.operators.skew import salted_join
from roadledger.sources.scratch import materialize, materialize_with_metrics

AGE_PREDICTORS = ("person_type", "pos_in_vhc", "safety_equip", "sex", "person_inj")
# Regularization halves the effect of a feature value observed for only this many people.
PRIOR_SAMPLE_SIZE = 20

CELLS_PER_DEGREE = 256
CELL_KEYS = ("cell_y", "cell_x")
# At level n a block is 2 ** n cells wide. The last level is one block for the whole globe.
BLOCK_LEVELS = (0, 1, 2, 3, 4, 6, 9, 17)


def estimate_ages(
    persons: DataFrame, cutoff: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Predict ages from a person's role, seat and equipment using ridge regression.

    Rows with identical features are aggregated to their mean age and weighted by row count. This
    leaves the least-squares fit unchanged, and takes one pass over the table.
    """
    persons_with_age = persons.withColumn("known_age", known_age())
    is_training = (col("crash_date") < cutoff) & isnotnull("known_age")
    training, metrics = materialize_with_metrics(
        persons_with_age.filter(is_training)
        .groupBy(*AGE_PREDICTORS)
        .agg(avg("known_age").alias("label"), count("*").alias("weight")),
        mean=F.sum(col("label") * col("weight")) / F.sum("weight"),
        mean_square=F.sum(col("label") ** 2 * col("weight")) / F.sum("weight"),
        people=F.sum("weight"),
        varies=F.min("label") < F.max("label"),
    )
    to_score = persons_with_age.filter(~is_training)
    predicted = lit(metrics["mean"]).cast("double")
    if metrics["varies"]:
        feature_names = {name: name for name in AGE_PREDICTORS}
        # Spark divides the penalty by the standard deviation of the labels.
        label_stddev = abs(metrics["mean_square"] - metrics["mean"] ** 2) ** 0.5
        penalty = PRIOR_SAMPLE_SIZE * label_stddev / metrics["people"]
        regression = LinearRegression(
            weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
        )
        to_score = fit_and_predict(regression, training, feature_names, to_score)
        predicted = least(greatest("prediction", lit(0)), lit(MAX_AGE))
    return to_score.select(
        "unique_id",
        "crash_date",
        _label_fill_or_test("known_age"),
        "known_age",
        predicted.alias("predicted_age"),
    )


def estimate_boroughs(
    crashes: DataFrame, cutoff: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Predict boroughs from coordinates, by majority vote of earlier crashes in the same grid cell.

    Cells without training data fall back to the smallest enclosing block that has some. This
    follows boundaries of any shape as closely as the data allows.
    """
    geocoded = with_normalized_borough(crashes.filter(has_valid_coordinates())).select(
        "collision_id",
        "crash_date",
        "borough",
        (grid_cell_index("latitude", CELLS_PER_DEGREE) + 90 * CELLS_PER_DEGREE).alias(
            "cell_y"
        ),
        (grid_cell_index("longitude", CELLS_PER_DEGREE) + 180 * CELLS_PER_DEGREE).alias(
            "cell_x"
        ),
    )
    training_label = when(col("crash_date") < cutoff, col("borough"))
    cells = materialize(
        geocoded.groupBy(*CELL_KEYS, training_label.alias("taught")).count()
    )

    majorities = (
        _explode_block_levels(cells.filter(isnotnull("taught")))
        .groupBy("block", "taught")
        .agg(F.sum("count").alias("votes"))
        .groupBy("block")
        .agg(min_by("taught", struct(-col("votes"), "taught")).alias("majority"))
    )
    to_score = _explode_block_levels(cells.filter(isnull("taught")).select(*CELL_KEYS))
    predictions = (
        salted_join(to_score, majorities, ["block"])
        .groupBy(*CELL_KEYS)
        .agg(min_by("majority", "block.level").alias("predicted_borough"))
    )
    return salted_join(
        geocoded.filter(training_label.isNull()), predictions, CELL_KEYS, "left"
    ).select(
        "collision_id",
        "crash_date",
        _label_fill_or_test("borough"),
        "borough",
        "predicted_borough",
    )


def _explode_block_levels(cells: DataFrame) -> DataFrame:
    return cells.withColumn("level", explode(lit(list(BLOCK_LEVELS)))).withColumn(
        "block",
        expr("struct(level, shiftright(cell_y, level), shiftright(cell_x, level))"),
    )


def _label_fill_or_test(label_column: str) -> Column:
    return when(isnull(label_column), "fill").otherwise("test").alias("purpose")
