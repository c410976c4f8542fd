"""Shared model utilities: the train/test cutoff and linear models over hashed text features."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, lit

from roadledger.sources.scratch import create_scratch_folder

# Models are trained on rows before this date, and tested on rows on or after it.
TEST_START_DATE = datetime.date(2022, 1, 1)

# Feature hashing uses a fixed dimension, so a model's size does not depend on the data.
NUM_HASHED_FEATURES = 2**16


def fit_and_predict(
    estimator: Estimator,
    training: DataFrame,
    feature_names: Mapping[str, str],
    to_score: DataFrame,
) -> DataFrame:
    """Fit a linear model to ``training``, and add its predictions to ``to_score``.

    ``feature_names`` maps input columns to feature names; columns with the same feature name share
    coefficients. Every value, including null, is treated as a category. Leave standardization off
    so that regularization shrinks the coefficients of rare values, such as typos.
    """
    tokens = array(
        *(concat_ws("=", lit(name), column) for column, name in feature_names.items())
    )
    hasher = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="traits", outputCol="features"
    )
    training = hasher.transform(training.withColumn("traits", tokens))
    to_score = hasher.transform(to_score.withColumn("traits", tokens))
    model = estimator.fit(training)
    path = f"{create_scratch_folder(to_score.sparkSession)}/model"
    # Save and reload to drop the training summary, whose session cannot be serialized to tasks.
    model.save(path)
    return type(model).load(path).transform(to_score)
