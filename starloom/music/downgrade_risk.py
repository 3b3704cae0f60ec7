"""Predict downgrades with logistic regression on user activity before a cutoff time."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
)

from starloom.functions.text import is_non_empty
from starloom.music.tables import DOWNGRADE_PAGE, PLAY_PAGE, on_page
from starloom.storage.lake import read_table, write_table
from starloom.storage.work import staged

# Each feature is log1p of the user's visit count for a page.
FEATURE_PAGES = {"plays": PLAY_PAGE, "dislikes": "Dislike", "errors": "Error"}
_MODEL_COLUMNS = ["intercept", *FEATURE_PAGES]


def aggregate_user_activity(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Count each active user's page visits before ``cutoff`` and flag subsequent downgrades."""
    if cutoff.tzinfo is None:
        raise ValueError("the cut needs a time zone")
    before_cutoff = col("ts") < round(cutoff.timestamp() * 1000)
    page_counts = [
        count_if(before_cutoff & on_page(page)).alias(name)
        for name, page in FEATURE_PAGES.items()
    ]
    return (
        log.filter(col("ts").isNotNull() & is_non_empty(col("user_id")))
        .groupBy("user_id")
        .agg(
            bool_or(before_cutoff).alias("active"),
            (count_if(~before_cutoff & on_page(DOWNGRADE_PAGE)) > 0).alias(
                "downgraded"
            ),
            *page_counts,
        )
        .filter("active")
        .drop("active")
    )


def fit_model(activity: DataFrame, model_dir: str, l2_penalty: float = 0.005) -> None:
    """Fit and save a model that minimizes mean log loss plus ``l2_penalty * sum(weights**2)``.

    Users with identical features and labels are aggregated into one weighted example, so each
    solver iteration scans far fewer rows. The model is saved as a single-row Parquet table.
    """
    grouped = activity.groupBy("downgraded", *FEATURE_PAGES).agg(
        count("*").alias("users")
    )
    with staged(grouped) as (examples,):
        weights = _fit_logistic_regression(examples, l2_penalty)
    columns = [
        lit(float(weight)).alias(name) for name, weight in zip(_MODEL_COLUMNS, weights)
    ]
    write_table(
        activity.sparkSession.range(0, 1, numPartitions=1).select(*columns), model_dir
    )


def score(activity: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``risk`` column with the downgrade probability predicted by a saved model."""
    schema = ", ".join(f"{name} double" for name in _MODEL_COLUMNS)
    intercept, *weights = read_table(activity.sparkSession, model_dir, schema).first()
    log_odds = intercept + sum(
        weight * value for weight, value in zip(weights, _feature_columns())
    )
    return activity.withColumn("risk", 1 / (1 + exp(-log_odds)))


def _feature_columns() -> list[Column]:
    return [log1p(name) for name in FEATURE_PAGES]


def _fit_logistic_regression(examples: DataFrame, l2_penalty: float) -> list[float]:
    all_positive, any_positive = examples.agg(
        bool_and("downgraded"), bool_or("downgraded")
    ).first()
    if all_positive or not any_positive:
        return [math.inf if all_positive else -math.inf] + [0.0] * len(FEATURE_PAGES)
    training_data = examples.select(
        col("downgraded").cast("double").alias("label"),
        array_to_vector(array(*_feature_columns())).alias("features"),
        "users",
    )
    # Spark's L2 term is regParam / 2 times the sum of squared weights, so double the penalty.
    model = LogisticRegression(
        weightCol="users",
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-12,
        maxIter=500,
    ).fit(training_data)
    return [model.intercept, *model.coefficients]
