"""Predict injury risk with logistic regression on the vehicle attributes reported in a complaint."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    lit,
    log1p,
)

from axlemart.models.features import category, encode, held_out, feature_index
from axlemart.operators.cleaning import drop_null_keys
from axlemart.operators.joins import lookup
from axlemart.operators.sets import create_local_table
from axlemart.operators.star import total
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import HAS_CASUALTIES_SQL, VEHICLE_COLUMNS

NUM_HASH_FEATURES = 1 << 18

# A category needs about this many positive examples before its observed rate outweighs the zero-effect prior.
PRIOR_STRENGTH = 10.0


def build_complaint_features(details: DataFrame) -> DataFrame:
    """Return one row per complaint with the ``harmed`` label and the ``categories`` features."""
    complaints = (
        drop_null_keys(details, ["complaint_id"])
        .groupBy("complaint_id")
        .agg(
            F.max(expr(HAS_CASUALTIES_SQL)).alias("harmed"),
            collect_set(category("component")).alias(
                "components"
            ),  # low cardinality, so the set stays small
            *[
                F.max(name).alias(name)
                for name in (*VEHICLE_COLUMNS, "crash", "fire", "mileage")
            ],
        )
    )
    other_features = array(
        category("make"),
        category("model", "make", "model"),
        category("crash"),
        category("fire"),
        category("years", floor(col("model_year") / 5)),
        category("mileage", floor(log1p("mileage"))),
    )
    return complaints.select(
        "complaint_id",
        "harmed",
        concat("components", other_features).alias("categories"),
    )


def fit(train_df: DataFrame, num_rows: int) -> LogisticRegressionModel:
    """Fit the model on ``build_complaint_features`` output. ``num_rows`` is the training set size."""
    regression = LogisticRegression(
        family="binomial",
        regParam=PRIOR_STRENGTH / num_rows,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    labelled = train_df.withColumn("label", col("harmed").cast("double"))
    return regression.fit(encode(labelled, [], NUM_HASH_FEATURES))


def score(complaints: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Compute each complaint's ``risk`` probability from the sum of its feature weights.

    The weights are joined as a table because a fitted model references its session, which Spark 4.1 cannot
    serialize for a task once that session has observed a metric.
    """
    nonzero_weights = [
        (index, weight)
        for index, weight in enumerate(model.coefficients.toArray().tolist())
        if weight
    ]
    weights = create_local_table(
        complaints.sparkSession, nonzero_weights, "slot int, weight double"
    )
    tokens = complaints.select(
        "complaint_id", "harmed", explode("categories").alias("category")
    )
    log_odds = total("weight") + model.intercept
    return (
        lookup(
            tokens.withColumn("slot", feature_index("category", NUM_HASH_FEATURES)),
            weights,
            ["slot"],
        )
        .groupBy("complaint_id", "harmed")
        .agg((1 / (1 + exp(-log_odds))).alias("risk"))
    )


def predict_harm(details: DataFrame) -> DataFrame:
    """Return the predicted ``risk`` and actual ``harmed`` label for each held-out complaint."""
    complaints = materialize(build_complaint_features(details), "features")
    train_df = complaints.filter(~held_out("complaint_id"))
    holdout_df = complaints.filter(held_out("complaint_id"))
    num_rows, num_positive = train_df.agg(count("*"), count_if("harmed")).first()
    if num_positive in (
        0,
        num_rows,
    ):  # fewer than two classes, so fall back to the smoothed base rate
        return holdout_df.select(
            "complaint_id",
            "harmed",
            lit((num_positive + 1) / (num_rows + 2)).alias("risk"),
        )
    return score(holdout_df, fit(train_df, num_rows))
