"""Predict combined miles per gallon from vehicle specifications.

Fuel type, size and engine have multiplicative effects on MPG, so the model is linear in log(MPG).
This also keeps predictions positive.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, isnotnull, lit, log, when

from axlemart.functions.parsing import is_finite
from axlemart.models.features import category, encode, held_out
from axlemart.storage.scratch import materialize

CATEGORICAL_FEATURES = ("make", "fueltype", "trany", "drive", "vclass")
NUMERIC_FEATURES = ("decades", "litres", "log_litres")
NUM_HASH_FEATURES = 1 << 14

# Fallback prediction when the training set is empty.
TYPICAL_MPG = 25.0


def with_features(processed: DataFrame) -> DataFrame:
    """Add the feature columns. An out-of-range year or displacement is treated as missing."""
    year = when(col("year").between(1900, 2100), col("year"))
    litres = when(col("displ").between(0.1, 20), col("displ"))
    # When displacement is missing, the cylinder count gets separate weights and acts as a proxy for it.
    derived = [
        category("dated", isnotnull(year)),
        category("engine", isnotnull(litres), "cylinders"),
    ]
    return processed.withColumns(
        {
            "categories": array(*map(category, CATEGORICAL_FEATURES), *derived),
            "decades": coalesce((year - 2010) / 10, lit(0.0)),
            "litres": coalesce(litres, lit(0.0)),
            "log_litres": coalesce(log(litres), lit(0.0)),
        }
    )


def fit(train_df: DataFrame) -> LinearRegressionModel:
    """Fit the model on rows that have an MPG rating and the ``with_features`` columns."""
    regression = LinearRegression(
        labelCol="log_mpg", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    return regression.fit(
        encode(
            train_df.withColumn("log_mpg", log("comb08")),
            NUMERIC_FEATURES,
            NUM_HASH_FEATURES,
        )
    )


def predict_mileage(processed: DataFrame) -> DataFrame:
    """Return ``predicted_mpg`` for unrated rows, and for held-out rows so that the error can be measured."""
    is_train = coalesce(
        is_finite("comb08") & (col("comb08") > 0) & ~held_out("id"), lit(False)
    )
    features = materialize(
        with_features(
            processed.select(
                "id", "comb08", "year", "cylinders", "displ", *CATEGORICAL_FEATURES
            )
        ),
        "features",
    )
    train_df = features.filter(is_train)
    inference_df = features.filter(~is_train)
    if train_df.isEmpty():
        return inference_df.select(
            "id", "comb08", lit(TYPICAL_MPG).alias("predicted_mpg")
        )
    predictions = fit(train_df).transform(
        encode(inference_df, NUMERIC_FEATURES, NUM_HASH_FEATURES)
    )
    return predictions.select("id", "comb08", exp("prediction").alias("predicted_mpg"))
