"""Check join key coverage and consistency across sources."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, min_by, struct

from axlemart.functions.names import all_present, ascending
from axlemart.operators.cleaning import (
    select_complete_rows,
    drop_null_keys,
    normalize_keys,
)
from axlemart.operators.fuzzy import fuzzy_match_names
from axlemart.operators.joins import lookup
from axlemart.operators.ranking import first_per_key
from axlemart.operators.sets import union_all
from axlemart.operators.tuning import add_optimizer_barrier
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import VEHICLE_COLUMNS


def _combine_vehicle_sources(
    complaints_df: DataFrame, economy_df: DataFrame
) -> DataFrame:
    """Return one row per vehicle in either source, with its ``complaint_rows`` count and ``rated`` flag."""
    source_dfs = [
        select_complete_rows(df, VEHICLE_COLUMNS).withColumn("rated", lit(is_rated))
        for df, is_rated in ((complaints_df, False), (economy_df, True))
    ]
    return (
        union_all(source_dfs)
        .groupBy(*VEHICLE_COLUMNS)
        .agg(
            count_if(~col("rated")).alias("complaint_rows"),
            F.max("rated").alias("rated"),
        )
    )


def compute_source_coverage(
    complaints_df: DataFrame, economy_df: DataFrame
) -> DataFrame:
    """Count each make's vehicles found in one or both sources, and compute the share of complaints with a rating."""
    return (
        _combine_vehicle_sources(complaints_df, economy_df)
        .groupBy("make")
        .agg(
            expr("count_if(rated AND complaint_rows > 0) AS vehicles_in_both"),
            expr("count_if(NOT rated) AS complaints_only"),
            expr("count_if(complaint_rows = 0) AS economy_only"),
            expr("sum(complaint_rows) AS complaint_rows"),
            expr(
                "try_divide(sum(IF(rated, complaint_rows, 0)), sum(complaint_rows)) AS rated_share"
            ),
        )
    )


def find_closest_rated_models(
    complaints_df: DataFrame, economy_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unrated vehicle to the closest rated model of the same make and year, by edit distance."""
    vehicles_df = materialize(
        _combine_vehicle_sources(complaints_df, economy_df), "vehicles"
    )
    unrated_df, rated_df = (
        vehicles_df.filter(condition).select(*VEHICLE_COLUMNS)
        for condition in ("NOT rated", "rated")
    )

    def select_model_names(df: DataFrame) -> DataFrame:
        # Model names recur across years, so compare each name once and match on year afterwards.
        return df.select("make", col("model").alias("name")).distinct()

    name_matches_df = fuzzy_match_names(
        select_model_names(unrated_df),
        select_model_names(rated_df),
        ["make"],
        max_distance,
    )
    candidates_df = unrated_df.join(
        name_matches_df.toDF("make", "model", "matched_model", "edit_distance"),
        ["make", "model"],
    )
    rated_models_df = rated_df.withColumnRenamed("model", "matched_model")
    same_year_df = candidates_df.join(
        rated_models_df, rated_models_df.columns, "left_semi"
    )
    best_matches_df = first_per_key(
        same_year_df, VEHICLE_COLUMNS, ascending(["edit_distance", "matched_model"])
    )
    return unrated_df.join(best_matches_df, list(VEHICLE_COLUMNS), "left")


def impute_vehicles_by_vin(details_df: DataFrame) -> DataFrame:
    """Impute missing vehicle columns for rows whose VIN maps to exactly one vehicle.

    Rows whose existing make, model or year conflicts with that vehicle are excluded.
    """
    df = materialize(
        drop_null_keys(details_df, ["vin"]).select(
            "record_id", "vin", *VEHICLE_COLUMNS
        ),
        "vins",
    )
    complete_df = df.filter(all_present(VEHICLE_COLUMNS)).select(
        "vin", struct(*VEHICLE_COLUMNS).alias("vehicle")
    )
    per_vin_df = complete_df.groupBy("vin").agg(
        F.min("vehicle").alias("known"), F.max("vehicle").alias("greatest")
    )
    unambiguous_df = materialize(
        per_vin_df.filter("known = greatest").select("vin", "known"), "known-vins"
    )
    return (
        lookup(
            df.filter(~all_present(VEHICLE_COLUMNS)), unambiguous_df, ["vin"], "inner"
        )
        .filter(
            " AND ".join(
                f"coalesce({name} = known.{name}, true)" for name in VEHICLE_COLUMNS
            )
        )
        .select("record_id", "vin", "known.*")
        .distinct()
    )


def find_spelling_variants(key_dfs: Iterable[DataFrame]) -> DataFrame:
    """Find normalized key values with multiple raw spellings. Columns with the same name are pooled."""
    unpivoted_df = union_all(
        df.unpivot([], None, "key_name", "spelling") for df in key_dfs
    )
    counts_df = unpivoted_df.groupBy("key_name", "spelling").count()
    spellings_df = normalize_keys(
        counts_df.withColumn("key_value", col("spelling")), ["key_value"]
    )
    return (
        drop_null_keys(add_optimizer_barrier(spellings_df, "spellings"), ["key_value"])
        .groupBy("key_name", "key_value")
        .agg(
            count("*").alias("spelling_count"),
            F.sum("count").alias("row_count"),
            min_by("spelling", struct(-col("count"), "spelling")).alias("top_spelling"),
        )
        .filter("spelling_count > 1")
    )
