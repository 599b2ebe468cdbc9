"""Detect invalid or conflicting complaint records that would distort the fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnotnull, isnull, when
from pyspark.sql.types import StringType

from axlemart.concurrency import run_concurrently
from axlemart.functions.names import all_present, quote
from axlemart.functions.parsing import parse_number
from axlemart.functions.text import key_form
from axlemart.operators import cleaning
from axlemart.operators.joins import lookup
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import VEHICLE_COLUMNS

ACCEPTED = "complaints_accepted"
QUARANTINED = "complaints_quarantined"


def add_quarantine_reasons(complaints_df: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing why a row would be uncounted, unmatched or zero-filled in the star schema."""
    make, model, year = temp_columns = [f"_{name}" for name in VEHICLE_COLUMNS]
    df = complaints_df.withColumns(dict(zip(temp_columns, map(col, VEHICLE_COLUMNS))))
    failure_conditions = {
        "no_complaint_id": isnull("complaint_id"),
        "no_vehicle": ~all_present(temp_columns),
        "no_location": isnull(key_form("state")),
        "bad_injuries": isnotnull("injuries") & isnull(parse_number("injuries")),
        "bad_deaths": isnotnull("deaths") & isnull(parse_number("deaths")),
    }
    normalized_df = cleaning.normalize_keys(df, [make, model], strip=False)
    typed_df = cleaning.coerce_whole(normalized_df, [year], strip=False)
    return typed_df.withColumn(
        "reasons", _concat_matching_names(failure_conditions)
    ).drop(*temp_columns)


def quarantine(complaints_df: DataFrame, layer: Layer) -> DataFrame:
    """Write complaints to accepted and quarantined tables, and return the quarantined rows."""
    flagged_df = materialize(add_quarantine_reasons(complaints_df), "judged")
    _, quarantined_df = run_concurrently(
        layer.spark,
        lambda: layer.write(
            ACCEPTED, flagged_df.filter("reasons = ''").drop("reasons")
        ),
        lambda: layer.write(QUARANTINED, flagged_df.filter("reasons != ''")),
    )
    return quarantined_df


def find_conflicting_versions(raw_df: DataFrame, key: str) -> DataFrame:
    """Find values of a numeric ``key`` with multiple rows after cleaning, and report which columns differ.

    A key-only scan finds the few duplicate keys first, so only their rows are cleaned and compared.
    """
    duplicate_keys_df = materialize(
        raw_df.groupBy(key).count().filter("count > 1").select(key), "repeated-keys"
    )
    versions_df = cleaning.clean(lookup(raw_df, duplicate_keys_df, [key], "left_semi"))
    string_columns = cleaning.get_columns_of_type(versions_df, StringType)
    value_columns = [name for name in versions_df.columns if name != key]

    def has_conflict(expr: str) -> Column:
        return F.expr(
            f"count({expr}) > 0 AND (count({expr}) < count(*) OR min({expr}) != max({expr}))"
        )

    uppercased_sql = ", ".join(
        f"upper({quote(name)})" if name in string_columns else quote(name)
        for name in value_columns
    )
    return (
        versions_df.groupBy(key)
        .agg(
            count("*").alias("version_count"),
            _concat_matching_names(
                {name: has_conflict(quote(name)) for name in value_columns}
            ).alias("differing_columns"),
            (~has_conflict(f"struct({uppercased_sql})")).alias("case_only"),
        )
        .filter("version_count > 1")
    )


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated list of the names whose condition is true."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
