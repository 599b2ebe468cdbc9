"""Reconcile totals and validate key integrity before a star schema is published."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, isnull, lit, when

from axlemart.functions.names import all_present
from axlemart.operators.cleaning import drop_null_keys
from axlemart.operators.sets import union_all
from axlemart.operators.star import Fact, total
from axlemart.plans.recipe import PipelineSpec
from axlemart.vehicles.recipe import (
    DIM_FUEL_TYPE,
    DIM_LOCATION,
    DIM_VEHICLE,
    FACT_COMPLAINTS,
    FACT_FUEL_STATIONS,
)

RELATIVE_TOLERANCE = 1e-9

# Fact -> check name -> (measure, dimension). A dimension, if set, limits the check to rows with no match in it.
TOTAL_CHECKS = {
    FACT_COMPLAINTS: {
        "complaint_count": ("complaint_count", None),
        "total_injuries": ("total_injuries", None),
        "total_deaths": ("total_deaths", None),
        "complaints_without_vehicle": ("complaint_count", DIM_VEHICLE),
        "complaints_without_location": ("complaint_count", DIM_LOCATION),
    },
    FACT_FUEL_STATIONS: {
        "station_count": ("station_count", None),
        "stations_without_location": ("station_count", DIM_LOCATION),
        "stations_without_fuel": ("station_count", DIM_FUEL_TYPE),
    },
}

TableReader = Callable[[str], DataFrame]


class KeyIntegrityError(Exception):
    """Raised when a star schema has surrogate key gaps, duplicate keys or orphaned foreign keys."""


def compare_totals(read_staged: TableReader, read_curated: TableReader) -> DataFrame:
    """Return the staged source and fact table totals for each check, and whether they match within tolerance."""
    totals_dfs = [
        _join_source_and_fact_totals(
            fact, read_staged(fact.source), read_curated(fact.name)
        )
        for fact in TOTAL_CHECKS
    ]
    within_tolerance = f"abs(staged_value - star_value) <= {RELATIVE_TOLERANCE} * least(abs(staged_value), abs(star_value))"
    return union_all(totals_dfs).withColumn(
        "passed", expr(f"staged_value = star_value OR {within_tolerance}")
    )


def _join_source_and_fact_totals(
    fact: Fact, source_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    measures = {measure.name: measure for measure in fact.measures}
    source_aggs, fact_aggs = [], []
    for check_name, (measure_name, dimension) in TOTAL_CHECKS[fact].items():
        unmatched_in_source = (
            ~all_present(dimension.required) if dimension else lit(True)
        )
        unmatched_in_fact = isnull(dimension.key) if dimension else lit(True)
        values = when(unmatched_in_source, col(measures[measure_name].source))
        source_aggs.append(
            measures[measure_name].aggregate(values).cast("double").alias(check_name)
        )
        fact_aggs.append(
            total(when(unmatched_in_fact, col(measure_name)))
            .cast("double")
            .alias(check_name)
        )
    source_totals_df = source_df.agg(*source_aggs).unpivot(
        [], None, "check_name", "staged_value"
    )
    return source_totals_df.join(
        fact_df.agg(*fact_aggs).unpivot([], None, "check_name", "star_value"),
        "check_name",
    )


def count_key_violations(recipe: PipelineSpec, read_curated: TableReader) -> DataFrame:
    """Count the rows that violate key constraints, per ``table_name`` and ``column_name``.

    Surrogate keys must be exactly 1 to N, and a foreign key must be null or exist in its dimension.
    """
    tables = {table.name: read_curated(table.name) for table in recipe.tables}

    def label_violations(table_name: str, key: str, count_df: DataFrame) -> DataFrame:
        labels = [lit(table_name).alias("table_name"), lit(key).alias("column_name")]
        return count_df.toDF("violations").select(*labels, "violations")

    violation_dfs = []
    for table in recipe.tables:
        df = tables[table.name]
        in_range = col(table.key).between(1, df.agg(F.count("*")).scalar())
        keys_df = df.select(when(in_range, col(table.key)).alias("valid_key"))
        violation_dfs.append(
            label_violations(
                table.name,
                table.key,
                keys_df.agg(F.count("*") - count_distinct("valid_key")),
            )
        )
    for fact in recipe.facts:
        for dimension in fact.dimensions:
            key_counts_df = (
                drop_null_keys(tables[fact.name], [dimension.key])
                .groupBy(dimension.key)
                .count()
            )
            orphans_df = key_counts_df.join(
                tables[dimension.name], dimension.key, "left_anti"
            )
            violation_dfs.append(
                label_violations(
                    fact.name, dimension.key, orphans_df.agg(total("count"))
                )
            )
    return union_all(violation_dfs)


def validate_key_integrity(recipe: PipelineSpec, read_curated: TableReader) -> None:
    """Raise ``KeyIntegrityError`` if ``count_key_violations`` reports any violations."""
    violations = (
        count_key_violations(recipe, read_curated).filter("violations > 0").collect()
    )  # At most one row per key column
    if violations:
        raise KeyIntegrityError(
            "; ".join(
                f"{table}.{key}: {count} bad rows" for table, key, count in violations
            )
        )
