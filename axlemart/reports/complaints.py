"""Complaint reports by vehicle and component.

Window functions run on rows pre-aggregated by component. Components come from a fixed code list, so window
partitions stay small even when a single vehicle accounts for a third of all complaints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    posexplode,
    row_number,
    sort_array,
    when,
)

from axlemart.operators.cleaning import select_complete_rows, drop_null_keys
from axlemart.operators.joins import lookup
from axlemart.operators.sets import create_local_table
from axlemart.operators.tuning import repartition_for_fan_out
from axlemart.storage.scratch import materialize
from axlemart.vehicles.recipe import HAS_CASUALTIES_SQL, VEHICLE_COLUMNS


def _aggregate_by_complaint_and_vehicle(staged_df: DataFrame) -> DataFrame:
    """Aggregate by complaint and vehicle, adding the rollup depth from which each row counts as distinct.

    A complaint can list several vehicles. The first counts at every depth, and each later one from the depth
    where it differs from the previous row. Aggregating first limits the window to one row per vehicle, even
    for a skewed complaint ID.
    """
    group_keys = ("complaint_id", *VEHICLE_COLUMNS)
    totals_df = staged_df.groupBy(*group_keys).agg(
        count("complaint_id").alias("rows"),
        F.sum("injuries").alias("injuries"),
        F.sum("deaths").alias("deaths"),
    )
    window = Window.partitionBy("complaint_id").orderBy(*VEHICLE_COLUMNS)
    depths = [
        when(~col(key).eqNullSafe(lag(key).over(window)), depth)
        for depth, key in enumerate(group_keys)
    ]
    return totals_df.withColumn(
        "distinct_from", when(col("complaint_id").isNotNull(), coalesce(*depths))
    )


def rollup(staged_df: DataFrame) -> DataFrame:
    """Roll up complaint totals at ``depth`` 0 (grand total), 1 (make), 2 (model) and 3 (model year)."""
    measures = (
        "complaint_count",
        "distinct_complaints",
        "total_injuries",
        "total_deaths",
    )
    # A placeholder row guarantees a grand total on empty input. Other groups containing only that row are dropped.
    placeholder_df = create_local_table(
        staged_df.sparkSession, [(None,)], "rows bigint"
    )
    totals_df = _aggregate_by_complaint_and_vehicle(staged_df).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    depth = len(VEHICLE_COLUMNS) - bit_count(grouping_id())
    rollup_df = totals_df.rollup(*VEHICLE_COLUMNS).agg(
        depth.alias("depth"),
        F.sum("rows").alias("complaint_count"),
        # Avoid count_distinct, which would shuffle every ID once per depth.
        count_if(col("distinct_from") <= depth).alias("distinct_complaints"),
        F.sum("injuries").alias("total_injuries"),
        F.sum("deaths").alias("total_deaths"),
    )
    return rollup_df.filter("depth = 0 OR complaint_count IS NOT NULL").select(
        "depth",
        *VEHICLE_COLUMNS,
        *[coalesce(name, lit(0)).alias(name) for name in measures],
    )


def get_top_components(staged_df: DataFrame, k: int = 3) -> DataFrame:
    """Return each vehicle's top ``k`` components by complaint count, with their share of its complaints."""
    valid_df = drop_null_keys(
        staged_df, [*VEHICLE_COLUMNS, "component", "complaint_id"]
    )
    counts_df = valid_df.groupBy(*VEHICLE_COLUMNS, "component").agg(
        count("*").alias("complaint_count")
    )
    vehicle_window = Window.partitionBy(*VEHICLE_COLUMNS)
    return counts_df.select(
        *VEHICLE_COLUMNS,
        row_number()
        .over(vehicle_window.orderBy(desc("complaint_count"), "component"))
        .alias("component_rank"),
        "component",
        "complaint_count",
        (col("complaint_count") / F.sum("complaint_count").over(vehicle_window)).alias(
            "complaint_share"
        ),
    ).filter(col("component_rank") <= k)


def summarize_incident_severity(details_df: DataFrame) -> DataFrame:
    """Summarize crashes, fires and casualties by make, deduplicating values repeated across a complaint's rows."""
    incidents_df = (
        drop_null_keys(details_df, ["complaint_id"])
        .groupBy("make", "complaint_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("injuries", "deaths", "crash", "fire")
            ]
        )
    )
    return incidents_df.groupBy("make").agg(
        count("*").alias("incident_count"),
        count_if("crash").alias("crash_count"),
        count_if("fire").alias("fire_count"),
        F.sum("injuries").alias("total_injuries"),
        F.sum("deaths").alias("total_deaths"),
        avg(expr(HAS_CASUALTIES_SQL).cast("int")).alias("harm_rate"),
    )


def reporting_ratio(staged_df: DataFrame, min_reports: int = 3) -> DataFrame:
    """Compute the proportional reporting ratio (PRR) for each vehicle and component.

    The PRR is a component's share of one vehicle's reports divided by its share of all other vehicles' reports.
    """
    deduped_df = select_complete_rows(
        staged_df, ["complaint_id", *VEHICLE_COLUMNS, "component"]
    ).distinct()
    counts_df = materialize(
        deduped_df.groupBy(*VEHICLE_COLUMNS, "component").agg(
            count("*").alias("reports")
        ),
        "reports",
    )
    vehicle_totals_df = counts_df.withColumn(
        "vehicle_reports", F.sum("reports").over(Window.partitionBy(*VEHICLE_COLUMNS))
    )
    component_totals_df = materialize(
        counts_df.groupBy("component").agg(F.sum("reports").alias("component_reports")),
        "components",
    )
    baseline_share_sql = (
        "try_divide(component_reports - reports, all_reports - vehicle_reports)"
    )
    return (
        lookup(
            vehicle_totals_df.filter(col("reports") >= min_reports),
            component_totals_df,
            ["component"],
        )
        .withColumn(
            "all_reports", component_totals_df.agg(F.sum("component_reports")).scalar()
        )
        .withColumn(
            "reporting_ratio",
            expr(f"try_divide(reports / vehicle_reports, {baseline_share_sql})"),
        )
        .drop("component_reports", "all_reports")
    )


def compute_component_cooccurrence(staged_df: DataFrame) -> DataFrame:
    """How often two components are named in one complaint, and the lift over chance.

    Complaints are first counted by their set of components. There are few different sets, so only those
    are expanded, and no rows are ever joined with each other.
    """
    baskets_df = materialize(
        select_complete_rows(staged_df, ["complaint_id", "component"])
        .groupBy("complaint_id")
        .agg(sort_array(collect_set("component")).alias("components"))
        .groupBy("components")
        .agg(count("*").alias("complaints")),
        "baskets",
    )
    exploded_df = baskets_df.select(
        "*", posexplode("components").alias("position", "component_a")
    )
    component_counts_df = materialize(
        exploded_df.groupBy("component_a").agg(F.sum("complaints").alias("count_a")),
        "components",
    )
    pair_counts_df = (
        repartition_for_fan_out(exploded_df)
        .withColumn(
            "component_b",
            expr("explode(slice(components, position + 2, size(components)))"),
        )
        .groupBy("component_a", "component_b")
        .agg(F.sum("complaints").alias("pair_count"))
    )
    total_complaints = baskets_df.agg(F.sum("complaints")).scalar()
    return (
        pair_counts_df.join(component_counts_df, "component_a")
        .join(component_counts_df.toDF("component_b", "count_b"), "component_b")
        .select("component_a", "component_b", "pair_count", "count_a", "count_b")
        .withColumn(
            "lift",
            col("pair_count") / col("count_a") * total_complaints / col("count_b"),
        )
    )
