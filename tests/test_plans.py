"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from axlemart.jobs import discover_jobs


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans(spark, sample_data, configure):
    """Return a function that runs a job and collects the physical plans of its writes and its result."""
    configure(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def collect_plans(job_name: str) -> str:
        write_plans = []
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, path):
            write_plans.append(get_executed_plan(writer._df))
            original_parquet(writer, path)

        with mock.patch.object(DataFrameWriter, "parquet", parquet_spy):
            result_df = discover_jobs()[job_name](spark, str(sample_data / "sf0.001"))
        return "\n".join([*write_plans, get_executed_plan(result_df)])

    return collect_plans


@pytest.mark.parametrize(
    "job",
    ["build_star", "location_scorecard", "match_unrated_models", "nearest_station"],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(plans, job):
    plan_text = plans(job)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow", plan_text
    )
    # Only partial aggregates may be shuffled to a single partition.
    assert all(
        "Aggregate" in child
        for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan_text)
    )


def test_duplicate_tolerant_report_prunes_unused_columns(plans):
    (columns,) = re.findall(
        "ReadSchema: struct<(.*)>", plans("monthly_complaint_trend")
    )
    assert columns == "complaint_id:bigint,make:string,date_received:string"


def test_fact_build_scans_free_text_once_without_shuffling_it(plans):
    lines = [
        line
        for line in plans("fact_complaints").splitlines()
        if "complaint_description" in line
    ]
    assert sum("FileScan" in line for line in lines) == 1
    assert not any("Exchange" in line or "Aggregate" in line for line in lines)


def test_top_k_limit_is_applied_before_shuffle(plans):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        plans("efficiency_leaders"),
    )


def test_dataset_filter_is_pushed_down_to_downloads_scan(plans):
    assert re.search(
        r"PushedFilters: .*EqualTo\(dataset_key,economy_csv\).*payload",
        plans("csv_schema_drift"),
    )
