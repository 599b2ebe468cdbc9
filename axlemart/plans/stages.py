"""Post-ingestion pipeline stages. Each reads one layer, writes the next, and returns a summary."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from axlemart.concurrency import map_concurrently, run_concurrently
from axlemart.functions.names import all_present, quote
from axlemart.operators import cleaning
from axlemart.operators.profiling import with_table_name, table_profile
from axlemart.operators.repeats import split_by_duplicate_candidacy
from axlemart.operators.sets import create_local_table, union_all
from axlemart.operators.staging import stage
from axlemart.operators.star import Dimension, Fact, build_star, total
from axlemart.plans.recipe import PipelineSpec, get_processed_table_name
from axlemart.sinks.csv import read_csv, write_csv
from axlemart.sinks.ddl import build_create_table_ddl
from axlemart.sinks.relational import ServingTarget
from axlemart.storage import paths
from axlemart.storage.layer import Layer
from axlemart.storage.releases import ReleaseStore
from axlemart.storage.scratch import temporary_tables

_PROFILE_SCHEMA = (
    "table_name string, column_name string, ordinal int, data_type string, missing_count bigint, "
    "filled_count bigint, missing_rank int, row_count bigint, column_count int, duplicate_rows bigint"
)
_CLEAN_SUMMARY_SCHEMA = (
    "table_name string, output_name string, raw_rows bigint, duplicate_rows bigint, filtered_rows bigint, "
    "processed_rows bigint"
)
_EXPORT_SUMMARY_SCHEMA = (
    "table_name string, csv_rows bigint, table_rows bigint, ddl string"
)


def profile(layer: Layer) -> DataFrame:
    """Profile each table's shape, types, missing values and duplicate rows, returning one row per column."""
    profiles = [
        with_table_name(name, table_profile(layer.read(name))) for name in layer.names()
    ]
    return union_all([create_local_table(layer.spark, [], _PROFILE_SCHEMA), *profiles])


def clean(raw: Layer, processed: Layer, recipe: PipelineSpec) -> DataFrame:
    """Clean and deduplicate each raw table, and return its raw, duplicate, filtered and processed row counts."""

    def clean_table(name: str) -> tuple:
        raw_df = raw.read(name)
        observation = Observation()
        unique_df, candidates_df = map(
            cleaning.clean_values, split_by_duplicate_candidacy(raw_df)
        )
        df = cleaning.normalize_negative_zeros(unique_df).unionByName(
            cleaning.drop_repeats(candidates_df)
        )
        # Observe in the write stage, where Spark counts each partition once regardless of task retries.
        df = df.observe(observation, F.count("*").alias("rows"))
        output_df = processed.write(
            get_processed_table_name(name),
            cleaning.apply_rules(df, recipe.rules_for(name)),
        )
        raw_count, output_count = run_concurrently(
            raw.spark, raw_df.count, output_df.count
        )
        distinct_count = observation.get["rows"] if raw_count else 0
        return (
            name,
            get_processed_table_name(name),
            raw_count,
            raw_count - distinct_count,
            distinct_count - output_count,
            output_count,
        )

    with temporary_tables(raw.spark):
        return create_local_table(
            raw.spark,
            map_concurrently(raw.spark, clean_table, raw.names()),
            _CLEAN_SUMMARY_SCHEMA,
        )


def staged_table(processed: Layer, recipe: PipelineSpec, source: str) -> DataFrame:
    """Stage a source's processed table for the star schema. An absent source yields an empty table."""
    spec = recipe.staging[source]
    if source in recipe.absent:
        schema = recipe.absent[source] or ", ".join(
            f"{quote(name)} string" for name in spec.source_columns
        )
        return stage(create_local_table(processed.spark, [], schema), spec)
    return stage(
        processed.read(get_processed_table_name(recipe.raw_table(source))), spec
    )


def model(
    processed: Layer,
    releases: ReleaseStore,
    recipe: PipelineSpec,
    before_write: Callable[[str], None] = lambda name: None,
) -> DataFrame:
    """Build the star schema, and publish all its tables as one release."""
    tables = build_star(
        releases.spark, recipe.tables, partial(staged_table, processed, recipe)
    )
    return summarize_star_schema(
        recipe, publish_release(releases, tables, before_write).get
    )


def publish_release(
    releases: ReleaseStore,
    tables: Mapping[str, DataFrame],
    before_write: Callable[[str], None] = lambda name: None,
) -> dict[str, DataFrame]:
    """Atomically publish the tables as the next release, and return the persisted DataFrames by name."""
    with releases.publishing() as release:

        def write_table(name: str) -> DataFrame:
            before_write(name)
            return release.write(name, tables[name])

        return dict(zip(tables, map_concurrently(releases.spark, write_table, tables)))


def summarize_star_schema(
    recipe: PipelineSpec, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return each curated table's row count, count of rows with a null foreign key, and headline measure total."""

    def summarize_table(table: Dimension | Fact) -> DataFrame:
        is_fact = isinstance(table, Fact)
        metrics_df = read_table(table.name).agg(
            F.count("*").alias("row_count"),
            count_if(~all_present(table.foreign_keys if is_fact else [])).alias(
                "unmatched_rows"
            ),
            (total(table.headline) if is_fact else lit(None))
            .cast("double")
            .alias("measure_total"),
        )
        return with_table_name(table.name, metrics_df)

    return union_all(map(summarize_table, recipe.tables))


def export(curated: Layer, output_dir: str, target: ServingTarget) -> DataFrame:
    """Export each curated table as CSV, a DDL script and a relational table, and return row counts and DDL."""
    spark, names = curated.spark, curated.names()
    tables = dict(zip(names, map_concurrently(spark, curated.read, names)))

    def write_files(name: str) -> tuple[int, str]:
        df = tables[name]
        csv_dir = paths.join(output_dir, "csv", f"{name}.csv")
        write_csv(df, csv_dir)
        ddl = build_create_table_ddl(name, df.schema)
        paths.write_text(spark, paths.join(output_dir, "sql", f"{name}.sql"), ddl)
        return read_csv(spark, csv_dir, df.schema).count(), ddl

    def load_target() -> list[int]:
        target.replace_all(tables)
        return map_concurrently(spark, lambda name: target.read(name).count(), names)

    file_results, target_counts = run_concurrently(
        spark, lambda: map_concurrently(spark, write_files, names), load_target
    )
    rows = [
        (name, csv_count, count, ddl)
        for name, (csv_count, ddl), count in zip(names, file_results, target_counts)
    ]
    return create_local_table(spark, rows, _EXPORT_SUMMARY_SCHEMA)
