"""Build row-level lineage from fact tables to their source files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from axlemart.concurrency import map_concurrently
from axlemart.functions.nested import row_digest
from axlemart.operators import cleaning
from axlemart.operators.joins import lookup, with_group_totals
from axlemart.operators.profiling import with_table_name
from axlemart.operators.sets import union_all
from axlemart.operators.staging import stage
from axlemart.operators.star import (
    Fact,
    Measure,
    aggregate_by_natural_keys,
    build_star,
    add_foreign_keys,
)
from axlemart.plans.recipe import PipelineSpec
from axlemart.sources.reader import (
    filter_files_by_source,
    read_with_common_types,
    union_by_name,
)
from axlemart.sources.unpacking import UnpackResult, unpack
from axlemart.storage.scratch import materialize

_LINEAGE_MEASURES = (
    Measure("held_rows", count, "file_id"),
    Measure("sole_rows", count_if, "is_sole"),
)


def build_fact_lineage(files: DataFrame, pipeline: PipelineSpec) -> DataFrame:
    """Return one row per fact row (``table_name``, ``fact_key``) and contributing ``file_id``.

    The keys match those produced by a refresh from the same files. ``held_rows`` counts the processed rows
    the file contributes to the fact row, and ``sole_rows`` counts those that would be lost without the file.
    """
    spark = files.sparkSession
    unpacked = unpack(filter_files_by_source(files, pipeline.sources), pipeline.sources)
    staged_tables = map_concurrently(
        spark,
        lambda source: _get_staged_rows_by_file(unpacked, pipeline, source),
        pipeline.staging,
    )
    staged_tables = dict(zip(pipeline.staging, staged_tables, strict=True))
    star = build_star(
        spark,
        pipeline.tables,
        lambda source: staged_tables[source].filter("file_id = first_file"),
    )

    def trace_lineage(fact: Fact) -> DataFrame:
        per_file_fact = replace(
            fact, attributes=(*fact.attributes, "file_id"), measures=_LINEAGE_MEASURES
        )
        counts_by_file = materialize(
            aggregate_by_natural_keys(per_file_fact, staged_tables[fact.source]),
            "holdings",
        )
        keyed_df = materialize(
            add_foreign_keys(
                counts_by_file, {dim: star[dim.name] for dim in fact.dimensions}
            ),
            "keyed",
        )
        lineage_df = lookup(
            keyed_df,
            star[fact.name].select(col(fact.key).alias("fact_key"), *fact.grain),
            fact.grain,
        )
        return with_table_name(
            fact.name,
            lineage_df.select("fact_key", "file_id", "held_rows", "sole_rows"),
        )

    return union_all(map_concurrently(spark, trace_lineage, pipeline.facts))


def _get_staged_rows_by_file(
    unpacked: UnpackResult, pipeline: PipelineSpec, source: str
) -> DataFrame:
    """Return each staged row once per file that contains it.

    ``first_file`` is the lowest ID among those files, and ``is_sole`` flags rows found in only one file.
    """
    table = pipeline.raw_table(source)
    stage_spec = pipeline.staging[source]
    raw_df = union_by_name(
        read_with_common_types(
            unpacked, [spec for spec in pipeline.sources if spec.table == table]
        )
    )
    cleaned_df = cleaning.clean_values(raw_df)
    # Identify duplicates before applying the rules, since that is when the cleaning stage deduplicates.
    hashed_df = cleaned_df.withColumn(
        "_row", row_digest(cleaned_df.drop("file_id").schema)
    )
    processed_df = cleaning.apply_rules(hashed_df, pipeline.rules_for(table))
    staged_df = materialize(
        stage(
            processed_df,
            replace(stage_spec, columns=(*stage_spec.columns, "file_id", "_row")),
        ).distinct(),
        source,
    )
    file_aggs = F.min("file_id").alias("first_file"), (count("*") == 1).alias("is_sole")
    return materialize(
        with_group_totals(staged_df, ["_row"], *file_aggs).drop("_row"), "held-rows"
    )
