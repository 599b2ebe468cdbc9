"""Read sources according to their specs and audit their files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from axlemart.sources.delimited import read_delimited, split_records
from axlemart.sources.documents import read_json, read_xml
from axlemart.sources.spec import DELIMITED_TYPES, SourceSpec
from axlemart.sources.unpacking import UnpackResult, unpack

_READERS = {
    **dict.fromkeys(DELIMITED_TYPES, read_delimited),
    "json_api": read_json,
    "xml": read_xml,
}


def read_records(
    unpacked: UnpackResult, spec: SourceSpec, widened: Mapping[str, str] | None = None
) -> DataFrame:
    """Read ``file_id`` and a source's columns, with ``widened`` type overrides. An invalid spec yields no rows."""
    source_data = unpacked.of(spec)
    if spec.problem():
        return source_data.blocks.select("file_id")
    return _READERS[spec.source_type](source_data, spec, widened or {})


def read_with_common_types(
    unpacked: UnpackResult, specs: Sequence[SourceSpec]
) -> list[DataFrame]:
    """Read sources that share a table, widening columns whose types conflict."""
    dfs = [read_records(unpacked, spec) for spec in specs]
    types_by_column = defaultdict(set)
    for df in dfs:
        for name, sql_type in df.dtypes:
            types_by_column[name].add(sql_type)
    widened = {
        name: "double" if types == {"bigint", "double"} else "string"
        for name, types in types_by_column.items()
        if len(types) > 1
    }
    return [read_records(unpacked, spec, widened) for spec in specs] if widened else dfs


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def read_source(files_df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Read the records from one source's files. Raises ``ValueError`` if the spec is invalid."""
    if spec_error := spec.problem():
        raise ValueError(f"Cannot read {spec.dataset_key}: {spec_error}")
    return read_records(unpack(filter_files_by_source(files_df, [spec]), [spec]), spec)


def filter_files_by_source(
    files_df: DataFrame, specs: Sequence[SourceSpec]
) -> DataFrame:
    """Return the files that belong to the given sources."""
    return files_df.filter(
        col("dataset_key").isin([spec.dataset_key for spec in specs])
    )


def get_delimited_specs(specs: Sequence[SourceSpec]) -> list[SourceSpec]:
    """Return the valid specs for delimited text sources."""
    return [
        spec
        for spec in specs
        if spec.source_type in DELIMITED_TYPES and not spec.problem()
    ]


def audit_files(unpacked: UnpackResult, specs: Sequence[SourceSpec]) -> DataFrame:
    """Return each file's outcome and its counts of retained, dropped (too long) and null-padded records."""
    delimited_specs = get_delimited_specs(specs)
    documents_df = unpacked.blocks.filter(
        ~col("dataset_key").isin([spec.dataset_key for spec in delimited_specs])
    )
    sizes_df = documents_df.selectExpr(
        "file_id", "size(objects) AS records", "0 AS excess"
    )
    for spec in delimited_specs:
        records_df = split_records(unpacked.of(spec), spec)
        sizes_df = sizes_df.union(
            records_df.selectExpr(
                "file_id", "1 AS records", "size(fields) - width AS excess"
            )
        )
    counts_df = sizes_df.groupBy("file_id").agg(
        expr("sum(IF(excess <= 0, records, 0)) AS row_count"),
        expr("count_if(excess > 0) AS long_records"),
        expr("count_if(excess < 0) AS short_records"),
    )
    outcomes_df = unpacked.files.select(
        "file_id", "dataset_key", "outcome", "member_name"
    )
    return outcomes_df.join(counts_df, "file_id", "left").fillna(0)
