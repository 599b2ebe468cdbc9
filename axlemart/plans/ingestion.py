"""The first pipeline stage: validate a batch of source files, then overwrite the raw tables with it."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame

from axlemart.concurrency import map_concurrently, run_concurrently
from axlemart.operators.sets import create_local_table
from axlemart.sources.reader import (
    filter_files_by_source,
    read_with_common_types,
    union_by_name,
)
from axlemart.sources.spec import SourceSpec
from axlemart.sources.unpacking import unpack
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import materialize

log = logging.getLogger(__name__)

REJECTED_FILES = "rejected_files"
LOADED_SOURCES = "loaded_sources"

_SUMMARY_SCHEMA = (
    "dataset_key string, output_name string, source_name string, source_provider string, "
    "files_read bigint, files_rejected bigint, row_count bigint"
)


class RefreshRejectedError(ValueError):
    """Raised before a refresh starts if it would overwrite valid tables with incorrect or empty ones."""


class IngestionBatch:
    """A batch of source files, read into scratch tables.

    Invalid files contribute no rows and do not fail the batch. However, a source with previously loaded rows
    and no valid files is considered unavailable: ``RefreshRejectedError`` is raised and stored data is unchanged.
    """

    def __init__(
        self, files: DataFrame, specs: Sequence[SourceSpec], raw: Layer, reports: Layer
    ):
        self._specs = specs
        self._raw = raw
        self._reports = reports
        self._unpacked = unpack(filter_files_by_source(files, specs), specs)
        self._read, self._rejected = Counter(), Counter()
        for dataset_key, outcome, count in (
            self._unpacked.files.groupBy("dataset_key", "outcome").count().collect()
        ):
            (self._read if outcome == "ok" else self._rejected)[dataset_key] += count
        unavailable_sources = [
            spec
            for spec in specs
            if not self._read[spec.dataset_key] and self._has_stored_rows(spec)
        ]
        if unavailable_sources:
            raise RefreshRejectedError(
                f"These sources are down: {'; '.join(map(self._describe_outage, unavailable_sources))}"
            )

    def _has_stored_rows(self, spec: SourceSpec) -> bool:
        if spec.table not in self._raw.names() or self._raw.read(spec.table).isEmpty():
            return False
        # A shared table may contain only rows from other sources, so check the previous load summary.
        previous_summary = (
            self._reports.read(LOADED_SOURCES).collect()
            if LOADED_SOURCES in self._reports.names()
            else []
        )
        table_sources = {
            other.dataset_key for other in self._specs if other.table == spec.table
        }
        sources_with_rows = table_sources & {
            row.dataset_key for row in previous_summary if row.row_count
        }
        return not sources_with_rows or spec.dataset_key in sources_with_rows

    def _describe_outage(self, spec: SourceSpec) -> str:
        rejected_file = self._unpacked.of(spec).rejected.first()
        return f"{spec.dataset_key} ({rejected_file.reason if rejected_file else 'no source files'})"

    def load(self, lineage: bool = True) -> DataFrame:
        """Overwrite each source's raw table with uncleaned rows, including ``file_id`` if ``lineage`` is set.

        Sources with the same ``output_name`` share a table. Returns a summary of each source's provenance,
        file counts and row count. The summary and the rejected files, with reasons, are written as reports.
        """
        spark = self._raw.spark
        tables = dict.fromkeys(spec.table for spec in self._specs)
        table_summaries, _ = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark, lambda table: self._load_table(table, lineage), tables
            ),
            lambda: self._reports.write(REJECTED_FILES, self._unpacked.rejected),
        )
        summary = create_local_table(
            spark, chain.from_iterable(table_summaries), _SUMMARY_SCHEMA
        )
        self._reports.write(LOADED_SOURCES, summary.coalesce(1))
        return summary

    def _load_table(self, table: str, lineage: bool) -> list[tuple]:
        specs = [spec for spec in self._specs if spec.table == table]
        *leading_dfs, last_df = read_with_common_types(self._unpacked, specs)
        leading_dfs = [materialize(df, "records") for df in leading_dfs]
        df = union_by_name([*leading_dfs, last_df])
        written_df = self._raw.write(
            table, df if lineage or df.columns == ["file_id"] else df.drop("file_id")
        )
        row_counts = [df.count() for df in leading_dfs]
        return list(
            map(
                self._summarize,
                specs,
                [*row_counts, written_df.count() - sum(row_counts)],
            )
        )

    def _summarize(self, spec: SourceSpec, row_count: int) -> tuple:
        files_read = self._read[spec.dataset_key]
        files_rejected = self._rejected[spec.dataset_key]
        level = logging.INFO if files_read else logging.WARNING
        log.log(
            level,
            "Read %d files and rejected %d from %s",
            files_read,
            files_rejected,
            spec.provenance,
        )
        return (
            spec.dataset_key,
            spec.output_name,
            spec.source_name,
            spec.source_provider,
            files_read,
            files_rejected,
            row_count,
        )
