"""Shared table access for the vehicle warehouse jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators import cleaning
from axlemart.operators.staging import stage
from axlemart.operators.star import Dimension, Fact, build_star
from axlemart.plans import stages
from axlemart.plans.recipe import get_processed_table_name
from axlemart.plans.warehouse import Warehouse
from axlemart.sources.spec import SourceSpec, read_catalog
from axlemart.storage.layer import Layer
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    RAW_TABLE_NAMES,
    PIPELINE_SPEC,
    STAGED_DETAILS,
    STATION_UPDATES,
    complaint_details,
)


class Mart:
    """Read-only access to ``data_dir``, which is either a refreshed warehouse or a folder of raw tables.

    Completed layers are read from storage. Other layers are derived from the raw tables on demand.
    This lets a scheduled report scan only a few stored columns, while the same report can also run on
    an extract that has not been refreshed. ``data_dir`` is never written to.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, data_dir, PIPELINE_SPEC)
        self._finished = self._warehouse.finished_stages()
        self._inputs = Layer(spark, data_dir)
        self.recipe = self._warehouse.recipe

    def downloads(self) -> DataFrame:
        """Read the ``source_files`` table, which has one row per download with its binary content."""
        return self._inputs.read("source_files")

    def catalog(self) -> list[SourceSpec]:
        """Read the source specs from the ``source_catalog`` table."""
        return read_catalog(self._inputs.read("source_catalog"))

    def raw_layer(
        self, in_plain_folder: tuple[str, ...] = (*RAW_TABLE_NAMES, STATION_UPDATES)
    ) -> Layer:
        """Return the raw layer. A plain folder also holds other data, so it is limited to ``in_plain_folder``."""
        return (
            self._warehouse.raw
            if self._finished
            else replace(self._inputs, only=in_plain_folder)
        )

    def raw(self, table: str) -> DataFrame:
        """Read a raw table."""
        return self.raw_layer().read(self.recipe.raw_table(table))

    def raw_tables(self) -> dict[str, DataFrame]:
        """Return the three raw tables that feed the star schema, keyed by name."""
        return {table: self.raw(table) for table in RAW_TABLE_NAMES}

    def processed(
        self, table: str, repeats_ok: bool = False, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the cleaned rows of a raw table, including at least ``columns``.

        Set ``repeats_ok`` if duplicate rows do not affect the job's result. Deriving the table then skips
        deduplication, which avoids a shuffle and allows column pruning.
        """
        if "clean" in self._finished:
            return self._warehouse.processed.read(
                get_processed_table_name(self.recipe.raw_table(table))
            )
        df = cleaning.clean_values(self.raw(table))
        if not repeats_ok:
            df = cleaning.drop_repeats(df, columns)
        return cleaning.apply_rules(df, PIPELINE_SPEC.rules_for(table))

    def processed_layer(self) -> Layer:
        """Return the materialized processed tables that feed the star schema, for jobs that read them repeatedly."""
        if "clean" in self._finished:
            return self._warehouse.processed
        scratch_layer = Layer.scratch(self.spark, "processed")
        source_layer = replace(
            self.raw_layer(), only=tuple(map(self.recipe.raw_table, RAW_TABLE_NAMES))
        )
        stages.clean(source_layer, scratch_layer, self.recipe)
        return scratch_layer

    def staged(self, table: str, repeats_ok: bool = False) -> DataFrame:
        """Return a table staged for the star schema."""
        spec = PIPELINE_SPEC.staging[table]
        return stage(self.processed(table, repeats_ok, spec.source_columns), spec)

    def complaint_details(self, repeats_ok: bool = False) -> DataFrame:
        """Return staged complaints with their dates, flags, VIN and mileage."""
        return complaint_details(
            self.processed(COMPLAINTS, repeats_ok, STAGED_DETAILS.source_columns)
        )

    def star(self, *tables: Dimension | Fact) -> list[DataFrame]:
        """Return tables from one star schema. A stored fact may have a finer grain than the requested rollup."""
        if "model" in self._finished:
            return [self._warehouse.curated.read(table.name) for table in tables]
        dfs_by_name = build_star(
            self.spark, tables, self.staged, partial(self.staged, repeats_ok=True)
        )
        return [dfs_by_name[table.name] for table in tables]
