"""Warehouse storage layout and refresh orchestration."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from axlemart.concurrency import map_concurrently
from axlemart.operators.sets import create_local_table
from axlemart.plans import stages
from axlemart.plans.ingestion import IngestionBatch, RefreshRejectedError
from axlemart.plans.recipe import PipelineSpec
from axlemart.sinks.relational import ServingTarget, target_from_settings
from axlemart.sources.landing import fetch_sources, list_landed_files
from axlemart.sources.spec import SourceSpec
from axlemart.storage import paths
from axlemart.storage.layer import Layer
from axlemart.storage.releases import ReleaseStore

log = logging.getLogger(__name__)

STAGES = ("ingest", "profile", "clean", "model", "export")
RAW_PROFILE = "raw_profile"


class RefreshStoppedError(Exception):
    """Raised when the caller stops a refresh. Use ``Warehouse.resume`` to continue it."""


def _never_stop(step: str) -> bool:
    return False


class Warehouse:
    """Manage the layers under ``root``: ``landing``, ``raw``, ``processed``, ``curated``, ``exports``, ``reports``.

    Every refresh regenerates surrogate keys, so tables from different runs must not be mixed. The star schema
    and its exports are therefore published as atomic releases, and completed stages are checkpointed.

    A ``catalog`` overrides the pipeline spec's sources. The last ingested catalog is persisted and reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        recipe: PipelineSpec,
        target: ServingTarget | None = None,
        catalog: Sequence[SourceSpec] | None = None,
    ):
        self.spark = spark
        self.landing = paths.join(root, "landing")
        self.raw = Layer(spark, paths.join(root, "raw"))
        self.processed = Layer(spark, paths.join(root, "processed"))
        self.stars = ReleaseStore(spark, paths.join(root, "curated"))
        self.exports = ReleaseStore(spark, paths.join(root, "exports"))
        self.reports = Layer(spark, paths.join(root, "reports"))
        self.target = target or target_from_settings(spark, paths.join(root, "serving"))
        self._progress_file = paths.join(root, "finished_stages.txt")
        self._catalog_file = paths.join(root, "catalog.json")
        self._new_catalog = catalog
        if catalog is None and paths.exists(spark, self._catalog_file):
            catalog = [
                SourceSpec(**entry)
                for entry in json.loads(paths.read_text(spark, self._catalog_file))
            ]
        self.recipe = recipe if catalog is None else recipe.with_catalog(catalog)

    @property
    def curated(self) -> Layer:
        """The latest published release of the star schema."""
        return self.stars.current()

    def finished_stages(self) -> tuple[str, ...]:
        """Return the completed stages of the latest refresh."""
        if not paths.exists(self.spark, self._progress_file):
            return ()
        completed = paths.read_text(self.spark, self._progress_file).split()
        return tuple(name for name in STAGES if name in completed)

    def fetch(self, urls: Sequence[tuple[str, str]] = ()) -> DataFrame:
        """Download each source from its ``url``, unless overridden by (dataset key, URL) pairs in ``urls``.

        Returns the manifest for ``refresh``. Sources without a URL use the files in the landing directory.
        """
        sources = {spec.dataset_key: spec for spec in self.recipe.sources}
        if unknown_keys := dict(urls).keys() - sources.keys():
            raise RefreshRejectedError(
                f"Unknown dataset {min(unknown_keys)!r}; expected one of: {', '.join(sources)}"
            )
        specs = [replace(sources[dataset_key], url=url) for dataset_key, url in urls]
        specs += [
            spec
            for dataset_key, spec in sources.items()
            if dataset_key not in dict(urls)
        ]
        landed_df = list_landed_files(
            self.spark, [spec for spec in specs if not spec.url], self.landing
        )
        return fetch_sources(self.spark, specs, self.landing).unionByName(landed_df)

    def refresh(
        self,
        manifest_df: DataFrame | None = None,
        first: str = STAGES[0],
        last: str = STAGES[-1],
        should_stop: Callable[[str], bool] = _never_stop,
    ) -> dict[str, DataFrame]:
        """Run the stages from ``first`` to ``last`` and return the summary of each.

        ``manifest_df`` defaults to the landing directory's manifest. If a source is unavailable, the run is
        rejected before it changes anything. A stage failure aborts the run and leaves upstream layers and
        the published star schema unchanged. ``should_stop`` is called with the name of each stage and curated
        table before it is processed, and can abort the run in the same way, e.g. when a maintenance window closes.
        """
        start = STAGES.index(first)
        end = STAGES.index(last)
        if start > len(self.finished_stages()):
            raise RefreshRejectedError(
                f"Cannot start at {first!r} before all earlier stages have finished."
            )

        def check_stop(step: str) -> None:
            if should_stop(step):
                raise RefreshStoppedError(f"Stopped before {step}.")

        summaries = {}
        for index, name in enumerate(STAGES[start : end + 1], start):
            check_stop(name)
            log.info("Starting stage %s", name)
            summaries[name] = (
                self._ingest(manifest_df)
                if name == "ingest"
                else self._run_stage(name, check_stop)
            )
            self._record_progress(index + 1)
        return summaries

    def resume(self, manifest_df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Run the remaining stages. An interrupted stage is rerun in full."""
        remaining = STAGES[len(self.finished_stages()) :]
        return self.refresh(manifest_df, first=remaining[0]) if remaining else {}

    def inventory(self) -> DataFrame:
        """Return each stored table's ``row_count`` by ``layer``, with saved profile totals for raw tables."""
        layers = {"raw": self.raw, "processed": self.processed, "curated": self.curated}
        tables = [(layer, name) for layer in layers for name in layers[layer].names()]
        counts = map_concurrently(
            self.spark,
            lambda table: (*table, layers[table[0]].read(table[1]).count()),
            tables,
        )
        profile_df = (
            self.reports.read(RAW_PROFILE)
            .groupBy(lit("raw").alias("layer"), "table_name")
            .agg(
                F.sum("filled_count").alias("filled_values"),
                F.max("duplicate_rows").alias("duplicate_rows"),
            )
        )
        counts_df = create_local_table(
            self.spark, counts, "layer string, table_name string, row_count bigint"
        )
        return counts_df.join(profile_df, ["layer", "table_name"], "left")

    def _record_progress(self, completed_count: int) -> None:
        paths.write_text(
            self.spark,
            self._progress_file,
            "".join(f"{name}\n" for name in STAGES[:completed_count]),
        )

    def _ingest(self, manifest_df: DataFrame | None) -> DataFrame:
        manifest_df = (
            list_landed_files(self.spark, self.recipe.sources, self.landing)
            if manifest_df is None
            else manifest_df
        )
        batch = IngestionBatch(manifest_df, self.recipe.sources, self.raw, self.reports)
        self._record_progress(0)
        if self._new_catalog is not None:
            # URLs may contain access keys, so they are not persisted.
            entries = [asdict(replace(spec, url=None)) for spec in self._new_catalog]
            paths.write_text(
                self.spark, self._catalog_file, json.dumps(entries, indent=2)
            )
        # Omit file IDs so that records from a file downloaded twice are identical and get deduplicated.
        return batch.load(lineage=False)

    def _run_stage(self, name: str, check_stop: Callable[[str], None]) -> DataFrame:
        self._record_progress(STAGES.index(name))
        if name == "profile":
            return self.reports.write(RAW_PROFILE, stages.profile(self.raw))
        if name == "clean":
            return stages.clean(self.raw, self.processed, self.recipe)
        if name == "model":
            return stages.model(self.processed, self.stars, self.recipe, check_stop)
        with self.exports.publishing() as release:
            return stages.export(self.curated, release.folder, self.target)
