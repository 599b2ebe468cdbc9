"""Unpack files of any format into one splittable table of record blocks, recording each file's outcome."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if

from axlemart.concurrency import run_concurrently
from axlemart.operators.joins import lookup
from axlemart.operators.ranking import first_per_key
from axlemart.sources.cells import JSON_OBJECT_SCHEMA
from axlemart.sources.landing import add_download_errors
from axlemart.sources.parts import FilePart, read_part
from axlemart.sources.spec import SourceSpec
from axlemart.sources.splitting import is_splittable, compute_record_ranges
from axlemart.sources.tasks import flat_map_files
from axlemart.storage.scratch import materialize

# Target input size per task. Above this size, delimited files are split and other files are streamed.
SLICE_BYTES = 64 << 20

# Small row groups let multiple tasks read the records of one large archive or document in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 << 20)}

_UNPACKED_SCHEMA = (
    f"file_id bigint, dataset_key string, header string, records array<string>, objects array<{JSON_OBJECT_SCHEMA}>, "
    "outcome string, member_name string, reason string, withdraws boolean"
)


@dataclass(frozen=True)
class UnpackResult:
    """The materialized result of ``unpack``.

    ``files`` has one row per file, with its ``outcome`` (``ok``, ``unsupported``, ``download_failed``,
    ``unreadable`` or ``no_data``), the archive's ``member_name`` and the ``header``, which is a delimited
    file's first record. ``blocks`` holds the delimited ``records`` or the ``objects`` of files whose
    outcome is ``ok``. ``rejected`` lists all other files, with the ``reason``.
    """

    files: DataFrame
    blocks: DataFrame
    rejected: DataFrame

    def of(self, spec: SourceSpec) -> UnpackResult:
        """Return the result filtered to one source."""
        in_source = col("dataset_key") == spec.dataset_key
        return UnpackResult(
            self.files.filter(in_source),
            self.blocks.filter(in_source),
            self.rejected.filter(in_source),
        )


def unpack(
    files: DataFrame, specs: Sequence[SourceSpec], slice_bytes: int = SLICE_BYTES
) -> UnpackResult:
    """Unpack a manifest of landed files, or a table of downloads with an inline ``payload`` column."""
    specs_by_key = {spec.dataset_key: spec for spec in specs}

    def unpack_part(part: dict) -> Iterator[dict]:
        return read_part(
            FilePart(**part), specs_by_key.get(part["dataset_key"]), slice_bytes
        )

    if "payload" in files.columns:
        parts = add_download_errors(files).select(
            "file_id", "dataset_key", "error", "payload"
        )
    else:
        parts = _partition_landed_files(files, specs, slice_bytes)
    unpacked = materialize(
        flat_map_files(parts, unpack_part, _UNPACKED_SCHEMA),
        "unpacked",
        _SMALL_ROW_GROUP_OPTIONS,
    )

    outcomes = unpacked.filter("outcome IS NOT NULL").drop(
        "records", "objects", "withdraws"
    )
    if "start" in parts.columns:
        outcomes = first_per_key(outcomes, ["file_id"], [asc_nulls_last("reason")])
    failures = outcomes.filter("outcome != 'ok'").select(
        "file_id", "dataset_key", "outcome", "reason"
    )
    invalidated_ids = unpacked.filter("withdraws").select("file_id")
    all_files, rejected, no_invalidated_files = run_concurrently(
        files.sparkSession,
        lambda: materialize(outcomes, "files"),
        lambda: materialize(failures, "rejected"),
        invalidated_ids.isEmpty,
    )
    blocks = unpacked.filter("outcome IS NULL").select(
        "file_id", "dataset_key", "header", "records", "objects"
    )
    if not no_invalidated_files:
        # Only a large file can fail after some of its blocks have been written, so this lookup table is small.
        blocks = lookup(
            blocks,
            materialize(invalidated_ids.distinct(), "withdrawn"),
            ["file_id"],
            "left_anti",
        )
    return UnpackResult(all_files, blocks, rejected)


def _partition_landed_files(
    manifest: DataFrame, specs: Sequence[SourceSpec], slice_bytes: int
) -> DataFrame:
    """Split large delimited files into byte ranges, and repartition all parts to about one slice per task."""
    parts = manifest.select(
        "file_id", "dataset_key", "error", "landing_path", "byte_count"
    )
    splittable = is_splittable(specs, slice_bytes)
    total_bytes, splittable_count = parts.agg(
        F.sum("byte_count"), count_if(splittable)
    ).first()
    num_tasks = max(
        parts.sparkSession.sparkContext.defaultParallelism,
        (total_bytes or 0) // SLICE_BYTES,
    )
    if splittable_count:
        ranges = compute_record_ranges(
            parts.filter(splittable), specs, slice_bytes, num_tasks
        )
        parts = parts.filter(~splittable).unionByName(ranges, allowMissingColumns=True)
    # Cluster blocks by source, so later scans of one source can skip the row groups of the others.
    return parts.repartition(num_tasks).sortWithinPartitions("dataset_key")
