"""Upserts on plain Parquet, with a cost that scales with batch size rather than table size."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from axlemart.operators.joins import null_safe_join, anti_join
from axlemart.operators.ranking import first_per_key
from axlemart.storage import paths

BUCKET_COLUMN = "_bucket"
NUM_BUCKETS = 1024

# Parquet skips pages using their min/max bucket statistics, so smaller pages improve data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2000"}

_DELETED_COLUMN = "_deleted"
_PATH_COLUMN = "_path"
_COMPLETE = "_COMPLETE"
_PART_NAME_PATTERN = re.compile(r"(\d+)-(snapshot|changes)")


def _part_name(batch_id: int, part_type: str) -> str:
    return f"{batch_id:010d}-{part_type}"


class KeyedTable:
    """A merge-on-read table with one row per key, updated in numbered batches.

    Each batch writes only its changed rows to its own directory, which becomes visible once its commit
    marker exists. A crash therefore preserves the previous state, and a rerun overwrites its own output.
    After ``max_changes`` change directories, the next batch also compacts the table into a full snapshot to
    bound read cost. Once a later batch is committed, directories before that snapshot are never read again.

    If ``bucket_by`` is set to a subset of the keys, each file is sorted by the hash bucket of those columns.
    ``read_near`` can then skip the buckets that a batch does not affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        max_changes: int = 16,
        bucket_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self.max_changes = max_changes
        self.bucket_by = list(bucket_by)
        self._schema: StructType | None = None

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current state, or the state prior to batch ``before``. Return None if there is none yet."""
        parts = self._live_parts(before)
        return self._resolve(parts).drop(BUCKET_COLUMN) if parts else None

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame | None:
        """Like ``read``, but scan only the buckets that the materialized ``df`` hashes to, keeping ``BUCKET_COLUMN``."""
        parts = self._live_parts(before)
        if not parts:
            return None
        buckets = [
            str(bucket) for (bucket,) in df.select(self._bucket()).distinct().collect()
        ]
        return self._resolve(
            parts, f"{BUCKET_COLUMN} IN ({', '.join(buckets) or 'NULL'})"
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        parts = self._live_parts(None)
        return int(_PART_NAME_PATTERN.fullmatch(parts[-1])[1]) if parts else None

    def next_batch(self) -> int:
        """Return the next batch ID, starting at 1. The ID of an uncommitted batch is reused."""
        return (self.last_batch() or 0) + 1

    def upsert(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the written rows.

        ``replacing`` lists every key in the batch's scope exactly once. Those missing from ``df`` are deleted.
        """
        previous_parts = self._live_parts(batch_id)
        if not previous_parts:
            return self.replace(batch_id, df)
        changes_df = df.withColumn(_DELETED_COLUMN, lit(False))
        if replacing is not None:
            changes_df = null_safe_join(
                replacing, changes_df, self.keys, "left"
            ).fillna(True, [_DELETED_COLUMN])
        name = _part_name(batch_id, "changes")
        written_df = self._write_part(
            name, changes_df.select(*df.columns, _DELETED_COLUMN)
        )
        if len(previous_parts) > self.max_changes:
            self.replace(
                batch_id, self._resolve([*previous_parts, name]).drop(BUCKET_COLUMN)
            )
        return written_df.filter(~col(_DELETED_COLUMN)).drop(
            _DELETED_COLUMN, BUCKET_COLUMN
        )

    def replace(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Replace the table contents with a snapshot of ``df`` and return the written rows."""
        snapshot_df = df.withColumn(_DELETED_COLUMN, lit(False))
        return self._write_part(_part_name(batch_id, "snapshot"), snapshot_df).drop(
            _DELETED_COLUMN, BUCKET_COLUMN
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(NUM_BUCKETS)).cast("int")

    def _write_part(self, name: str, df: DataFrame) -> DataFrame:
        if self.bucket_by:
            df = df.withColumn(BUCKET_COLUMN, self._bucket()).sortWithinPartitions(
                BUCKET_COLUMN
            )
        df.write.options(**_SMALL_PAGE_OPTIONS).mode("overwrite").parquet(
            paths.join(self.folder, name)
        )
        paths.write_text(self.spark, paths.join(self.folder, name, _COMPLETE), "")
        self._schema = df.schema
        return self._read_parts(name)

    def _live_parts(self, before: int | None) -> list[str]:
        """List the latest committed snapshot, followed by the change directories committed after it."""
        parts = []
        for name in reversed(paths.list_names(self.spark, self.folder)):
            match = _PART_NAME_PATTERN.fullmatch(name)
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if paths.exists(self.spark, paths.join(self.folder, name, _COMPLETE)):
                parts.insert(0, name)
                if match[2] == "snapshot":
                    break
        return parts

    def _read_parts(self, *names: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*[paths.join(self.folder, name) for name in names])
        self._schema = df.schema
        return df

    def _resolve(self, parts: Sequence[str], predicate: str = "true") -> DataFrame:
        snapshot_part, *change_parts = parts
        df = self._read_parts(snapshot_part).filter(predicate)
        if change_parts:
            # Directory names start with the zero-padded batch ID, so paths sort in batch order.
            changes_df = (
                self._read_parts(*change_parts)
                .filter(predicate)
                .withColumn(_PATH_COLUMN, col("_metadata.file_path"))
            )
            latest_df = (
                first_per_key(changes_df, self.keys, [desc(_PATH_COLUMN)])
                .filter(~col(_DELETED_COLUMN))
                .drop(_PATH_COLUMN)
            )
            df = anti_join(df, changes_df, self.keys).unionByName(latest_df)
        return df.drop(_DELETED_COLUMN)
