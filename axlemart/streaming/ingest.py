"""Append downloads to a raw table as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from axlemart.concurrency import run_concurrently
from axlemart.operators.sets import create_local_table
from axlemart.sources.reader import filter_files_by_source, read_records
from axlemart.sources.spec import SourceSpec
from axlemart.sources.unpacking import unpack
from axlemart.storage import paths
from axlemart.streaming.base import StreamJob


class SourceIngestJob(StreamJob):
    """Ingests a stream of downloads or manifest rows with the same logic as batch ingestion.

    Each batch writes its own partition of the raw and rejected-files tables and overwrites it on retry, so
    every file is ingested exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: SourceSpec):
        if not spec.columns:
            raise ValueError(
                "A streamed source must declare its columns, or their types could vary by batch."
            )
        super().__init__(spark, folder)
        self.spec = spec

    def result(self) -> DataFrame:
        """Return the raw table."""
        return self._all_batches("raw", f"file_id bigint, {self.spec.columns}")

    def rejected_files(self) -> DataFrame:
        """Return the files that produced no records, with the rejection reason."""
        return self._all_batches(
            "rejected",
            "file_id bigint, dataset_key string, outcome string, reason string",
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(
            filter_files_by_source(stream, [self.spec]), self._store
        )

    def _store(self, files: DataFrame, batch_id: int) -> None:
        unpacked = unpack(files, [self.spec])

        def write_partition(name: str, df: DataFrame) -> None:
            df.write.mode("overwrite").parquet(
                paths.join(self._path(name), f"_batch={batch_id}")
            )

        run_concurrently(
            self.spark,
            lambda: write_partition("raw", read_records(unpacked, self.spec)),
            lambda: write_partition("rejected", unpacked.rejected),
        )

    def _all_batches(self, name: str, schema: str) -> DataFrame:
        if not paths.exists(self.spark, self._path(name)):
            return create_local_table(self.spark, [], schema)
        return self.spark.read.parquet(self._path(name), mergeSchema=True).drop(
            "_batch"
        )
