"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from axlemart.functions.names import quote
from axlemart.functions.nested import row_digest
from axlemart.incremental.keyed import KeyedTable
from axlemart.operators.sets import create_local_table
from axlemart.operators.tuning import add_optimizer_barrier, repartition_small_scan
from axlemart.storage import paths
from axlemart.storage.scratch import temporary_tables


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    A job has no other state, so a new instance on the same folder resumes where the previous one stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="10 minutes"``.

        By default, micro-batches run back to back.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", self._path("progress")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def replay(self, history: DataFrame, num_slices: int = 3) -> None:
        """Stream the unprocessed rows of a stored table into the job through its ``inbox`` folder.

        Each slice is a separate run that resumes from the checkpoint, which bounds the batch size. Calling
        this again resumes an interrupted replay and picks up any rows added to the table.
        """
        replay_id = uuid.uuid4().hex[:12]
        inbox = self._path("inbox")
        staging_path = paths.join(self._path("waiting"), replay_id)
        digest = row_digest(history.schema).alias("_digest")
        if paths.list_names(self.spark, inbox):
            delivered = self.spark.read.schema(history.schema).parquet(
                inbox, recursiveFileLookup=True
            )
            history = history.select("*", digest).join(
                delivered.select(digest).distinct(), "_digest", "left_anti"
            )
            history = history.drop("_digest")
        # Unlike hashing the row, random assignment distributes duplicate rows evenly across slices.
        sliced = repartition_small_scan(
            history.withColumn("part", floor(rand(seed=0) * num_slices))
        )
        sliced.write.partitionBy("part").parquet(staging_path)
        paths.make_folder(self.spark, inbox)
        stream = self.spark.readStream.schema(history.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        for index in range(num_slices):
            if paths.exists(
                self.spark, partition_path := paths.join(staging_path, f"part={index}")
            ):
                paths.move(
                    self.spark,
                    partition_path,
                    paths.join(inbox, f"{replay_id}-{index}"),
                )
            self.catch_up(stream)

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output of all batches processed so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _path(self, name: str) -> str:
        return paths.join(self.folder, name)

    def _table(
        self, name: str, keys: Sequence[str], bucket_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), keys, bucket_by=bucket_by)

    def _for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Pass each batch's new or updated rows to ``write_batch``, then delete any scratch tables it created."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                write_batch(batch_df, batch_id)

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)

    def _rows_or_empty(self, table: KeyedTable, schema: str) -> DataFrame:
        df = table.read()
        return create_local_table(self.spark, [], schema) if df is None else df


def deduplicate_stream(
    stream: DataFrame, output_columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream on all columns, returning only ``output_columns`` if given.

    The state holds a 32-byte digest per row. Streaming ``dropDuplicates`` does no map-side deduplication
    and would shuffle all duplicates of a row to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(pc.unique(digests), value_set=digests))

    digest = row_digest(stream.schema).alias("_digest")
    hashed = add_optimizer_barrier(stream, "arrived").select(
        *map(quote, output_columns or stream.columns), digest
    )
    return (
        hashed.mapInArrow(deduplicate_within_batches, hashed.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
