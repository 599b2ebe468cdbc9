"""A layer is a folder of Parquet tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from axlemart.storage import paths
from axlemart.storage.scratch import get_output_folder, scratch_folder

TABLE_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Layer:
    """The Parquet tables in ``folder``. If it also holds other data, ``only`` limits which tables are listed."""

    spark: SparkSession
    folder: str
    only: tuple[str, ...] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Layer:
        """Return a new, empty layer in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, label))

    @classmethod
    def output(cls, spark: SparkSession, name: str) -> Layer:
        """Return the named layer in the output folder used by entry points."""
        return cls(spark, get_output_folder(spark, name))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return paths.join(self.folder, name + TABLE_SUFFIX)

    def names(self) -> list[str]:
        """List the existing tables, sorted by name. Subfolders are not searched."""
        entries = paths.list_names(self.spark, self.folder)
        tables = [
            entry.removesuffix(TABLE_SUFFIX)
            for entry in entries
            if entry.endswith(TABLE_SUFFIX)
        ]
        return [name for name in tables if self.only is None or name in self.only]

    def read(self, name: str) -> DataFrame:
        """Read the named table."""
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name, and return the names."""
        names = self.names()
        for name in names:
            self.read(name).createOrReplaceTempView(f"`{name}`")
        return names
