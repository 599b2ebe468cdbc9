"""Relational serving targets. Loads overwrite a table's schema and data, so they are idempotent."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from axlemart.concurrency import map_concurrently
from axlemart.functions.names import quote
from axlemart.operators.cleaning import get_columns_of_type
from axlemart.storage import paths
from axlemart.storage.releases import ReleaseStore

URL_SETTING = "spark.axlemart.serving.url"
DATABASE_SETTING = "spark.axlemart.serving.database"


class ServingTarget(Protocol):
    """Interface for a database that stores the serving tables."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop the table if it exists and recreate it from ``df``."""

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace a set of related tables. A partial failure never leaves a mix of old and new data."""

    def read(self, name: str) -> DataFrame:
        """Read a loaded table."""


@dataclass(frozen=True)
class CatalogTarget:
    """A database in the session's catalog, with table files stored under ``location``."""

    spark: SparkSession
    database: str
    location: str

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's files and its catalog entry."""
        # Without an explicit path, Spark rejects existing files not registered in the catalog, e.g. after a restart.
        writer = df.write.option("path", paths.join(self._create_database(), name))
        writer.saveAsTable(self._identifier(name), format="parquet", mode="overwrite")

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write all tables to a new release before pointing the catalog entries at it."""
        with ReleaseStore(self.spark, self._create_database()).publishing() as release:
            map_concurrently(
                self.spark, lambda name: release.write(name, tables[name]), tables
            )
        for name in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._identifier(name)}")
        for name, df in tables.items():
            self.spark.catalog.createTable(
                self._identifier(name), release.path(name), "parquet", df.schema
            )

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self._identifier(name))

    def _create_database(self) -> str:
        location = paths.qualify_path(self.spark, self.location)
        create_sql = (
            f"CREATE DATABASE IF NOT EXISTS {quote(self.database)} LOCATION :location"
        )
        self.spark.sql(create_sql, args={"location": location})
        return location

    def _identifier(self, name: str) -> str:
        return f"{quote(self.database)}.{quote(name)}"


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC database reachable from every executor. ``connections`` caps concurrent connections per table."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop, recreate and load the table using the database's native column types."""
        options = {
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self.options,
        }
        df.write.jdbc(self.url, name, mode="overwrite", properties=options)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Empty all tables before loading any, since JDBC has no portable way to swap them atomically."""
        for name, df in tables.items():
            self.replace(name, df.limit(0))
        map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, range-partitioned on its first integer column (if any) for parallel reads."""
        read_jdbc = partial(
            self.spark.read.jdbc, self.url, properties=dict(self.options)
        )
        df = read_jdbc(name)
        integer_columns = get_columns_of_type(df, IntegralType)
        if not integer_columns:
            return df
        column = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(integer_columns[0])
        lower, upper = read_jdbc(
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}) bounds"
        ).first()
        return read_jdbc(
            name, integer_columns[0], lower or 0, upper or 0, self.connections
        )


def target_from_settings(spark: SparkSession, location: str) -> ServingTarget:
    """Build a serving target from the JDBC URL or catalog database in the session configuration.

    If neither is set, default to a catalog database named after a hash of ``location``.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return JdbcTarget(spark, url)
    default_database = f"axlemart_{hashlib.sha256(paths.qualify_path(spark, location).encode()).hexdigest()[:12]}"
    return CatalogTarget(
        spark, spark.conf.get(DATABASE_SETTING, default_database), location
    )
