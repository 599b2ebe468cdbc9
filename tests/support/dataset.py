"""DuckDB views over a directory containing the six input tables."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa

from axlemart import definitions
from axlemart.vehicles.recipe import PIPELINE_SPEC
from tests.support import plain_reader

TABLES = (
    "complaints",
    "fuel_economy",
    "fuel_stations",
    "station_updates",
    "source_files",
    "source_catalog",
)


class Dataset:
    def __init__(self, folder: Path, **overrides: pa.Table):
        self.folder = folder
        self._database = duckdb.connect()
        for name in TABLES:
            if name in overrides:
                self._database.register(name, overrides[name])
            else:
                self._database.read_parquet(
                    str(folder / f"{name}.parquet")
                ).create_view(name)

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql))

    def defined(self, name: str) -> pa.Table:
        """Run the named SQL definition from the library and return its result."""
        return self.query(definitions.build_query(name))

    def records(self, name: str) -> list[dict]:
        """Return the rows of an input table or SQL definition as dicts."""
        return (
            self.query(f"SELECT * FROM {name}")
            if name in TABLES
            else self.defined(name)
        ).to_pylist()

    @cached_property
    def files(self) -> list[plain_reader.ParsedFile]:
        """All source files, parsed with the pure-Python reference reader."""
        catalog = {
            entry["dataset_key"]: entry for entry in self.records("source_catalog")
        }
        return [
            plain_reader.read(row, catalog.get(row["dataset_key"]))
            for row in self.records("source_files")
        ]

    @cached_property
    def star(self) -> dict[str, dict[tuple, dict]]:
        """The rows of each dimension and fact table, indexed by natural key."""
        tables, natural_keys = {}, {}
        for dim in PIPELINE_SPEC.dimensions:
            tables[dim.name] = {
                tuple(map(row.get, dim.columns)): row for row in self.records(dim.name)
            }
            natural_keys[dim.key] = {
                row[dim.key]: values for values, row in tables[dim.name].items()
            }
        for fact in PIPELINE_SPEC.facts:
            tables[fact.name] = {
                (
                    *(natural_keys[key].get(row[key]) for key in fact.foreign_keys),
                    *map(row.get, fact.attributes),
                ): row
                for row in self.records(fact.name)
            }
        return tables

    def readable(self, dataset_key: str) -> list[plain_reader.ParsedFile]:
        return [
            file
            for file in self.files
            if file.dataset_key == dataset_key and file.outcome == "ok"
        ]
