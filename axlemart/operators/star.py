"""Build conformed dimensions and aggregate fact tables from declarative specs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from axlemart.concurrency import map_concurrently
from axlemart.functions.names import all_present
from axlemart.operators.cleaning import drop_null_keys
from axlemart.operators.joins import lookup
from axlemart.operators.ordering import number_rows
from axlemart.operators.sets import union_distinct
from axlemart.storage.scratch import materialize


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


@dataclass(frozen=True)
class Measure:
    """A fact column ``name`` computed as ``aggregate(source)``, e.g. with ``F.count``, ``total`` or ``F.avg``."""

    name: str
    aggregate: Callable[[str], Column]
    source: str


@dataclass(frozen=True)
class Dimension:
    """A dimension built from the distinct ``columns`` of the staged ``sources``, with surrogate key ``key``.

    A row identifies a member only if all columns other than the ``optional`` ones are non-null.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    sources: tuple[str, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null for a row to identify a member."""
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True)
class Fact:
    """A fact table that aggregates ``measures`` from the staged ``source`` by its dimensions and attributes.

    ``key`` is the surrogate key column. ``headline`` names the measure whose sum is reported after a load.
    """

    name: str
    key: str | None
    source: str
    dimensions: tuple[Dimension, ...]
    attributes: tuple[str, ...]
    measures: tuple[Measure, ...]
    headline: str

    @property
    def foreign_keys(self) -> list[str]:
        """The surrogate key columns of the fact's dimensions."""
        return [dimension.key for dimension in self.dimensions]

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row, in the sort order used to assign surrogate keys."""
        return [*self.foreign_keys, *self.attributes]

    def unnumbered(self) -> Fact:
        """Return a copy without a surrogate key, which avoids a global sort."""
        return replace(self, key=None)

    def rolled_up(self, *dimensions: Dimension) -> Fact:
        """Return a copy rolled up to the given dimensions, for consumers that do not need the full grain."""
        return replace(self, key=None, dimensions=dimensions, attributes=())


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Iterable[Measure]
) -> DataFrame:
    """Aggregate the measures by ``keys``. Groups with null keys are kept."""
    return df.groupBy(*keys).agg(
        *[measure.aggregate(measure.source).alias(measure.name) for measure in measures]
    )


def members(dimension: Dimension, tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct dimension members found in the tables."""
    member_dfs = [
        drop_null_keys(table, dimension.required).select(*dimension.columns)
        for table in tables
    ]
    return union_distinct(member_dfs)


def build_dimension_table(
    dimension: Dimension, tables: Iterable[DataFrame]
) -> DataFrame:
    """Build a dimension table with deterministic surrogate keys, assigned from 1 in natural key order."""
    return number_rows(members(dimension, tables), dimension.columns, dimension.key)


def add_foreign_keys(
    df: DataFrame, dimension_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up each dimension's surrogate key. Unmatched rows are kept with a null foreign key."""
    keyed_df = df
    for dimension, table in dimension_tables.items():
        keyed_df = lookup(
            keyed_df,
            table.select(dimension.key, *dimension.columns),
            dimension.columns,
            like=df,
        )
    return keyed_df


def aggregate_by_natural_keys(fact: Fact, staged_df: DataFrame) -> DataFrame:
    """Aggregate staged rows to the fact's grain, using natural keys in place of surrogate keys.

    Rows that identify no dimension member will share a null foreign key, so they are grouped together here.
    """
    natural_keys = {
        name: when(all_present(dimension.required), col(name))
        for dimension in fact.dimensions
        for name in dimension.columns
    }
    return aggregate(
        staged_df.withColumns(natural_keys),
        [*natural_keys, *fact.attributes],
        fact.measures,
    )


def build_star(
    spark: SparkSession,
    table_specs: Sequence[Dimension | Fact],
    read_staged: Callable[[str], DataFrame],
    read_dimension_source: Callable[[str], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build and materialize the requested tables and the dimensions they depend on, keyed by table name.

    Each source is first aggregated to its fact's grain and materialized. Dimension builds and key lookups
    reuse that result, so the source is read once and the joins see one row per group. Sources that only
    supply dimension members are read with ``read_dimension_source``, if given, which need not deduplicate.
    """
    facts = [table for table in table_specs if isinstance(table, Fact)]
    dimension_groups = (
        table.dimensions if isinstance(table, Fact) else [table]
        for table in table_specs
    )
    dimensions = list(
        dict.fromkeys(dimension for group in dimension_groups for dimension in group)
    )

    def aggregate_source(fact: Fact) -> DataFrame:
        return materialize(
            aggregate_by_natural_keys(fact, read_staged(fact.source)), fact.source
        )

    aggregates_by_fact = dict(
        zip(facts, map_concurrently(spark, aggregate_source, facts))
    )

    def resolve_source(source: str, dimension: Dimension) -> DataFrame:
        for fact, df in aggregates_by_fact.items():
            if fact.source == source and dimension in fact.dimensions:
                return df
        return (read_dimension_source or read_staged)(source)

    def build_dimension(dimension: Dimension) -> DataFrame:
        return build_dimension_table(
            dimension,
            [resolve_source(source, dimension) for source in dimension.sources],
        )

    built_tables = dict(
        zip(dimensions, map_concurrently(spark, build_dimension, dimensions))
    )

    def build_fact(fact: Fact) -> DataFrame:
        keyed_df = add_foreign_keys(
            aggregates_by_fact[fact],
            {dim: built_tables[dim] for dim in fact.dimensions},
        )
        df = keyed_df.select(*fact.grain, *[measure.name for measure in fact.measures])
        return (
            number_rows(df, fact.grain, fact.key)
            if fact.key
            else materialize(df, fact.name)
        )

    built_tables.update(zip(facts, map_concurrently(spark, build_fact, facts)))
    return {table.name: df for table, df in built_tables.items()}
