"""Pipeline configuration: the sources, cleaning rules and star schema that define a warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from axlemart.operators.cleaning import GENERIC_RULES, CleaningRules
from axlemart.operators.staging import StageSpec
from axlemart.operators.star import Dimension, Fact
from axlemart.sources.spec import SourceSpec


@dataclass(frozen=True)
class PipelineSpec:
    """A pipeline's sources and star schema, with cleaning ``rules`` and ``staging`` keyed by raw table name.

    ``with_catalog`` populates the remaining fields: ``renamed`` maps staged sources to their raw table
    names, and ``absent`` maps sources missing from the catalog to their column schemas.
    """

    sources: tuple[SourceSpec, ...]
    rules: Mapping[str, CleaningRules]
    staging: Mapping[str, StageSpec]
    dimensions: tuple[Dimension, ...]
    facts: tuple[Fact, ...]
    renamed: Mapping[str, str] = field(default_factory=dict)
    absent: Mapping[str, str | None] = field(default_factory=dict)

    @property
    def tables(self) -> tuple[Dimension | Fact, ...]:
        """The curated table definitions, dimensions first."""
        return (*self.dimensions, *self.facts)

    def rules_for(self, table: str) -> CleaningRules:
        """Return cleaning rules by exact table name, then by first substring match, else the generic rules.

        For example, ``fuel_economy_2025`` uses the rules for ``fuel_economy``.
        """
        matching_rules = (rules for name, rules in self.rules.items() if name in table)
        return self.rules.get(table) or next(matching_rules, GENERIC_RULES)

    def raw_table(self, source: str) -> str:
        """Return the raw table name for a staged source."""
        return self.renamed.get(source, source)

    def with_catalog(self, catalog: Sequence[SourceSpec]) -> PipelineSpec:
        """Return a copy that builds the same star schema from the catalog's sources and table names.

        Entries that match a dataset in this spec inherit its rules and, unless they declare their own, its
        columns. Other entries use the generic rules. Datasets missing from the catalog are modelled as empty.
        """
        unmatched_specs = {spec.dataset_key: spec for spec in self.sources}
        sources = []
        renamed = {}
        for entry in catalog:
            if matched := unmatched_specs.pop(entry.dataset_key, None):
                renamed[matched.table] = entry.table
            sources.append(
                replace(entry, columns=matched.columns)
                if matched and not entry.columns
                else entry
            )
        rules = {entry.table: GENERIC_RULES for entry in catalog}
        rules |= {table: self.rules_for(source) for source, table in renamed.items()}
        absent = {
            spec.table: spec.columns
            for spec in unmatched_specs.values()
            if spec.table not in renamed
        }
        return replace(
            self, sources=tuple(sources), rules=rules, renamed=renamed, absent=absent
        )


def get_processed_table_name(raw_table: str) -> str:
    """Return the processed-layer table name for a raw table."""
    return f"{raw_table}_processed"
