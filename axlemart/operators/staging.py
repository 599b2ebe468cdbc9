"""Project a processed table to typed columns with normalized join keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from axlemart.functions.parsing import parse_compact_date, parse_flag
from axlemart.operators import cleaning
from axlemart.operators.tuning import add_optimizer_barrier


@dataclass(frozen=True)
class StageSpec:
    """The ordered ``columns`` to select and their type conversions. Names refer to columns after ``renames``."""

    columns: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    keys: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    whole_numbers: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def source_columns(self) -> list[str]:
        """The selected columns' original names in the processed table."""
        old_names = {new: old for old, new in self.renames.items()}
        return [old_names.get(name, name) for name in self.columns]


def stage(processed_df: DataFrame, spec: StageSpec) -> DataFrame:
    """Apply ``spec``, producing one staged row per cleaned row. Raises ``ValueError`` if a column is missing."""
    df = cleaning.select_existing(
        cleaning.rename_columns(processed_df, spec.renames), spec.columns
    )
    missing_cols = [name for name in spec.columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"Cannot stage a table that lacks: {', '.join(missing_cols)}")
    df = cleaning.normalize_keys(df, spec.keys, strip=False)
    df = cleaning.coerce_numeric(df, spec.numbers, strip=False)
    df = cleaning.convert_text(df, spec.flags, parse_flag, strip=False)
    df = cleaning.convert_text(df, spec.dates, parse_compact_date, strip=False)
    df = cleaning.coerce_whole(df, spec.whole_numbers, strip=False)
    return add_optimizer_barrier(cleaning.fill_nulls(df, spec.defaults), "staged")
