"""Schema-agnostic cleaning steps and the rules that combine them.

Steps that take column names skip any that are missing from the table. Steps that read text strip it first;
pass ``strip=False`` to skip this when the table is already clean.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from axlemart.functions.names import all_present, column, quote
from axlemart.functions.nested import (
    FLOAT_TYPES,
    NESTED_TYPES,
    to_canonical_json,
    row_digest,
)
from axlemart.functions.parsing import nan_as_null, parse_number, to_whole_number
from axlemart.functions.text import (
    cleaned,
    clean_map_entries,
    key_form,
    standardize_name,
    stripped,
    upper_case,
)
from axlemart.operators.tuning import add_optimizer_barrier

# Map column that holds the overflow when a raw table has too many fields to give each its own column.
OTHER_FIELDS = "other_fields"


@dataclass(frozen=True)
class CleaningRules:
    """Table-specific rules, applied after generic cleaning and deduplication."""

    renames: Mapping[str, str] = field(default_factory=dict)
    upper: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    nonnegative: tuple[str, ...] = ()


GENERIC_RULES = CleaningRules()


def _existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    existing = set(df.columns)
    return [name for name in names if name in existing]


def _replace(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(columns)) if columns else df


def get_columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of top-level columns of the given types, in schema order."""
    return [
        struct_field.name
        for struct_field in df.schema.fields
        if isinstance(struct_field.dataType, types)
    ]


def _leaf_paths(schema: StructType) -> Iterator[tuple[str, ...]]:
    for struct_field in schema.fields:
        if isinstance(struct_field.dataType, StructType):
            yield from (
                (struct_field.name, *subpath)
                for subpath in _leaf_paths(struct_field.dataType)
            )
        else:
            yield (struct_field.name,)


def flatten(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into their leaf fields, preserving column order. Arrays are left intact."""
    if not get_columns_of_type(df, StructType):
        return df
    leaf_paths = _leaf_paths(df.schema)
    return df.selectExpr(
        *[
            f"{'.'.join(map(quote, path))} AS {quote(separator.join(path))}"
            for path in leaf_paths
        ]
    )


def standardize_names(df: DataFrame) -> DataFrame:
    """Standardize all column names. Raises ``ValueError`` if the resulting names collide."""
    names = [standardize_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Column names collide once standardized: {', '.join(collisions)}"
        )
    return df if names == df.columns else df.toDF(*names)


def rename_columns(df: DataFrame, renames: Mapping[str | int, str]) -> DataFrame:
    """Rename columns by name or zero-based position."""
    names = [
        renames.get(name, renames.get(position, name))
        for position, name in enumerate(df.columns)
    ]
    return df if names == df.columns else df.toDF(*names)


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the listed columns that exist, in the given order."""
    return df.select(*map(quote, _existing_columns(df, names)))


def stringify_nested(df: DataFrame) -> DataFrame:
    """Serialize arrays, maps and structs to JSON strings, which any sink can store and compare."""
    return _replace(
        df,
        {
            name: to_canonical_json(df.schema[name])
            for name in get_columns_of_type(df, *NESTED_TYPES)
        },
    )


def nans_as_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _replace(
        df, {name: nan_as_null(name) for name in get_columns_of_type(df, *FLOAT_TYPES)}
    )


def normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0 in every floating-point column, as deduplication does."""
    zeros = {
        name: lit(0).cast(df.schema[name].dataType)
        for name in get_columns_of_type(df, *FLOAT_TYPES)
    }
    return _replace(df, {name: column(name) + zero for name, zero in zeros.items()})


def clean_text(df: DataFrame) -> DataFrame:
    """Strip every string field, then replace empty strings and placeholders with null."""
    columns = {name: cleaned(name) for name in get_columns_of_type(df, StringType)}
    if (OTHER_FIELDS, "map<string,string>") in df.dtypes:
        columns[OTHER_FIELDS] = clean_map_entries(OTHER_FIELDS)
    return _replace(df, columns)


def convert_text(
    df: DataFrame,
    names: Sequence[str],
    convert: Callable[[str], Column],
    strip: bool = True,
) -> DataFrame:
    """Apply a string function to columns, casting them to string first if needed."""
    names, string_columns = _existing_columns(df, names), get_columns_of_type(
        df, StringType
    )
    df = _replace(
        df,
        {
            name: column(name).cast("string")
            for name in names
            if name not in string_columns
        },
    )
    if strip:
        df = _replace(df, {name: stripped(name) for name in names})
    return _replace(df, {name: convert(name) for name in names})


def uppercase_text(
    df: DataFrame, names: Sequence[str], strip: bool = True
) -> DataFrame:
    """Convert columns to uppercase without introducing nulls."""
    return convert_text(df, names, upper_case, strip)


def normalize_keys(
    df: DataFrame, names: Sequence[str], strip: bool = True
) -> DataFrame:
    """Normalize join keys to their canonical form."""
    return convert_text(df, names, key_form, strip)


def coerce_numeric(
    df: DataFrame, names: Sequence[str], strip: bool = True
) -> DataFrame:
    """Cast columns to double. Non-numeric values become null."""
    numeric_columns = [
        name for name in get_columns_of_type(df, NumericType) if name in names
    ]
    cast_df = _replace(
        df, {name: nan_as_null(name).cast("double") for name in numeric_columns}
    )
    return convert_text(
        cast_df,
        [name for name in names if name not in numeric_columns],
        parse_number,
        strip,
    )


def coerce_whole(df: DataFrame, names: Sequence[str], strip: bool = True) -> DataFrame:
    """Cast columns to bigint. ``2020.0`` becomes 2020, and non-integer values become null."""
    numeric_df = coerce_numeric(df, names, strip)
    return _replace(
        numeric_df,
        {name: to_whole_number(name) for name in _existing_columns(df, names)},
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with each column's default."""
    existing = _existing_columns(df, defaults)
    return _replace(
        df, {name: coalesce(column(name), lit(defaults[name])) for name in existing}
    )


def drop_negative(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a negative value in any of the given columns. Nulls are kept."""
    for name in map(quote, _existing_columns(df, names)):
        df = df.filter(f"coalesce({name}, 0) >= 0")
    return df


def drop_null_keys(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.filter(all_present(names))


def select_complete_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns, dropping rows with a null in any of them."""
    return drop_null_keys(df, names).select(*map(quote, names))


def drop_repeats(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal.

    Pass ``keep`` to return only a subset of the columns. The remaining columns, notably free text, still
    count towards row equality but are shuffled as a single hash.
    """
    output_columns = _existing_columns(df, keep or df.columns)
    digest_schema = StructType(
        [f for f in df.schema.fields if f.name not in output_columns]
    )
    if not digest_schema.fields:
        return df.distinct()
    return (
        df.select(
            *map(quote, output_columns), row_digest(digest_schema).alias("_others")
        )
        .distinct()
        .drop("_others")
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Apply generic row-level cleaning: flatten structs, standardize names, strip text and normalize nulls."""
    return stringify_nested(
        nans_as_nulls(clean_text(standardize_names(flatten(df, "_"))))
    )


def apply_rules(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply table-specific rules to a table that has been through generic cleaning."""
    renamed = rename_columns(df, rules.renames)
    typed = coerce_numeric(
        uppercase_text(renamed, rules.upper, strip=False), rules.numbers, strip=False
    )
    return drop_negative(add_optimizer_barrier(typed, "cleaned"), rules.nonnegative)


def clean(df: DataFrame, rules: CleaningRules = GENERIC_RULES) -> DataFrame:
    """Clean and deduplicate a raw table to produce a processed table.

    Deduplication runs before the rules, so rows that differ only in case or number format are all kept.
    """
    return apply_rules(drop_repeats(clean_values(df)), rules)
