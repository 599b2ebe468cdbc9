"""String cleaning and normalization.

These functions take a column name and build a single SQL expression. They are applied to every column of
wide tables, where chaining Column API calls would take longer than executing the query on a small input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, translate, upper

from axlemart.functions.names import quote

# Unicode whitespace plus the four ASCII separator control characters. Spark's trim only removes spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Strings that upstream tools emit for missing values.
PLACEHOLDERS = ("nan", "None")

# Characters replaced with underscores when standardizing column names.
NAME_SEPARATORS = " -/"
_TO_UNDERSCORE = dict.fromkeys(map(ord, NAME_SEPARATORS), "_")


def _stripped_sql(name: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace.

    ``btrim`` with a character set decodes the entire value. Nearly all values start and end with visible
    ASCII, so a fast path detects them with two byte comparisons and skips ``btrim``.
    """
    col_sql = quote(name)
    ends_sql = f"{col_sql}, CAST(substring(CAST({col_sql} AS BINARY), -1, 1) AS STRING)"
    return f"IF(least({ends_sql}) >= '!' AND greatest({ends_sql}) <= '~', {col_sql}, btrim({col_sql}, '{WHITESPACE}'))"


def _null_if_placeholder(expr: str, placeholders: tuple[str, ...]) -> str:
    # Using expr twice in the condition triggers subexpression elimination: one evaluation for all three uses.
    placeholders_sql = ", ".join(f"'{placeholder}'" for placeholder in placeholders)
    return f"IF({expr} != '' AND {expr} NOT IN ({placeholders_sql}), {expr}, NULL)"


def stripped(name: str) -> Column:
    """Trim leading and trailing whitespace."""
    return F.expr(_stripped_sql(name))


def cleaned(name: str) -> Column:
    """Trim whitespace, then replace empty strings and placeholders (case-sensitive) with null."""
    return F.expr(_null_if_placeholder(_stripped_sql(name), PLACEHOLDERS))


def clean_map_entries(name: str) -> Column:
    """Clean map values using the same rules as ``cleaned`` and drop entries whose result is null."""
    value_sql = _null_if_placeholder(_stripped_sql("text"), PLACEHOLDERS)
    map_sql = f"transform_values({quote(name)}, (key, text) -> {value_sql})"
    return F.expr(f"map_filter({map_sql}, (key, text) -> text IS NOT NULL)")


def upper_case(name: str) -> Column:
    """Convert to uppercase with full Unicode case mapping, e.g. sharp s (U+00DF) becomes SS."""
    return upper(quote(name))


def key_form(name: str) -> Column:
    """Normalize a trimmed string to an uppercase join key. Empty strings and placeholders in any case become null."""
    return F.expr(
        _null_if_placeholder(
            f"upper({quote(name)})", tuple(map(str.upper, PLACEHOLDERS))
        )
    )


def standardize_name(name: str) -> str:
    """Trim and lowercase a column name, replacing separators with underscores."""
    return name.strip(WHITESPACE).lower().translate(_TO_UNDERSCORE)


def standard_name_of(header_field: Column) -> Column:
    """Apply the ``standardize_name`` rules to column values, such as a file's header fields."""
    lowercase_name = lower(btrim(header_field, lit(WHITESPACE)))
    return translate(lowercase_name, NAME_SEPARATORS, "_" * len(NAME_SEPARATORS))
