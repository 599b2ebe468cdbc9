"""Tests for scalar column functions against their Python equivalents."""

from __future__ import annotations

import itertools
import math
import sys
from datetime import date

import pytest
from pyspark.sql.functions import lit

from axlemart.functions import calendar, geo, parsing, text
from axlemart.functions.nested import row_digest
from axlemart.operators.cleaning import coerce_whole, convert_text
from axlemart.operators.sets import create_local_table
from tests.support import plain_reader
from tests.support.compare import collect_rows

SPECIAL_CHAR_COLUMN_NAME = "a.b `c`"


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values, strip=True):
        df = create_local_table(spark, zip(values), "value string").toDF(
            SPECIAL_CHAR_COLUMN_NAME
        )
        return [
            row[0]
            for row in convert_text(
                df, [SPECIAL_CHAR_COLUMN_NAME], function, strip
            ).collect()
        ]

    return apply_to_values


def test_whitespace_matches_python_isspace():
    assert set(text.WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode)) if char.isspace()
    }


def test_cleaning_trims_only_leading_and_trailing_whitespace(apply):
    padding_chars = [
        *text.WHITESPACE,
        "",
        "é",
        "à",
        "!",
        "~",
        "\x7f",
        "\x00",
        "\N{ZERO WIDTH SPACE}",
        "🚗",
    ]
    values = [
        f"{left}a \tb{right}"
        for left, right in itertools.product(padding_chars, padding_chars)
    ]
    assert apply(text.cleaned, values, strip=False) == [
        value.strip() for value in values
    ]


def test_null_placeholders_are_case_sensitive_in_cleaning_but_not_in_keys(apply):
    values = [" nan ", "None", "\t", None, "NaN", "none", "null", "weiß"]
    assert apply(text.cleaned, values, strip=False) == [
        None,
        None,
        None,
        None,
        "NaN",
        "none",
        "null",
        "weiß",
    ]
    assert apply(text.key_form, values) == [
        None,
        None,
        None,
        None,
        None,
        None,
        "NULL",
        "WEISS",
    ]
    assert apply(text.upper_case, values) == [
        "NAN",
        "NONE",
        "",
        None,
        "NAN",
        "NONE",
        "NULL",
        "WEISS",
    ]


@pytest.mark.parametrize(
    "name, expected",
    [(" Fuel-Type/A B ", "fuel_type_a_b"), ("g.A", "g.a"), ("a  b", "a__b")],
)
def test_standardizes_column_names(spark, name, expected):
    assert text.standardize_name(name) == expected
    assert (
        spark.range(1).select(text.standard_name_of(lit(name))).first()[0] == expected
    )


def test_numbers_and_integers_parse_strictly(apply):
    short_strings = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("1.e- d", repeat=size)
    ]
    edge_cases = [
        "+Inf",
        "-INFINITY",
        "infinit",
        "NaN",
        "0x1p3",
        "1f",
        "1,000",
        "1_0",
        "٣",
        "1e400",
        "\xa0+07\n",
    ]
    values = [
        *short_strings,
        *edge_cases,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        None,
    ]
    assert apply(parsing.parse_number, values) == list(map(plain_reader.number, values))
    assert apply(parsing.parse_integer, values) == list(
        map(plain_reader.integer, values)
    )


def test_integer_coercion_returns_null_for_fractional_or_out_of_range_values(spark):
    values = [
        2020.0,
        -0.0,
        -(2.0**63),
        2020.5,
        2.0**63,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    coerced_df = coerce_whole(
        create_local_table(spark, zip(values), "value double"), ["value"]
    )
    assert [row.value for row in coerced_df.collect()] == [2020, 0, -(2**63)] + [
        None
    ] * 6


def test_parses_only_valid_dates_in_range(apply):
    valid = {
        " 20240229 ": date(2024, 2, 29),
        "19000101": date(1900, 1, 1),
        "20991231": date(2099, 12, 31),
    }
    invalid = [
        "20230229",
        "19000229",
        "18991231",
        "21000101",
        "20241301",
        "20240100",
        "2024011",
        "2024-01-01",
    ]
    assert apply(parsing.parse_compact_date, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_parses_flags_and_booleans(apply):
    values = ["y", " N", "TRUE", "false ", "yes", "1", None]
    assert apply(parsing.parse_flag, values) == [
        True,
        False,
        None,
        None,
        None,
        None,
        None,
    ]
    assert apply(parsing.parse_boolean, values) == [
        None,
        None,
        True,
        False,
        None,
        None,
        None,
    ]


def test_week_starts_on_monday(spark):
    days_df = create_local_table(
        spark, [(date(2023, 1, 1),), (date(2023, 1, 2),)], "day date"
    )
    assert collect_rows(days_df.select(calendar.week_start("day"))) == [
        (date(2022, 12, 26),),
        (date(2023, 1, 2),),
    ]


def test_row_digests_match_iff_rows_are_equal(spark):
    strings = [None, "", "a", "aa", "null", "-1"]
    arrays = [None, [], [None], ["null"], ["a, a"], ["a", "a"]]
    df = create_local_table(
        spark,
        itertools.product(strings, strings, arrays, [None, 0.0, -0.0]),
        "a string, b string, c array<string>, d double",
    )
    digests_df = df.withColumn("digest", row_digest(df.schema))
    assert (
        digests_df.select("digest").distinct().count()
        == digests_df.distinct().count()
        == df.distinct().count()
    )


def test_km_to_chord_conversion_round_trips(spark):
    distances = [0.0, 0.1, 80.0, 15_000.0]
    round_tripped = (
        spark.range(1)
        .select(*[geo.chord_to_km(lit(geo.km_to_chord(km))) for km in distances])
        .first()
    )
    assert list(round_tripped) == pytest.approx(distances)
