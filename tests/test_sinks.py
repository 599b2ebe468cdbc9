"""Round-trip tests for the serving formats."""

from __future__ import annotations

import csv
import itertools
import math
from datetime import date, datetime

import pytest

from axlemart.operators.sets import create_local_table
from axlemart.sinks import relational
from axlemart.sinks.csv import read_csv, write_csv
from axlemart.sinks.ddl import check_sql_type_compatibility, build_create_table_ddl
from tests.support.compare import assert_same_rows, collect_rows


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    alphabet = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\x00",
        "\x85",
        "\N{BYTE ORDER MARK}",
        "🚗",
    ]
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=size)
    ]
    rows = [(text, text) for text in [*texts, "null", "NaN", "x" * 100_000, None]]
    df = create_local_table(spark, rows, "first string, last string")
    write_csv(df.repartition(3), str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)

    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file, strict=True)
        assert header == df.columns
        stdlib_rows += [[field or None for field in line] for line in lines]
    assert_same_rows(stdlib_rows, rows)


def test_csv_export_preserves_typed_values_and_overwrites_previous_output(
    spark, tmp_path
):
    rows = [
        (2**62, 1 / 3, True, date(2024, 2, 29), datetime(2024, 1, 1, 1, 2, 3, 456789)),
        (None, -math.inf, None, None, None),
    ]
    df = create_local_table(
        spark, rows, "a bigint, b double, c boolean, d date, e timestamp_ntz"
    )
    write_csv(spark.range(9), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), rows)


@pytest.mark.parametrize("kind", [relational.CatalogTarget, relational.JdbcTarget])
def test_load_overwrites_schema_and_rows(spark, configure, tmp_path, kind):
    if kind is relational.JdbcTarget:
        # An embedded database is limited to one process, which is sufficient in local mode.
        configure({relational.URL_SETTING: "jdbc:derby:memory:serving;create=true"})
    target = relational.target_from_settings(spark, str(tmp_path / "it's served"))
    assert isinstance(target, kind)
    rows = [(1, "é", 0.1), (2, None, None)]
    target.replace("ratings", spark.range(9))
    for _ in range(2):
        target.replace(
            "ratings",
            create_local_table(spark, rows, "key bigint, name string, mpg double"),
        )
        assert_same_rows(target.read("ratings"), rows)

    target.replace_all({"ratings": spark.range(1, 2), "makes": spark.range(1, 2)})
    with pytest.raises(Exception, match="cut short"):
        failing_df = spark.range(1).selectExpr(
            "CAST(raise_error('cut short') AS BIGINT) AS id"
        )
        target.replace_all({"ratings": spark.range(2, 3), "makes": failing_df})
    assert (
        len(
            {*collect_rows(target.read("ratings")), *collect_rows(target.read("makes"))}
        )
        == 1
    )


def test_load_overwrites_files_not_registered_in_catalog(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "ratings"))
    target = relational.target_from_settings(spark, str(tmp_path))
    target.replace("ratings", spark.range(1))
    assert collect_rows(target.read("ratings")) == [(0,)]


def test_ddl_declares_sql_type_for_every_column(spark):
    schema = create_local_table(
        spark, [], "k bigint, `unit cost` double, at timestamp, ok boolean, s string"
    ).schema
    assert build_create_table_ddl("parts", schema).splitlines(keepends=True) == [
        "CREATE TABLE parts (\n",
        "    k INT,\n",
        "    unit_cost FLOAT,\n",
        "    at DATETIME,\n",
        "    ok BIT,\n",
        "    s VARCHAR(255)\n",
        ");\n",
    ]


def test_flags_values_outside_sql_type_limits(spark):
    rows = [
        (2**31 - 1, 1e308, "🚗" * 255, True),
        (-(2**31), None, None, None),
        (2**31, math.nan, "x" * 256, False),
    ]
    assert collect_rows(
        check_sql_type_compatibility(
            create_local_table(
                spark, rows, "k bigint, `unit cost` double, s string, ok boolean"
            )
        )
    ) == [
        ("k", 1, "INT", None, 1, False),
        ("unit_cost", 2, "FLOAT", None, 1, False),
        ("s", 3, "VARCHAR(255)", 256, 1, False),
        ("ok", 4, "BIT", None, 0, True),
    ]
