"""End-to-end warehouse tests, from three small synthetic source files to exports, with hand-computed results."""

from __future__ import annotations

import json
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import least, lit

from axlemart import cli
from axlemart.plans import ingestion, stages
from axlemart.plans.ingestion import RefreshRejectedError
from axlemart.plans.warehouse import STAGES, RefreshStoppedError, Warehouse
from axlemart.quality import reconciliation
from axlemart.reports.jobs import complaints_by_make_state
from axlemart.sinks.csv import read_csv
from axlemart.storage.layer import Layer
from axlemart.vehicles.jobs import layers
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import PIPELINE_SPEC
from tests.support.compare import assert_same_rows
from tests.support.frames import create_raw_df
from tests.support.odd_data import format_delimited, build_zip_archive

COMPLAINTS = [
    [
        1,
        100,
        None,
        " ford ",
        "f-150",
        2020,
        None,
        None,
        None,
        1,
        0,
        "brakes",
        "austin",
        "tx",
    ],
    [
        1,
        100,
        None,
        "ford",
        "f-150",
        2020,
        None,
        None,
        None,
        1,
        0,
        "brakes",
        "austin",
        "tx",
    ],
    [
        2,
        100,
        None,
        "FORD",
        "F-150",
        2020,
        None,
        None,
        None,
        2,
        1,
        "BRAKES",
        "AUSTIN",
        "TX",
    ],
    [
        3,
        101,
        None,
        "Ford",
        "F-150",
        2020,
        None,
        None,
        None,
        "x",
        None,
        "engine",
        None,
        "TX",
    ],
    [4, 102, None, "none", "Civic", 2019, None, None, None, 0, 0, None, "Reno", "NV"],
    [
        5,
        None,
        None,
        "Honda",
        "Civic",
        9999,
        None,
        None,
        None,
        3,
        0,
        "engine",
        "Reno",
        None,
    ],
]
RATINGS = [
    [
        "make",
        "model",
        "year",
        "fuelType",
        "city08",
        "highway08",
        "comb08",
        "co2",
        "fuelCost08",
    ],
    ["Ford", "F-150", 2020, "Regular", 18, 24, 20, 400, 2000],
    ["FORD", "F-150", 2020, "regular", 20, 26, None, -1, 2200],
    ["Honda", "Civic", 2019, "CNG", 27, 38, 0, None, 1000],
    ["Kia", "Rio", 2021, "Diesel", 30, 40, -5, 250, 900],
    ["Honda", "Civic", "abc", None, 30, 36, 33, 270, 1100],
]
STATIONS = [
    [
        "station_name",
        "fuel_type_code",
        "city",
        "state",
        "status_code",
        "latitude",
        "longitude",
    ],
    ["Depot A", "elec", "Austin", "TX", "E", "30.0", -97.0],
    ["depot a", "ELEC", "austin", "tx", "e", 30.0, -97.0],
    [None, "ELEC", "Austin", "TX", "E", "33.0", -100.0],
    ["Depot B", "CNG", None, "TX", "E", "bad", -96.0],
    ["Depot C", "nan", "Reno", None, None, "39.5", -119.5],
]
EXPECTED_TABLES = {
    "dim_vehicle": [
        (1, "FORD", "F-150", 2020),
        (2, "HONDA", "CIVIC", 2019),
        (3, "HONDA", "CIVIC", 9999),
    ],
    "dim_location": [(1, "NV", "RENO"), (2, "TX", "AUSTIN"), (3, "TX", None)],
    "dim_fuel_type": [(1, "CNG"), (2, "ELEC"), (3, "REGULAR")],
    "fact_complaints": [
        (1, 1, 2, "BRAKES", 2, 3.0, 1.0),
        (2, 1, 3, "ENGINE", 1, 0.0, 0.0),
        (3, 3, None, "ENGINE", 0, 3.0, 0.0),
        (4, None, 1, None, 1, 0.0, 0.0),
    ],
    "fact_fuel_economy": [
        (1, 1, 3, 19.0, 25.0, 20.0, 199.5, 2100.0),
        (2, 2, 1, 27.0, 38.0, 0.0, None, 1000.0),
        (3, None, None, 30.0, 36.0, 33.0, 270.0, 1100.0),
    ],
    "fact_fuel_stations": [
        (1, 2, 2, "E", 2, 31.0, -98.0),
        (2, 3, 1, "E", 1, None, -96.0),
        (3, None, None, None, 1, 39.5, -119.5),
    ],
}


def run_command(spark, *argv) -> None:
    args = cli.build_parser().parse_args(list(map(str, argv)))
    args.action(spark, args)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Path:
    """Fetch the three source files and refresh a warehouse through the CLI, then return its root path."""
    files = {
        "complaint_archives": build_zip_archive(
            {"CASE_ROWS.txt": format_delimited(COMPLAINTS, "\t").encode("latin-1")}
        ),
        "economy_csv": format_delimited(RATINGS).encode(),
        "station_responses": json.dumps(
            {"fuel_stations": [dict(zip(STATIONS[0], row)) for row in STATIONS[1:]]}
        ).encode(),
    }
    source_dir = tmp_path_factory.mktemp("published")
    root = tmp_path_factory.mktemp("warehouse")
    for name, content in files.items():
        (source_dir / name).write_bytes(content)
    run_command(
        spark,
        "refresh",
        root,
        *[f"--url={name}={(source_dir / name).as_uri()}" for name in files],
    )
    return root


@pytest.fixture
def copy(refreshed, tmp_path) -> Path:
    return shutil.copytree(
        refreshed,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("serving", "exports"),
    )


@pytest.mark.parametrize("table", EXPECTED_TABLES)
def test_refresh_writes_expected_curated_target_and_exported_tables(
    spark, refreshed, table
):
    warehouse = Warehouse(spark, str(refreshed), PIPELINE_SPEC)
    curated_df = warehouse.curated.read(table)
    assert_same_rows(curated_df, EXPECTED_TABLES[table])
    assert_same_rows(warehouse.target.read(table), EXPECTED_TABLES[table])
    export_dir = Path(warehouse.exports.current().folder)
    assert_same_rows(
        read_csv(spark, str(export_dir / f"csv/{table}.csv"), curated_df.schema),
        EXPECTED_TABLES[table],
    )
    assert (
        (export_dir / f"sql/{table}.sql")
        .read_text()
        .startswith(f"CREATE TABLE {table} (\n")
    )


def test_refresh_is_idempotent_with_duplicate_landing_files(spark, copy):
    for path in list(copy.glob("landing/*/*")):
        shutil.copy(path, path.with_name("again"))
    warehouse = Warehouse(spark, str(copy), PIPELINE_SPEC)
    assert [row.files_read for row in warehouse.refresh()["ingest"].collect()] == [
        2,
        2,
        2,
    ]
    for table, rows in EXPECTED_TABLES.items():
        assert_same_rows(warehouse.target.read(table), rows)


def test_stopped_refresh_resumes_without_rereading_sources(spark, copy):
    warehouse = Warehouse(spark, str(copy), PIPELINE_SPEC)
    with pytest.raises(RefreshStoppedError):
        warehouse.refresh(
            first="model", should_stop=lambda step: step == "fact_complaints"
        )
    warehouse.stars.numbered(2).write(
        "dim_vehicle", spark.range(3)
    )  # Simulate a partially written table
    assert_same_rows(
        warehouse.curated.read("dim_vehicle"), EXPECTED_TABLES["dim_vehicle"]
    )
    assert warehouse.finished_stages() == ("ingest", "profile", "clean")
    with pytest.raises(RefreshRejectedError, match="earlier stages"):
        warehouse.refresh(first="export")

    with mock.patch.object(
        ingestion, "unpack", side_effect=AssertionError("a source was read")
    ):
        run_command(spark, "resume", copy)
    assert warehouse.finished_stages() == STAGES and warehouse.resume() == {}
    for table, rows in EXPECTED_TABLES.items():
        assert_same_rows(warehouse.target.read(table), rows)


def test_stage_failure_aborts_refresh_and_preserves_other_layers(spark, copy):
    files_before = sorted(copy.glob("**/*.parquet/*"))
    with mock.patch.object(
        stages, "clean", side_effect=OSError("disk full")
    ), pytest.raises(OSError):
        Warehouse(spark, str(copy), PIPELINE_SPEC).refresh(first="clean")
    assert (
        sorted(copy.glob("**/*.parquet/*")) == files_before
        and not (copy / "exports").exists()
    )


def test_refresh_without_source_files_is_rejected_and_preserves_state(
    spark, refreshed, tmp_path
):
    root = shutil.copytree(
        refreshed, tmp_path / "copy", ignore=shutil.ignore_patterns("landing")
    )
    warehouse = Warehouse(spark, str(root), PIPELINE_SPEC)
    with pytest.raises(RefreshRejectedError, match="no source files"):
        warehouse.refresh()
    assert warehouse.finished_stages() == STAGES


def test_unreachable_url_fails_refresh_without_modifying_warehouse(
    spark, refreshed, tmp_path
):
    def snapshot_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes() for path in refreshed.rglob("*") if path.is_file()
        }

    files_before = snapshot_files()
    with pytest.raises(
        RefreshRejectedError, match="down: complaint_archives [(][^;]*$"
    ):
        run_command(
            spark,
            "refresh",
            refreshed,
            f"--url=complaint_archives={(tmp_path / 'dead').as_uri()}",
        )
    assert snapshot_files() == files_before


def test_release_diff_matches_rows_across_renumbered_surrogate_keys(
    spark, copy, tmp_path
):
    late_rows = [
        RATINGS[0],
        ["Audi", "A1", 2020, "Regular", 1, 1, 1, 1, 1],
        [*RATINGS[1][:4], 22, 25, 20, None, 2100],
    ]
    (copy / "landing/economy_csv/late.csv").write_text(format_delimited(late_rows))
    run_command(spark, "refresh", copy, "--last=model")
    run_command(spark, "diff", copy, "--save", tmp_path / "diff")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "diff")).filter("change_type != 'same'"),
        [
            ("dim_vehicle", None, 1, "added", None),
            ("fact_fuel_economy", None, 1, "added", None),
            ("fact_fuel_economy", 1, 2, "changed", "avg_city_mpg"),
        ],
    )


def test_catalog_configures_new_sources_and_output_table_names(spark, tmp_path):
    source_files = {
        "ratings/a.csv": format_delimited(RATINGS),
        "ratings/empty.csv": "",
        "east.csv": "Code,Note\n007, worn \n007,worn\n",
        "west.json": '[{"code": "X1", "Units": 2}]',
    }
    (tmp_path / "ratings").mkdir()
    for name, content in source_files.items():
        (tmp_path / name).write_text(content)
    entries = [
        ("economy_csv", "csv", "ratings", "ratings.parquet"),
        ("east", "csv", "east.csv", "recalls"),
        ("west", "json_api", "west.json", "recalls"),
        ("north", "csv", "not yet there", "recalls"),
    ]
    catalog = [
        {
            "dataset_key": key,
            "source_type": source_type,
            "url": (tmp_path / name).as_uri(),
            "output_name": table,
        }
        for key, source_type, name, table in entries
    ]
    create_raw_df(spark, "source_catalog", catalog).write.parquet(
        str(tmp_path / "catalog")
    )
    root = tmp_path / "warehouse"
    for last_stage in ("ingest", "model"):
        run_command(
            spark,
            "refresh",
            root,
            "--catalog",
            tmp_path / "catalog",
            f"--last={last_stage}",
        )

    warehouse = Warehouse(spark, str(root), PIPELINE_SPEC)
    assert_same_rows(
        warehouse.processed.read("recalls_processed"),
        [("007", "worn", None), ("X1", None, 2)],
    )
    assert_same_rows(
        warehouse.reports.read(ingestion.LOADED_SOURCES).select(
            "dataset_key", "files_rejected", "row_count"
        ),
        [("economy_csv", 1, 5), ("east", 0, 2), ("west", 0, 1), ("north", 1, 0)],
    )
    table_stats = {row.table_name: row[2:] for row in warehouse.inventory().collect()}
    assert table_stats["recalls"] == (3, 6, 0) and table_stats["fact_complaints"] == (
        0,
        None,
        None,
    )
    assert (
        table_stats["fact_fuel_economy"][0] == 3
        and Mart(spark, str(root)).staged("fuel_economy").count() == 4
    )


@pytest.mark.parametrize(
    "job",
    [layers.scan_layer, layers.write_layer, layers.profile_layer, layers.clean_layer],
)
def test_layer_jobs_process_all_raw_tables(spark, copy, job):
    Layer(spark, str(copy / "raw")).write("recalls", spark.range(3))
    tables = {row.table_name for row in job(spark, str(copy)).collect()}
    assert tables == {"complaints", "fuel_economy", "fuel_stations", "recalls"}


def test_fetching_one_source_preserves_other_sources(spark, copy, tmp_path):
    (tmp_path / "new.csv").write_text(format_delimited(RATINGS[:2]))
    run_command(
        spark,
        "refresh",
        copy,
        f"--url=economy_csv={(tmp_path / 'new.csv').as_uri()}",
        "--last=ingest",
    )
    raw_layer = Warehouse(spark, str(copy), PIPELINE_SPEC).raw
    assert [
        raw_layer.read(name).count()
        for name in ("complaints", "fuel_economy", "fuel_stations")
    ] == [6, 1, 5]


def test_jobs_read_materialized_warehouse_layers(spark, refreshed, tmp_path):
    assert all(
        "/processed/" in path
        for path in Mart(spark, str(refreshed)).complaint_details().inputFiles()
    )
    assert all(
        "/curated/" in path
        for path in complaints_by_make_state(spark, str(refreshed)).inputFiles()
    )
    run_command(
        spark,
        "run",
        "complaints_by_make_state",
        refreshed,
        "--save",
        tmp_path / "report",
    )
    expected = [
        ("FORD", "TX", 3, 3.0, 1.0),
        ("HONDA", None, 0, 3.0, 0.0),
        (None, "NV", 1, 0.0, 0.0),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "report")), expected)


def test_stages_return_empty_summaries_for_empty_layer(spark, tmp_path):
    empty_layer = Layer(spark, str(tmp_path / "nothing"))
    summaries = (
        stages.profile(empty_layer),
        stages.clean(empty_layer, empty_layer, PIPELINE_SPEC),
        stages.export(empty_layer, str(tmp_path), mock.Mock()),
    )
    assert [summary.count() for summary in summaries] == [0, 0, 0]


def test_reconciliation_detects_mismatched_totals_and_key_violations(spark, refreshed):
    warehouse = Warehouse(spark, str(refreshed), PIPELINE_SPEC)
    tables = {name: warehouse.curated.read(name) for name in EXPECTED_TABLES}
    tables["fact_complaints"] = tables["fact_complaints"].filter(
        "complaint_fact_key != 3"
    )
    tables["dim_fuel_type"] = tables["dim_fuel_type"].withColumn(
        "fuel_type_key", least("fuel_type_key", lit(2))
    )

    totals_df = reconciliation.compare_totals(
        Mart(spark, str(refreshed)).staged, tables.get
    )
    assert [row.check_name for row in totals_df.collect() if not row.passed] == [
        "total_injuries"
    ]
    assert_same_rows(
        reconciliation.count_key_violations(PIPELINE_SPEC, tables.get).filter(
            "violations > 0"
        ),
        [
            ("fact_complaints", "complaint_fact_key", 1),
            ("dim_fuel_type", "fuel_type_key", 1),
            ("fact_fuel_economy", "fuel_type_key", 1),
        ],
    )
    with pytest.raises(
        reconciliation.KeyIntegrityError, match="dim_fuel_type.fuel_type_key"
    ):
        reconciliation.validate_key_integrity(PIPELINE_SPEC, tables.get)


def test_cli_lists_jobs_with_descriptions(capsys):
    cli.main(["jobs"])
    assert "refresh_warehouse           The weekly refresh" in capsys.readouterr().out
