"""Tests for incremental loads with late-arriving, corrected and replayed batches. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from unittest.mock import patch

import pytest

from axlemart.incremental.complaints import ComplaintTotals, load_by_month
from axlemart.incremental.jobs import (
    backfill_complaint_months,
    extend_dim_vehicle,
    merge_fact_complaints,
    upsert_stations,
)
from axlemart.incremental.keyed import KeyedTable
from axlemart.incremental.merging import extend_dimension
from axlemart.incremental.stations import (
    StationTable,
    station_versions,
    build_status_periods,
)
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import OUTPUT_SETTING
from axlemart.vehicles.recipe import DIM_VEHICLE, complaint_details
from tests.support.compare import assert_same_rows
from tests.support.frames import complaint, create_raw_df


def details(spark, *rows: dict):
    return complaint_details(create_raw_df(spark, "complaints", list(rows)))


def month(number: int) -> datetime:
    return datetime(2024, number, 1)


def version(station_id: int, status: str | None, updated: int, fetched: int) -> dict:
    return {
        "id": station_id,
        "status_code": status,
        "updated_at": month(updated),
        "fetched_at": month(fetched),
    }


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 1)])
def test_stale_versions_do_not_override_updates_or_deletes_in_any_batch_order(
    spark, tmp_path, order
):
    batches = [
        [version(1, "x ", 5, 6), version(2, "T", 5, 6), version(3, "E", 5, 6)],
        [
            version(1, "E", 2, 7),
            version(2, "E", 2, 7),
            version(3, "P", 5, 7),
            version(4, None, 2, 7),
        ],
    ]
    for batch_id, index in enumerate(order):
        StationTable(spark, str(tmp_path)).merge(
            batch_id, create_raw_df(spark, "station_updates", batches[index])
        )
    assert_same_rows(
        StationTable(spark, str(tmp_path)).current().select("id", "status_code"),
        [(2, "T"), (3, "P"), (4, None)],
    )


def test_status_periods_start_only_on_code_change(spark, as_if_large):
    rows = [
        version(1, status, updated, 9)
        for updated, status in enumerate([None, "nan", "E", "e", "P", "E"], 1)
    ]
    periods_df = build_status_periods(
        station_versions(
            create_raw_df(spark, "station_updates", [*rows, version(1, "T", 5, 10)])
        )
    )
    assert_same_rows(
        periods_df.select("valid_from", "valid_to", "status_code", "is_current"),
        [
            (month(1), month(3), None, False),
            (month(3), month(5), "E", False),
            (month(5), month(6), "T", False),
            (month(6), None, "E", True),
        ],
    )


def test_corrections_remove_superseded_records_from_totals(spark, tmp_path):
    initial_df = details(
        spark,
        complaint(1, injuries="inf"),
        complaint(2, component="Seats"),
        complaint(3, injuries="2", date_added="20240601"),
    )
    updates_df = details(
        spark,
        *[
            complaint(record_id, injuries="1", date_added="20240301")
            for record_id in (1, 2, 3)
        ],
    )
    totals = ComplaintTotals(spark, str(tmp_path))
    totals.merge(1, initial_df)
    for batch_id in (2, 2, 3):
        totals.merge(batch_id, updates_df)
        assert_same_rows(
            totals.current(), [("VELMORA", "TARN", 2019, "BRAKES", 3, 4.0, 0.0)]
        )


def test_merge_recovers_batch_that_failed_before_updating_totals(spark, tmp_path):
    totals = ComplaintTotals(spark, str(tmp_path))
    totals.merge(totals.next_batch(), details(spark, complaint(1)))
    with patch(
        "axlemart.incremental.complaints.recompute_groups", side_effect=OSError
    ), pytest.raises(OSError):
        totals.merge(
            totals.next_batch(),
            details(spark, complaint(1, component="Seats", date_added="20240301")),
        )
    totals.merge(totals.next_batch(), details(spark, complaint(2, component="Tires")))
    assert_same_rows(
        totals.current().select("component", "complaint_count"),
        [("SEATS", 1), ("TIRES", 1)],
    )


def test_new_dimension_members_preserve_existing_surrogate_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), [DIM_VEHICLE.key])
    for load_number, models in [(1, "DB"), (2, "CBA"), (2, "CBA"), (3, "AD")]:
        extend_dimension(
            table,
            load_number,
            DIM_VEHICLE,
            [details(spark, *[complaint(1, model=model) for model in models])],
        )
    assert_same_rows(
        table.read().select("vehicle_key", "model", "load_number"),
        [(1, "B", 1), (2, "D", 1), (3, "A", 2), (4, "C", 2)],
    )


def test_backfill_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    def get_file_mtimes():
        return {(path, path.stat().st_mtime_ns) for path in tmp_path.rglob("*.parquet")}

    load_by_month(
        details(
            spark, complaint(1), complaint(1), complaint(2, date_received="20240201")
        ),
        str(tmp_path),
        1,
    )
    initial_mtimes = get_file_mtimes()
    for _ in range(2):
        backfilled_df = load_by_month(
            details(spark, complaint(3), complaint(4, date_received="soon")),
            str(tmp_path),
            2,
        )
    assert initial_mtimes < get_file_mtimes()
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_same_rows(
        backfilled_df.select("record_id", "month_start"),
        [(1, january), (1, january), (2, february), (3, january), (4, None)],
    )


def test_incremental_run_preserves_keys_when_new_vehicle_sorts_first(
    spark, configure, tmp_path
):
    configure({OUTPUT_SETTING: str(tmp_path / "output")})
    raw_layer = Layer(spark, str(tmp_path))
    rows = [complaint(1, date_added="20230101"), complaint(2, make="Zed")]
    raw_layer.write("fuel_economy", create_raw_df(spark, "fuel_economy", []))
    for batch in (rows, [*rows, complaint(3, make="Abarth", date_added="20220101")]):
        raw_layer.write("complaints", create_raw_df(spark, "complaints", batch))
        dim_vehicle_df = extend_dim_vehicle(spark, raw_layer.folder).select(
            "vehicle_key", "make", "load_number"
        )
    assert_same_rows(
        dim_vehicle_df, [(1, "VELMORA", 1), (2, "ZED", 2), (3, "ABARTH", 3)]
    )


def test_incremental_run_upserts_into_existing_stations(spark, configure, tmp_path):
    configure({OUTPUT_SETTING: str(tmp_path / "output")})
    raw_layer = Layer(spark, str(tmp_path))
    raw_layer.write(
        "fuel_stations",
        create_raw_df(spark, "fuel_stations", [{"id": 1, "status_code": "E"}]),
    )
    for batch in (
        [version(1, "X", 3, 4), version(2, "P", 3, 4)],
        [version(1, "E", 2, 8), version(3, "E", 7, 8)],
    ):
        raw_layer.write(
            "station_updates", create_raw_df(spark, "station_updates", batch)
        )
        stations_df = upsert_stations(spark, raw_layer.folder)
    assert_same_rows(stations_df.select("id", "status_code"), [(2, "P"), (3, "E")])


def test_incremental_run_merges_complaints_into_existing_totals(
    spark, configure, tmp_path
):
    configure({OUTPUT_SETTING: str(tmp_path / "output")})
    raw_layer = Layer(spark, str(tmp_path))
    for batch in (
        [complaint(1), complaint(2)],
        [complaint(2, component="Seats", date_added="20240301")],
    ):
        raw_layer.write("complaints", create_raw_df(spark, "complaints", batch))
        totals_df = merge_fact_complaints(spark, raw_layer.folder)
    assert_same_rows(
        totals_df.select("component", "complaint_count"), [("BRAKES", 1), ("SEATS", 1)]
    )


def test_incremental_run_backfills_only_missing_rows(spark, configure, tmp_path):
    configure({OUTPUT_SETTING: str(tmp_path / "output")})
    late = [complaint(record_id, date_added="20240801") for record_id in (2, 3)]
    undated = [
        complaint(4, date_received="soon", complaint_description=text)
        for text in ("one", "two")
    ]
    raw_layer = Layer(spark, str(tmp_path))
    files_per_run = []
    for batch in (
        [complaint(1), late[0], undated[0]],
        [late[1], *undated],
        [late[1], *undated],
    ):
        raw_layer.write("complaints", create_raw_df(spark, "complaints", batch))
        months_df = backfill_complaint_months(spark, raw_layer.folder)
        files_per_run.append(set((tmp_path / "output").rglob("*.parquet")))
    assert_same_rows(months_df, [(date(2024, 1, 1), 3, 2, 3), (None, 2, 1, 1)])
    assert files_per_run[0] < files_per_run[1] == files_per_run[2]
