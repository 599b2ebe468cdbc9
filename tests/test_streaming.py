"""Micro-batch tests for streaming jobs, simulating crashes after a batch is written. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from axlemart.incremental.keyed import KeyedTable
from axlemart.operators.sets import create_local_table
from axlemart.sources.spec import SourceSpec
from axlemart.storage.layer import Layer
from axlemart.storage.scratch import OUTPUT_SETTING, scratch_folder
from axlemart.streaming.complaints import (
    ComplaintFactJob,
    ProcessedComplaintsJob,
    VehicleAlertsJob,
    WeeklyComplaintsJob,
)
from axlemart.streaming.ingest import SourceIngestJob
from axlemart.streaming.jobs import stream_vehicle_alerts
from axlemart.streaming.stations import StationStatusJob
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import complaint, create_raw_df
from tests.support.odd_data import downloads


class MicroBatchHarness:
    """Delivers micro-batches of one table to a job, recreating the job from its persisted state each time."""

    def __init__(self, spark, base_dir: Path, table_name: str, job_class, *job_args):
        self.spark = spark
        self.folder = base_dir
        self.table = table_name
        self.job = lambda: job_class(spark, str(base_dir / "job"), *job_args)

    def deliver(self, *rows: dict, crash: bool = False):
        batch_df = create_raw_df(self.spark, self.table, list(rows))
        batch_df.write.mode("append").parquet(str(self.folder / "inbox"))
        stream_df = self.spark.readStream.schema(batch_df.schema).parquet(
            str(self.folder / "inbox")
        )
        self.job().catch_up(stream_df)
        if crash:
            # Delete the latest commit log entry so that Spark replays the batch.
            commit_file = max((self.folder / "job/progress/commits").glob("[0-9]"))
            commit_file.unlink()
            commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
            self.job().catch_up(stream_df)
        return self.job().result()


def test_deduplicates_rows_across_batches(spark, tmp_path):
    harness = MicroBatchHarness(spark, tmp_path, "complaints", ProcessedComplaintsJob)
    assert harness.deliver(complaint(1), complaint(1)).count() == 1
    result_df = harness.deliver(
        complaint(1, make="Velmora\t"), complaint(1, make="VELMORA"), crash=True
    )
    assert_same_rows(result_df.select("make"), [("Velmora",), ("VELMORA",)])


def test_fact_updates_incrementally_and_groups_unmatched_vehicles_under_null_key(
    spark, tmp_path
):
    vehicles_df = create_local_table(
        spark,
        [(5, "VELMORA", "TARN", 2019)],
        "vehicle_key bigint, make string, model string, model_year bigint",
    )
    locations_df = create_local_table(
        spark, [(8, "QA", None)], "location_key bigint, state string, city string"
    )
    harness = MicroBatchHarness(
        spark, tmp_path, "complaints", ComplaintFactJob, vehicles_df, locations_df
    )
    assert collect_rows(harness.deliver(complaint(1, injuries="2"))) == [
        (5, 8, "BRAKES", 1, 2.0, 0.0)
    ]
    fact_df = harness.deliver(
        complaint(1, injuries="2"),
        complaint(2),
        complaint(3, model="New"),
        complaint(4, model="Newer"),
        crash=True,
    )
    assert_same_rows(
        fact_df, [(5, 8, "BRAKES", 2, 2.0, 0.0), (None, 8, "BRAKES", 2, 0.0, 0.0)]
    )


def test_late_row_updates_its_event_time_week(spark, tmp_path):
    harness = MicroBatchHarness(spark, tmp_path, "complaints", WeeklyComplaintsJob)
    harness.deliver(complaint(1, date_received="20200101"), complaint(2))
    weekly_df = harness.deliver(
        complaint(1, date_received="20200102", crash_flag="y"), crash=True
    )
    assert_same_rows(
        weekly_df,
        [
            (date(2019, 12, 30), "BRAKES", 1, 1, 0),
            (date(2024, 1, 8), "BRAKES", 1, 0, 0),
        ],
    )


def test_late_rows_retract_and_create_alerts(spark, tmp_path):
    harness = MicroBatchHarness(spark, tmp_path, "complaints", VehicleAlertsJob)

    def deliver_and_collect_alerts(received_dates: dict[int, str], crash: bool = False):
        rows = [
            complaint(key, date_received=day) for key, day in received_dates.items()
        ]
        return collect_rows(
            harness.deliver(*rows, crash=crash).select(
                "alert_date", "window_complaints"
            )
        )

    assert deliver_and_collect_alerts(
        {1: "20240102", 2: "20240110", 3: "20240110", 4: "20240110", 5: "20240131"}
    ) == [(date(2024, 1, 31), 5)]
    assert deliver_and_collect_alerts({1: "20240101"}, crash=True) == []
    assert deliver_and_collect_alerts({6: "20240110", 7: "20240105"}) == [
        (date(2024, 1, 10), 6)
    ]


def test_removes_status_group_with_no_remaining_stations(spark, tmp_path):
    def build_station_update(station_id: int, status: str, month: int) -> dict:
        return {
            "id": station_id,
            "status_code": status,
            "updated_at": datetime(2024, month, 1),
            "fetched_at": datetime(2024, 9, month),
        }

    harness = MicroBatchHarness(spark, tmp_path, "station_updates", StationStatusJob)
    assert (
        harness.deliver(
            build_station_update(1, "P", 2), build_station_update(2, "E", 3)
        ).count()
        == 2
    )
    counts_df = harness.deliver(
        build_station_update(1, "e", 4), build_station_update(2, "T", 1), crash=True
    )
    assert collect_rows(counts_df) == [(None, None, "E", 2, datetime(2024, 4, 1))]


def test_ingest_reports_malformed_files_and_supports_schema_evolution(spark, tmp_path):
    harness = MicroBatchHarness(
        spark,
        tmp_path,
        "source_files",
        SourceIngestJob,
        SourceSpec("feed", "csv", "feed", columns="n bigint"),
    )
    valid_file, malformed_file, new_column_file = downloads(
        {"feed": [b"n\n1\n", b'n\n"2', b"n,note\n3,new\n"]}
    )
    harness.deliver(valid_file)
    assert_same_rows(
        harness.deliver(malformed_file, new_column_file, crash=True),
        [(1, 1, None), (3, 3, "new")],
    )
    assert collect_rows(
        harness.job().rejected_files().select("file_id", "outcome")
    ) == [(2, "unreadable")]


def test_streaming_source_requires_explicit_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="declare"):
        SourceIngestJob(spark, str(tmp_path), SourceSpec("feed", "csv", "feed"))


def test_entry_point_resumes_from_last_run_and_cleans_up_scratch(
    spark, configure, tmp_path
):
    configure({OUTPUT_SETTING: str(tmp_path / "output")})
    raw = Layer(spark, str(tmp_path))
    scratch_dir = Path(scratch_folder(spark, "any").removeprefix("file:")).parent
    scratch_before = set(scratch_dir.glob("*"))
    for complaint_count, expected_alerts in [(4, []), (6, [(6,)])]:
        raw.write(
            "complaints",
            create_raw_df(
                spark, "complaints", list(map(complaint, range(complaint_count)))
            ),
        )
        assert (
            collect_rows(
                stream_vehicle_alerts(spark, raw.folder).select("window_complaints")
            )
            == expected_alerts
        )
    assert (
        spark.read.parquet(str(tmp_path / "output/vehicle_alerts/inbox/*")).count() == 6
    )
    assert set(scratch_dir.glob("*")) == scratch_before


@pytest.mark.parametrize("job_class", [VehicleAlertsJob, StationStatusJob])
def test_single_row_batch_prunes_history_scan_by_bucket(
    spark, tmp_path, monkeypatch, job_class
):
    def build_row(key: int) -> dict:
        return complaint(key, model=f"M{key}", id=key, updated_at=datetime(2024, 1, 1))

    harness = MicroBatchHarness(
        spark,
        tmp_path,
        "complaints" if job_class is VehicleAlertsJob else "station_updates",
        job_class,
    )
    harness.deliver(*map(build_row, range(3000)))
    scans, original_resolve = [], KeyedTable._resolve
    monkeypatch.setattr(
        KeyedTable,
        "_resolve",
        lambda *args: scans.append(original_resolve(*args)) or scans[-1],
    )
    harness.deliver(build_row(-1))
    bucketed_scans = [scan for scan in scans if "_bucket" in scan.columns]
    assert bucketed_scans and all(scan.count() < 30 for scan in scans[:-1])
    assert all(
        "EqualTo(_bucket" in scan._jdf.queryExecution().executedPlan().toString()
        for scan in bucketed_scans
    )
