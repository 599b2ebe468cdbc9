"""Boundary tests for report and data quality thresholds. All records are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from axlemart.quality import drift
from axlemart.reports import cases, complaints, trends
from axlemart.vehicles.recipe import complaint_details
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import complaint, create_raw_df

MONDAY = date(2024, 1, 1)


def day(offset: int) -> str:
    return f"{MONDAY + timedelta(offset):%Y%m%d}"


@pytest.fixture
def details(spark):
    """Return a function that builds typed complaint details from per-row overrides. IDs start at 0."""

    def build_details_df(row_overrides: list[dict]):
        rows = [
            complaint(key, **overrides) for key, overrides in enumerate(row_overrides)
        ]
        return complaint_details(create_raw_df(spark, "complaints", rows))

    return build_details_df


def test_episode_splits_only_when_gap_exceeds_90_days(details):
    episodes_df = trends.find_repeat_failures(
        details(
            [{"vin": "V" * 11, "date_received": day(n)} for n in (0, 90, 181, 181, 272)]
        )
    )
    assert_same_rows(
        episodes_df.select("first_received", "complaints"),
        [(MONDAY, 2), (MONDAY + timedelta(181), 2)],
    )


@pytest.mark.parametrize("year_before, is_spike", [(19, True), (20, False)])
def test_spike_must_exceed_three_times_baseline(details, year_before, is_spike):
    rows = [{"date_received": "20230115"}] * year_before + [
        {"date_received": "20240115"}
    ] * 5
    expected = [(MONDAY, 5, year_before / 12)] if is_spike else []
    assert_same_rows(
        trends.detect_spikes(details(rows)).select(
            "month_start", "complaints", "baseline"
        ),
        expected,
    )


def test_delay_percentiles_are_not_interpolated(details):
    rows = [
        {"failure_date": day(-delay), "date_received": day(0)}
        for delay in (-1, *range(10, 101, 10))
    ]
    assert collect_rows(trends.compute_reporting_delay(details(rows))) == [
        ("VELMORA", 2024, 10, 1, 55.0, 50, 90)
    ]


def test_reporting_ratio_is_null_for_component_unique_to_one_vehicle(details):
    rows = (
        [{"component": "Seats"}] * 3
        + [{}] * 3
        + [{"model": "Lynx"}]
        + [{"model": "Lynx", "component": "Tires"}]
    )
    assert_same_rows(
        complaints.reporting_ratio(details(rows)).select(
            "component", "reporting_ratio"
        ),
        [("SEATS", None), ("BRAKES", 1.0)],
    )


def test_links_cases_transitively_across_vin_and_failure_matches(details):
    failure = {"city": "Reno", "failure_date": day(0), "mileage": "100"}
    rows = [
        {"vin": "A" * 11},
        {"vin": "A" * 11, **failure},
        {"vin": "B" * 11, **failure},
        {"vin": "b" * 11},
        {"vin": "0000"},
        {"vin": "0000"},
    ]
    assert_same_rows(
        cases.link_cases(details(rows)),
        [*[(key, 0, 4) for key in range(4)], (4, 4, 1), (5, 5, 1)],
    )


@pytest.mark.parametrize("missing, drifted", [(8, False), (9, True)])
def test_drift_requires_missing_rate_increase_above_threshold(
    details, missing, drifted
):
    assert (
        0.8 - 0.7 > 0.1
    )  # Floating-point error makes doubles unsuitable for the threshold check.

    def build_week_rows(offset: int, null_count: int) -> list[dict]:
        return [
            {"date_added": day(offset), "city": None if n < null_count else "Reno"}
            for n in range(10)
        ]

    rows = (
        build_week_rows(-63, 0) + build_week_rows(-56, 7) + build_week_rows(0, missing)
    )
    drift_df = drift.detect_missing_rate_drift(details(rows), "date_added", ["city"])
    assert collect_rows(
        drift_df.filter(drift_df.week_start == MONDAY).select(
            "baseline_rate", "drifted"
        )
    ) == [(0.7, drifted)]
