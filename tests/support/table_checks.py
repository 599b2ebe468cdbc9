"""Brute-force checks for table jobs that have no reference SQL query. Each check is named after its job."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from axlemart.vehicles.recipe import PIPELINE_SPEC
from tests.support.brute_force import (
    pairwise_distances_km,
    edit_distance,
    brute_force_connected_components,
)
from tests.support.compare import assert_same_rows, same_value
from tests.support.dataset import Dataset
from tests.support.odd_data import SCHEMAS
from tests.support.plain_reader import number

_VEHICLE_COLUMNS = ("make", "model", "model_year")
_CURATED_TABLES = (
    "dim_vehicle",
    "dim_location",
    "dim_fuel_type",
    "fact_complaints",
    "fact_fuel_economy",
    "fact_fuel_stations",
)


def _select_non_null_rows(records: list[dict], *columns: str) -> list[tuple]:
    return [
        values
        for record in records
        if None not in (values := tuple(record[column] for column in columns))
    ]


def _is_valid_coordinate(latitude: float, longitude: float) -> bool:
    return abs(latitude) <= 90 and abs(longitude) <= 180


def _get_station_points(dataset, *group_columns: str) -> dict[int, tuple]:
    snapshot_rows = [
        row for row in dataset.records("station_versions") if row["fetched_at"] is None
    ]
    rows = sorted(
        _select_non_null_rows(
            snapshot_rows, "id", *group_columns, "latitude", "longitude"
        ),
        reverse=True,
    )
    return {row[0]: row[1:] for row in rows if _is_valid_coordinate(*row[-2:])}


def _cluster_by_distance(points: dict, distance_km: float) -> dict:
    keys = list(points)
    neighbor_pairs = np.argwhere(
        pairwise_distances_km(list(points.values())) <= distance_km
    )
    return brute_force_connected_components(
        keys, [(keys[a], keys[b]) for a, b in neighbor_pairs]
    )


def export_layer(rows, dataset):
    def build_expected_summary(name):
        table = dataset.defined(name)
        sql_types = {"int64": "INT", "double": "FLOAT", "string": "VARCHAR(255)"}
        column_defs = [
            f"    {column.name} {sql_types[str(column.type)]}"
            for column in table.schema
        ]
        return (
            name,
            table.num_rows,
            table.num_rows,
            f"CREATE TABLE {name} (\n" + ",\n".join(column_defs) + "\n);\n",
        )

    assert_same_rows(rows, map(build_expected_summary, _CURATED_TABLES))


def load_fuel_economy(rows, dataset):
    assert_same_rows(
        rows, [row.values() for row in dataset.records("fact_fuel_economy")]
    )


def match_unrated_models(rows, dataset):
    rated = set(
        _select_non_null_rows(dataset.records("stage_fuel_economy"), *_VEHICLE_COLUMNS)
    )
    candidates = defaultdict(list)
    for make, model, year in rated:
        candidates[make, year].append(model)
    expected = []
    for make, model, year in (
        set(
            _select_non_null_rows(
                dataset.records("stage_complaints"), *_VEHICLE_COLUMNS
            )
        )
        - rated
    ):
        distance, best_match = min(
            (
                (edit_distance(model, candidate), candidate)
                for candidate in candidates[make, year]
            ),
            default=(3, None),
        )
        expected.append(
            (
                make,
                model,
                year,
                *((best_match, distance) if distance <= 2 else (None, None)),
            )
        )
    assert_same_rows(rows, expected)


def link_complaint_cases(rows, dataset):
    details = dataset.records("stage_complaint_details")
    edges, first_id_by_key = [], {}
    for key_columns in (
        ["vin"],
        [*_VEHICLE_COLUMNS, "state", "city", "failure_date", "mileage"],
    ):
        for complaint_id, *values in _select_non_null_rows(
            details, "complaint_id", *key_columns
        ):
            edges.append(
                (complaint_id, first_id_by_key.setdefault(tuple(values), complaint_id))
            )
    cases = brute_force_connected_components(
        [
            complaint_id
            for (complaint_id,) in _select_non_null_rows(details, "complaint_id")
        ],
        edges,
    )
    assert_same_rows(
        rows,
        [(complaint_id, case[0], len(case)) for complaint_id, case in cases.items()],
    )


def nearest_station(rows, dataset):
    points = _get_station_points(dataset, "fuel_type")
    assert_same_rows(
        [(row.id, row.fuel_type) for row in rows],
        [(key, point[0]) for key, point in points.items()],
    )
    for fuel_type in {row.fuel_type for row in rows}:
        stations = [row for row in rows if row.fuel_type == fuel_type]
        index_by_id = {row.id: position for position, row in enumerate(stations)}
        distances = pairwise_distances_km([points[row.id][1:] for row in stations])
        np.fill_diagonal(distances, math.inf)
        for row, row_distances in zip(stations, distances):
            if len(stations) == 1:
                assert (row.nearest_id, row.distance_km) == (None, None)
            else:
                min_distance = pytest.approx(row_distances.min(), rel=1e-7, abs=1e-9)
                assert (
                    row.distance_km == min_distance
                    and row_distances[index_by_id[row.nearest_id]] == min_distance
                )


def station_sites(rows, dataset):
    sites = _cluster_by_distance(_get_station_points(dataset), 0.1)
    assert_same_rows(
        rows, [(station_id, site[0], len(site)) for station_id, site in sites.items()]
    )


def fuel_corridors(rows, dataset):
    open_rows = [
        row
        for row in dataset.records("fact_fuel_stations")
        if row["status_code"] == "E"
    ]
    stops = _select_non_null_rows(
        open_rows,
        "fuel_type_key",
        "location_key",
        "station_count",
        "avg_latitude",
        "avg_longitude",
    )
    expected = []
    for fuel in dataset.records("dim_fuel_type"):
        points = {
            stop[1:3]: stop[3:]
            for stop in stops
            if stop[0] == fuel["fuel_type_key"] and _is_valid_coordinate(*stop[3:])
        }
        for (location_key, _), corridor in _cluster_by_distance(points, 80).items():
            expected.append(
                (
                    fuel["fuel_type"],
                    location_key,
                    corridor[0][0],
                    len(corridor),
                    sum(count for _, count in corridor),
                )
            )
    assert_same_rows(rows, expected)


def approx_column_cardinality(rows, dataset):
    exact_counts = {
        tuple(row.values())[:3]: row["distinct_count"]
        for row in dataset.records("exact_column_cardinality")
    }
    assert_same_rows([row[:3] for row in rows], exact_counts)
    assert all(
        row.approx_distinct == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        for row in rows
    )


def approx_rolling_vins(rows, dataset):
    exact_counts = {
        (row["make"], row["month_start"]): row["vins"]
        for row in dataset.records("exact_rolling_vins")
    }
    assert_same_rows([row[:2] for row in rows], exact_counts)
    assert all(
        row.approx_vins == pytest.approx(exact_counts[row[:2]], rel=0.08, abs=2)
        for row in rows
    )


def approx_mileage_quantiles(rows, dataset):
    mileages = defaultdict(list)
    for row in dataset.records("stage_complaint_details"):
        if row["mileage"] is not None:
            mileages[row["component"]].append(row["mileage"])
    assert_same_rows(
        [row[:2] for row in rows],
        [(component, len(values)) for component, values in mileages.items()],
    )
    for component, count, *estimates in rows:
        values = np.array(mileages[component])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def approx_frequent_vehicles(rows, dataset):
    keys = _select_non_null_rows(dataset.records("normalize_keys"), *_VEHICLE_COLUMNS)
    parsed_keys = [(make, model, number(year)) for make, model, year in keys]
    exact_counts = Counter(
        row
        for row in parsed_keys
        if row[2] is not None and row[2].is_integer() and abs(row[2]) < 2**63
    )
    total = exact_counts.total()
    reported = {row[:3]: row for row in rows}
    assert {
        vehicle for vehicle, count in exact_counts.items() if count * 1000 >= total
    } <= reported.keys()
    for vehicle, row in reported.items():
        assert row.total_rows == total and exact_counts[vehicle] >= 0.0008 * total
        assert abs(row.approx_rows - exact_counts[vehicle]) <= math.ceil(0.0002 * total)


def predict_combined_mpg(rows, dataset):
    def is_valid_mpg(mpg):
        return mpg is not None and 0 < mpg < math.inf

    ratings = [
        (row["id"], row["comb08"]) for row in dataset.records("clean_fuel_economy")
    ]
    train_labels = [mpg for key, mpg in ratings if is_valid_mpg(mpg) and key % 5]
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, mpg) for key, mpg in ratings if not (is_valid_mpg(mpg) and key % 5)],
    )
    assert all(is_valid_mpg(row.predicted_mpg) for row in rows)
    if len(train_labels) >= 1000:
        actual, predicted = np.array(
            [row[1:] for row in rows if is_valid_mpg(row.comb08)]
        ).T
        assert (
            abs(predicted - actual).mean()
            <= 0.4 * abs(np.mean(train_labels) - actual).mean()
        )


def predict_injury_risk(rows, dataset):
    labels = defaultdict(bool)
    for complaint_id, injuries, deaths in _select_non_null_rows(
        dataset.records("stage_complaints"), "complaint_id", "injuries", "deaths"
    ):
        labels[complaint_id] |= injuries > 0 or deaths > 0
    assert_same_rows(
        [row[:2] for row in rows], [pair for pair in labels.items() if pair[0] % 5 == 0]
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    if (train_size := len(labels) - len(rows)) >= 5000:
        positives, negatives = (
            np.array([row.risk for row in rows if row.harmed == label])
            for label in (True, False)
        )
        roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        assert roc_auc >= (0.78 if train_size >= 50_000 else 0.65)


def _get_complaint_texts_and_labels(dataset) -> tuple[dict[int, str], dict[int, set]]:
    texts = dict(
        sorted(
            _select_non_null_rows(
                dataset.records("clean_complaints"),
                "complaint_id",
                "complaint_description",
            ),
            reverse=True,
        )
    )
    labels = defaultdict(set)
    for complaint_id, component in _select_non_null_rows(
        dataset.records("stage_complaints"), "complaint_id", "component"
    ):
        labels[complaint_id].add(component)
    return texts, labels


def classify_component(rows, dataset):
    texts, labels = _get_complaint_texts_and_labels(dataset)
    train_ids = {
        complaint_id
        for complaint_id in texts
        if labels[complaint_id] and complaint_id % 5
    }
    assert_same_rows(
        [row[:2] for row in rows],
        [(key, bool(labels[key])) for key in texts.keys() - train_ids],
    )
    assert {row.predicted_component for row in rows} <= (
        {label for key in train_ids for label in labels[key]} or {None}
    )
    predictions = {(texts[row.complaint_id], row.predicted_component) for row in rows}
    assert len(predictions) == len(dict(predictions))
    if len(train_ids) >= 5000:
        assert (
            np.mean(
                [
                    row.predicted_component in labels[row.complaint_id]
                    for row in rows
                    if row.has_label
                ]
            )
            >= 0.65
        )


def discover_defect_themes(rows, dataset):
    texts, _ = _get_complaint_texts_and_labels(dataset)
    assert len(
        {(row.theme, row.make, row.model, row.model_year) for row in rows}
    ) == len(rows)
    totals = Counter()
    for row in rows:
        totals[row.theme] += row.complaints
    assert all(
        row.theme_complaints == totals[row.theme] and row.lift > 0 for row in rows
    )
    if len(texts) >= 5000:
        assert len(totals) > 2 * len({row.component for row in rows})
        assert totals.total() > len(texts) / 2


def forecast_complaints(rows, dataset):
    complaints = _select_non_null_rows(
        dataset.records("stage_complaint_details"),
        "component",
        "date_received",
        "complaint_id",
    )
    monthly_counts = Counter(
        row[:2]
        for row in {
            (component, day.replace(day=1), key) for component, day, key in complaints
        }
    )
    train_counts = Counter(
        component
        for component, month in monthly_counts.elements()
        if 2020 <= month.year <= 2023
    )
    expected_keys = [
        (component, date(2024, month, 1))
        for component in train_counts
        for month in range(1, 13)
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, monthly_counts[key]) for key in expected_keys],
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    if train_counts.total() >= 5000:
        baseline_error = sum(
            abs(train_counts[row.component] / 48 - row.actual) for row in rows
        )
        max_error_ratio = 0.85 if train_counts.total() >= 50_000 else 1.1
        assert (
            sum(abs(row.forecast - row.actual) for row in rows)
            <= max_error_ratio * baseline_error
        )


def station_service_zones(rows, dataset):
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, *point) for key, point in _get_station_points(dataset).items()],
    )
    centroids = {row[3:] for row in rows}
    assert len(centroids) == len({row.zone_id for row in rows} & set(range(20)))
    for row in rows:
        assert (
            math.dist(row[1:3], row[4:])
            <= min(math.dist(row[1:3], centroid[1:]) for centroid in centroids) + 1e-9
        )
    if len(rows) >= 1000:
        points = np.array([row[1:3] for row in rows])
        zones = np.array([row.zone_id for row in rows])
        cost = sum(math.dist(row[1:3], row[4:]) ** 2 for row in rows)
        assert cost <= 0.2 * points.var(axis=0).sum() * len(points)
        assert (
            sum(
                points[zones == zone].var(axis=0).sum() * (zones == zone).sum()
                for zone in set(zones)
            )
            >= 0.98 * cost
        )


def _is_added_since_2024(row: dict) -> bool:
    date_added = (row["date_added"] or "").strip()
    try:
        return (
            bool(re.fullmatch("20[0-9]{6}", date_added))
            and date.fromisoformat(date_added).year >= 2024
        )
    except ValueError:
        return False


def diff_star_releases(rows, dataset):
    old_complaints = [
        row for row in dataset.records("complaints") if not _is_added_since_2024(row)
    ]
    new_stations = [
        row | {"fuel_type_code": row["fuel_type"], "latitude": repr(row["latitude"])}
        for row in dataset.records("upsert_stations")
    ]
    old_star = Dataset(
        dataset.folder,
        complaints=pa.Table.from_pylist(old_complaints, SCHEMAS["complaints"]),
    ).star
    new_star = Dataset(
        dataset.folder,
        fuel_stations=pa.Table.from_pylist(new_stations, SCHEMAS["fuel_stations"]),
    ).star
    expected = []
    for table in PIPELINE_SPEC.tables:
        for natural_key in old_star[table.name].keys() | new_star[table.name].keys():
            old, new = old_star[table.name].get(natural_key), new_star[table.name].get(
                natural_key
            )
            measures = [
                measure.name
                for measure in getattr(table, "measures", ())
                if old and new
            ]
            changed_measures = [
                name for name in measures if not same_value(old[name], new[name])
            ]
            change_type = (
                "added"
                if not old
                else "removed" if not new else "changed" if changed_measures else "same"
            )
            expected.append(
                (
                    table.name,
                    old and old[table.key],
                    new and new[table.key],
                    change_type,
                    ",".join(changed_measures) or None,
                )
            )
    assert_same_rows(rows, expected)
