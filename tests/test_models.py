"""Tests for model quality on held-out data, data leakage and robustness. All complaints are synthetic."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, struct, to_json
from axlemart.models import (
    components,
    forecast,
    injuries,
    mileage,
    phrases,
    themes,
    zones,
)
from axlemart.operators.cleaning import clean
from axlemart.operators.sets import create_local_table
from axlemart.vehicles.recipe import ECONOMY_RULES, complaint_details
from tests.support.compare import assert_same_rows
from tests.support.frames import complaint, create_raw_df

MODELS = (
    "predict_combined_mpg",
    "classify_component",
    "predict_injury_risk",
    "forecast_complaints",
    "station_service_zones",
)

DEFECTS = [
    ("Brakes", "Tarn", "the brake pedal sank"),
    ("Brakes", "Lynx", "A ROTOR  cracked"),
    ("Engine", "Tarn", "the oil pump failed"),
    ("Seats", "Tarn", "a seat back snapped"),
    ("Tires", "Lynx", "the tread peeled"),
    ("Wheels", "Lynx", "2 lug nuts broke"),
]


@pytest.fixture
def planted():
    return [
        complaint(
            key,
            component=component,
            model=model,
            complaint_description=f"In town, {defect}. I paid ${key}.",
        )
        for key, (component, model, defect) in enumerate(DEFECTS * 30)
    ]


def test_themes_include_seeded_defects_and_exclude_boilerplate(spark, planted):
    themes_df = themes.summarize_defect_themes(
        create_raw_df(spark, "complaints", planted)
    )
    assert_same_rows(
        themes_df.select("theme", "component", "model", "complaints", "lift"),
        [
            ("brake pedal sank", "BRAKES", "TARN", 30, 2.0),
            ("rotor cracked", "BRAKES", "LYNX", 30, 2.0),
            ("oil pump failed", "ENGINE", "TARN", 30, 2.0),
            ("seat back snapped", "SEATS", "TARN", 30, 2.0),
            ("tread peeled", "TIRES", "LYNX", 30, 2.0),
            ("lug nuts broke", "WHEELS", "LYNX", 30, 2.0),
        ],
    )


def test_classifier_does_not_truncate_long_text(spark, planted):
    unlabelled = [
        complaint(
            1001,
            component=None,
            complaint_description="I paid and waited " * 2000 + "till the tread peeled",
        ),
        complaint(1002, component=None, complaint_description="???"),
    ]
    predictions_df = components.classify_complaints(
        create_raw_df(spark, "complaints", planted + unlabelled)
    )
    assert_same_rows(
        predictions_df.filter("NOT has_label"),
        [(1001, False, "TIRES"), (1002, False, "BRAKES")],
    )


def test_forecast_has_no_data_leakage_from_forecast_year(spark):
    def run_forecast(rows):
        details_df = complaint_details(create_raw_df(spark, "complaints", rows))
        return forecast.forecast_by_component(details_df, date(2024, 1, 1)).drop(
            "actual"
        )

    history = [
        complaint(key, date_received=f"{2020 + key % 4}{1 + key % 11:02d}15")
        for key in range(90)
    ]
    future = [
        complaint(100 + key, component=name)
        for key, name in enumerate(["Brakes", "Seats"] * 20)
    ]
    assert_same_rows(run_forecast(history + future), run_forecast(history))


def test_predicts_mpg_for_outliers_and_unseen_categories(spark):
    rated = [
        {"id": key, "displ": 1.0 + key % 4, "comb08": str(40 - 6 * (key % 4))}
        for key in range(1, 60)
    ]
    outlier = {
        "year": "1e300",
        "displ": math.inf,
        "cylinders": -(2**63),
        "make": "Unseen",
    }
    ratings_df = create_raw_df(
        spark, "fuel_economy", [*rated, {"id": 101, **outlier}, {"id": 102, **outlier}]
    )
    first, second = (
        mileage.predict_mileage(clean(ratings_df, ECONOMY_RULES))
        .filter("id > 100")
        .collect()
    )
    assert 0 < first.predicted_mpg == second.predicted_mpg < 200


@pytest.mark.parametrize("places", [1, 3])
def test_each_location_is_a_centroid_when_fewer_locations_than_zones(spark, places):
    rows = [(key, float(key % places), 8.0) for key in range(6)]
    zones_df = zones.assign_service_zones(
        create_local_table(spark, rows, "id bigint, latitude double, longitude double")
    )
    assert_same_rows(zones_df.select("id", "centre_latitude", "centre_longitude"), rows)


def test_rare_vehicle_model_affects_risk_at_high_cardinality(spark):
    common = [
        complaint(5 * key + 1, model=f"M{key // 4}", injuries=str(key % 2))
        for key in range(42_000)
    ]
    rare = [complaint(5 * key + 2, model="Rare", injuries="1") for key in range(3)]
    holdout = [complaint(0, model="Rare"), complaint(5, model="Unseen")]
    details_df = complaint_details(
        create_raw_df(spark, "complaints", common + rare + holdout)
    )
    seen, unseen = injuries.predict_harm(details_df).orderBy("complaint_id").collect()
    assert seen.risk > unseen.risk + 0.01


def test_rare_make_affects_predicted_mpg_at_high_cardinality(spark):
    common = [
        {"id": 5 * key + 1, "make": f"M{key // 3}", "comb08": str(20 + key % 3)}
        for key in range(1500)
    ]
    rare = [
        {"id": 2, "make": "Rare", "comb08": "60"},
        {"id": 0, "make": "Rare"},
        {"id": 5, "make": "Unseen"},
    ]
    ratings_df = clean(
        create_raw_df(spark, "fuel_economy", common + rare), ECONOMY_RULES
    )
    seen, unseen = mileage.predict_mileage(ratings_df).orderBy("id").collect()
    assert seen.predicted_mpg > unseen.predicted_mpg + 3


def test_ngram_join_input_scales_linearly_with_clause_length(
    spark, as_if_large, monkeypatch
):
    join_inputs = []
    monkeypatch.setattr(phrases, "lookup", lambda df, *_: join_inputs.append(df))
    clause = " ".join(f"word{'x' * (index % 7)}" for index in range(2500))
    phrases.match_phrases(
        create_local_table(spark, [(clause,)], "clause string"), spark.range(0), 6
    )
    row_count, json_size = (
        join_inputs[0].agg(count("*"), F.sum(length(to_json(struct("*"))))).first()
    )
    assert row_count == 6 * 2500 - 15 and json_size < 100 * len(clause)
