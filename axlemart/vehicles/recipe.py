"""Cleaning rules, staging specs and star schema definitions for the vehicle warehouse."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, length, when

from axlemart.functions.parsing import is_finite
from axlemart.operators.cleaning import GENERIC_RULES, CleaningRules
from axlemart.operators.staging import StageSpec, stage
from axlemart.operators.star import Dimension, Fact, Measure, total
from axlemart.plans.recipe import PipelineSpec
from axlemart.vehicles.sources import COMPLAINT_ARCHIVES, ECONOMY_CSV, STATION_RESPONSES

COMPLAINTS = "complaints"
ECONOMY = "fuel_economy"
STATIONS = "fuel_stations"
RAW_TABLE_NAMES = (COMPLAINTS, ECONOMY, STATIONS)
STATION_UPDATES = "station_updates"

VEHICLE_COLUMNS = ("make", "model", "model_year")
VIN_LENGTH = 11

# SQL predicate for staged complaints that report injuries or deaths.
HAS_CASUALTIES_SQL = "injuries > 0 OR deaths > 0"

# Station status codes.
OPEN, RETIRED = "E", "X"

# Raw tables loaded from JSON store the network operator under dotted column names rather than in a struct.
NETWORK_RENAMES = {
    "network.id": "network_id",
    "network.name": "network_name",
    "network.site.code": "network_site_code",
}

RATING_COLUMNS = ("city08", "highway08", "comb08", "co2", "fuelcost08")

ECONOMY_RULES = CleaningRules(
    upper=("make", "model", "fueltype", "trany", "drive"),
    numbers=("year", *RATING_COLUMNS),
    nonnegative=("comb08",),
)
STATION_RULES = CleaningRules(
    renames=NETWORK_RENAMES,
    upper=(
        "station_name",
        "fuel_type_code",
        "city",
        "state",
        "status_code",
        "access_code",
    ),
    numbers=("latitude", "longitude"),
)

STAGED_COMPLAINTS = StageSpec(
    columns=(
        "complaint_id",
        *VEHICLE_COLUMNS,
        "component",
        "city",
        "state",
        "injuries",
        "deaths",
    ),
    keys=("make", "model", "component", "city", "state"),
    whole_numbers=("model_year",),
    numbers=("injuries", "deaths"),
    defaults={"injuries": 0.0, "deaths": 0.0},
)
STAGED_ECONOMY = StageSpec(
    columns=(*VEHICLE_COLUMNS, "fuel_type", *RATING_COLUMNS),
    renames={"year": "model_year", "fueltype": "fuel_type"},
    keys=("make", "model", "fuel_type"),
    whole_numbers=("model_year",),
    numbers=RATING_COLUMNS,
)
STAGED_STATIONS = StageSpec(
    columns=(
        "station_name",
        "fuel_type",
        "city",
        "state",
        "status_code",
        "latitude",
        "longitude",
    ),
    renames={"fuel_type_code": "fuel_type"},
    keys=("station_name", "fuel_type", "city", "state", "status_code"),
    numbers=("latitude", "longitude"),
)

_DATE_COLUMNS = ("failure_date", "date_received", "date_added")
STAGED_DETAILS = replace(
    STAGED_COMPLAINTS,
    columns=(
        "record_id",
        *STAGED_COMPLAINTS.columns,
        "vin",
        "crash",
        "fire",
        *_DATE_COLUMNS,
        "mileage",
    ),
    renames={"crash_flag": "crash", "fire_flag": "fire"},
    keys=(*STAGED_COMPLAINTS.keys, "vin"),
    numbers=(*STAGED_COMPLAINTS.numbers, "mileage"),
    flags=("crash", "fire"),
    dates=_DATE_COLUMNS,
)

DIM_VEHICLE = Dimension(
    "dim_vehicle", "vehicle_key", VEHICLE_COLUMNS, sources=(COMPLAINTS, ECONOMY)
)
DIM_LOCATION = Dimension(
    "dim_location",
    "location_key",
    ("state", "city"),
    sources=(COMPLAINTS, STATIONS),
    optional=("city",),
)
DIM_FUEL_TYPE = Dimension(
    "dim_fuel_type", "fuel_type_key", ("fuel_type",), sources=(ECONOMY, STATIONS)
)

FACT_COMPLAINTS = Fact(
    "fact_complaints",
    "complaint_fact_key",
    source=COMPLAINTS,
    dimensions=(DIM_VEHICLE, DIM_LOCATION),
    attributes=("component",),
    measures=(
        Measure("complaint_count", count, "complaint_id"),
        Measure("total_injuries", total, "injuries"),
        Measure("total_deaths", total, "deaths"),
    ),
    headline="complaint_count",
)
FACT_FUEL_ECONOMY = Fact(
    "fact_fuel_economy",
    "fuel_economy_fact_key",
    source=ECONOMY,
    dimensions=(DIM_VEHICLE, DIM_FUEL_TYPE),
    attributes=(),
    measures=(
        Measure("avg_city_mpg", avg, "city08"),
        Measure("avg_highway_mpg", avg, "highway08"),
        Measure("avg_combined_mpg", avg, "comb08"),
        Measure("avg_co2_emissions", avg, "co2"),
        Measure("avg_fuel_cost", avg, "fuelcost08"),
    ),
    headline="avg_combined_mpg",
)
FACT_FUEL_STATIONS = Fact(
    "fact_fuel_stations",
    "fuel_station_fact_key",
    source=STATIONS,
    dimensions=(DIM_LOCATION, DIM_FUEL_TYPE),
    attributes=("status_code",),
    measures=(
        Measure("station_count", count, "station_name"),
        Measure("avg_latitude", avg, "latitude"),
        Measure("avg_longitude", avg, "longitude"),
    ),
    headline="station_count",
)

PIPELINE_SPEC = PipelineSpec(
    sources=(COMPLAINT_ARCHIVES, ECONOMY_CSV, STATION_RESPONSES),
    rules={COMPLAINTS: GENERIC_RULES, STATIONS: STATION_RULES, ECONOMY: ECONOMY_RULES},
    staging={
        COMPLAINTS: STAGED_COMPLAINTS,
        ECONOMY: STAGED_ECONOMY,
        STATIONS: STAGED_STATIONS,
    },
    dimensions=(DIM_VEHICLE, DIM_LOCATION, DIM_FUEL_TYPE),
    facts=(FACT_COMPLAINTS, FACT_FUEL_ECONOMY, FACT_FUEL_STATIONS),
)


def complaint_details(processed_df: DataFrame) -> DataFrame:
    """Stage complaints, keeping the dates, flags, VIN and mileage that the star schema drops."""
    return stage(processed_df, STAGED_DETAILS).withColumns(
        {
            "vin": when(length("vin") == VIN_LENGTH, col("vin")),
            "mileage": when(
                is_finite("mileage") & (col("mileage") >= 0), col("mileage")
            ),
        }
    )
