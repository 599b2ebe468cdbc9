"""Entry points for the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from axlemart.models import components, forecast, injuries, mileage, themes, zones
from axlemart.reports.stations import get_station_positions
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import COMPLAINTS, ECONOMY, STATIONS


def predict_combined_mpg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing MPG ratings from each vehicle's year, fuel type, transmission, size and engine."""
    return mileage.predict_mileage(Mart(spark, data_dir).processed(ECONOMY))


def classify_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failed component from the description, including for unlabelled complaints."""
    return components.classify_complaints(
        Mart(spark, data_dir).processed(COMPLAINTS, repeats_ok=True)
    )


def discover_defect_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring defect phrases in complaint descriptions, along with the affected vehicles."""
    return themes.summarize_defect_themes(
        Mart(spark, data_dir).processed(COMPLAINTS, repeats_ok=True)
    )


def predict_injury_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score complaints by injury probability so that the highest-risk ones can be reviewed first."""
    return injuries.predict_harm(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def forecast_complaints(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast a year's monthly complaints per component from the previous four years, alongside actuals."""
    return forecast.forecast_by_component(
        Mart(spark, data_dir).complaint_details(repeats_ok=True), date(year, 1, 1)
    )


def station_service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into twenty compact service zones."""
    return zones.assign_service_zones(
        get_station_positions(
            Mart(spark, data_dir).processed(STATIONS, repeats_ok=True)
        )
    )
