"""Entry points for the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from axlemart.operators.cleaning import clean_values
from axlemart.operators.staging import stage
from axlemart.reports import (
    cases,
    complaints,
    economy,
    estimates,
    scorecards,
    stations,
    trends,
)
from axlemart.vehicles.mart import Mart
from axlemart.vehicles.recipe import (
    COMPLAINTS,
    DIM_FUEL_TYPE,
    DIM_LOCATION,
    DIM_VEHICLE,
    ECONOMY,
    FACT_COMPLAINTS,
    FACT_FUEL_ECONOMY,
    FACT_FUEL_STATIONS,
    STAGED_COMPLAINTS,
    STATIONS,
)


def complaints_by_make_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complaints, injuries and deaths by make and state from the star schema."""
    fact = FACT_COMPLAINTS.rolled_up(DIM_VEHICLE, DIM_LOCATION)
    return scorecards.summarize_by_make_and_state(
        *Mart(spark, data_dir).star(fact, DIM_VEHICLE, DIM_LOCATION)
    )


def vehicle_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint totals, best MPG and lowest fuel cost for each vehicle."""
    facts = FACT_COMPLAINTS.rolled_up(DIM_VEHICLE), FACT_FUEL_ECONOMY.unnumbered()
    return scorecards.build_vehicle_scorecard(
        *Mart(spark, data_dir).star(DIM_VEHICLE, *facts)
    )


def location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complaint and station counts for each location, with their shares of the state totals."""
    facts = FACT_COMPLAINTS.rolled_up(DIM_LOCATION), FACT_FUEL_STATIONS.unnumbered()
    return scorecards.location_scorecard(
        *Mart(spark, data_dir).star(DIM_LOCATION, *facts)
    )


def fuel_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rated vehicle, station and location counts for each fuel type."""
    facts = FACT_FUEL_ECONOMY.unnumbered(), FACT_FUEL_STATIONS.unnumbered()
    return scorecards.build_fuel_type_scorecard(
        *Mart(spark, data_dir).star(DIM_FUEL_TYPE, *facts)
    )


def complaints_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complaint subtotals for drilling down from all vehicles to make, model and model year."""
    return complaints.rollup(Mart(spark, data_dir).staged(COMPLAINTS))


def top_components_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three components by complaint count for each vehicle."""
    return complaints.get_top_components(Mart(spark, data_dir).staged(COMPLAINTS))


def incident_severity_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize crashes, fires and casualties by make, counting each complaint once rather than per component."""
    return complaints.summarize_incident_severity(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def component_reporting_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportional reporting ratio of each vehicle's components against all other vehicles."""
    return complaints.reporting_ratio(
        Mart(spark, data_dir).staged(COMPLAINTS, repeats_ok=True)
    )


def component_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find components that fail together, based on co-occurrence in the same complaint."""
    return complaints.compute_component_cooccurrence(
        Mart(spark, data_dir).staged(COMPLAINTS, repeats_ok=True)
    )


def monthly_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly complaints by make, with the trailing 12-month total and the count a year earlier."""
    return trends.compute_monthly_trend(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which complaints about a model's component exceed three times the baseline."""
    return trends.detect_spikes(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between failure and complaint by make and year received."""
    return trends.compute_reporting_delay(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def repeat_failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated complaints for the same VIN and component, which suggest ineffective repairs."""
    return trends.find_repeat_failures(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )


def link_complaint_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link complaints about the same car into a case, matching on VIN or failure details."""
    return cases.link_cases(Mart(spark, data_dir).complaint_details(repeats_ok=True))


def economy_trend_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MPG and emissions trends across model years for each make."""
    return economy.compute_trend_by_make(Mart(spark, data_dir).staged(ECONOMY))


def efficiency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vehicles by MPG for each model year and fuel type."""
    return economy.leaders(Mart(spark, data_dir).staged(ECONOMY))


def economy_asof_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up MPG for each vehicle with complaints, falling back to an earlier model year if its own is unrated."""
    mart = Mart(spark, data_dir)
    return economy.join_ratings_asof_year(mart.staged(COMPLAINTS), mart.staged(ECONOMY))


def station_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open stations by state, pivoted by fuel type."""
    return stations.pivot_fuel_mix_by_state(Mart(spark, data_dir).staged(STATIONS))


def fuel_supply_for_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count compatible stations for each vehicle fuel type, mapping fuel names to station fuel codes."""
    mart = Mart(spark, data_dir)
    return stations.summarize_supply_by_fuel(
        mart.staged(ECONOMY, repeats_ok=True), mart.staged(STATIONS)
    )


def connector_mix_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stations by network and connector type."""
    return stations.compute_connector_mix(Mart(spark, data_dir).raw(STATIONS))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's distance to its nearest neighbour with the same fuel type, to show coverage gaps."""
    return stations.find_nearest_alternative(
        Mart(spark, data_dir).processed(STATIONS, repeats_ok=True)
    )


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station records within 100 metres of each other into physical sites."""
    return stations.cluster_station_sites(
        Mart(spark, data_dir).processed(STATIONS, repeats_ok=True)
    )


def fuel_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towns into corridors drivable on a single fuel type, with at most 80 km between stops."""
    return stations.find_fuel_corridors(
        *Mart(spark, data_dir).star(FACT_FUEL_STATIONS, DIM_FUEL_TYPE)
    )


def approx_mileage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of mileage at failure for each component."""
    return estimates.estimate_mileage_quantiles(
        Mart(spark, data_dir).complaint_details()
    )


def approx_frequent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent vehicles in the raw complaints in a single pass, without deduplicating."""
    cleaned_df = clean_values(Mart(spark, data_dir).raw(COMPLAINTS))
    return estimates.find_frequent_vehicles(stage(cleaned_df, STAGED_COMPLAINTS))


def approx_rolling_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct VINs with a complaint per make over a rolling 12-month window."""
    return estimates.estimate_rolling_distinct_vins(
        Mart(spark, data_dir).complaint_details(repeats_ok=True)
    )
