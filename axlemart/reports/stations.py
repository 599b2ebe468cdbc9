"""Alternative fuel station reports covering fuel availability and geographic proximity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
)

from axlemart.functions.geo import valid_coordinates
from axlemart.functions.names import ascending
from axlemart.operators.cleaning import drop_null_keys, flatten, normalize_keys
from axlemart.operators.joins import lookup, null_safe_join, with_group_totals
from axlemart.operators.nearest import find_nearest_neighbours
from axlemart.operators.proximity import proximity_clusters
from axlemart.operators.ranking import first_per_key
from axlemart.operators.sets import create_local_table
from axlemart.vehicles.recipe import OPEN, VEHICLE_COLUMNS

# Station fuel codes that are pivoted into separate columns.
FUEL_CODES = ("ELEC", "E85", "LPG", "CNG", "BD", "RD", "LNG", "HY")

# Maps a vehicle's rated fuel type to the compatible station fuel codes.
USABLE_FUELS = {
    "CNG": ("CNG",),
    "DIESEL": ("BD", "RD"),
    "ELECTRICITY": ("ELEC",),
    "GASOLINE OR E85": ("E85",),
    "HYDROGEN": ("HY",),
    "LPG": ("LPG",),
}


def _filter_open_named_stations(stations_df: DataFrame) -> DataFrame:
    return stations_df.filter((col("status_code") == OPEN) & isnotnull("station_name"))


def pivot_fuel_mix_by_state(stations_df: DataFrame) -> DataFrame:
    """Count open, named stations by state, pivoted by fuel type."""
    fuel_type = col("fuel_type")
    return (
        _filter_open_named_stations(stations_df)
        .groupBy("state")
        .agg(
            *[count_if(fuel_type == code).alias(code.lower()) for code in FUEL_CODES],
            count_if(fuel_type.isNull() | ~fuel_type.isin(*FUEL_CODES)).alias(
                "other_fuel"
            ),
            count("*").alias("station_count"),
        )
        .withColumn("elec_share", col("elec") / col("station_count"))
    )


def summarize_supply_by_fuel(
    economy_df: DataFrame, stations_df: DataFrame
) -> DataFrame:
    """Count rated vehicles, compatible open stations and states served for each alternative fuel type."""
    mapping_rows = [
        (code, name) for name, codes in USABLE_FUELS.items() for code in codes
    ]
    fuel_mapping_df = create_local_table(
        stations_df.sparkSession, mapping_rows, "fuel_type string, rated_fuel string"
    )
    supply_df = (
        _filter_open_named_stations(stations_df)
        .join(broadcast(fuel_mapping_df), "fuel_type")
        .groupBy("rated_fuel")
        .agg(
            count("*").alias("open_stations"),
            count_distinct("state").alias("states_served"),
        )
    )
    return (
        drop_null_keys(economy_df, VEHICLE_COLUMNS)
        .filter(col("fuel_type").isin(*USABLE_FUELS))
        .groupBy(col("fuel_type").alias("rated_fuel"))
        .agg(count_distinct(*VEHICLE_COLUMNS).alias("vehicle_count"))
        .join(supply_df, "rated_fuel", "left")
        .fillna(0)
        .withColumn("stations_per_vehicle", col("open_stations") / col("vehicle_count"))
    )


def compute_connector_mix(raw_df: DataFrame) -> DataFrame:
    """Count stations by network and connector type from the nested raw fields."""
    exploded_df = flatten(raw_df).select(
        "id",
        col("`network.name`").alias("network_name"),
        explode("connectors").alias("connector"),
    )
    connectors_df = drop_null_keys(
        normalize_keys(exploded_df, ["network_name", "connector"]), ["connector"]
    )
    connector_counts_df = connectors_df.groupBy("network_name", "connector").agg(
        count_distinct("id").alias("station_count")
    )
    network_counts_df = connectors_df.groupBy("network_name").agg(
        count_distinct("id").alias("network_stations")
    )
    return null_safe_join(
        connector_counts_df, network_counts_df, ["network_name"], "inner"
    ).select(
        *connector_counts_df.columns,
        (col("station_count") / col("network_stations")).alias("network_share"),
    )


def get_station_positions(
    processed_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one valid position per station ``id``, keeping the first by group keys, then coordinates."""
    sort_columns = [*group_keys, "latitude", "longitude"]
    valid_df = drop_null_keys(
        processed_df.filter(valid_coordinates()), group_keys
    ).select("id", *sort_columns)
    return first_per_key(valid_df, ["id"], ascending(sort_columns))


def find_nearest_alternative(processed_df: DataFrame) -> DataFrame:
    """Find each station's nearest neighbour with the same fuel type."""
    normalized_df = normalize_keys(
        processed_df.withColumnRenamed("fuel_type_code", "fuel_type"), ["fuel_type"]
    )
    return find_nearest_neighbours(
        get_station_positions(normalized_df, ["fuel_type"]), ["fuel_type"]
    )


def cluster_station_sites(
    processed_df: DataFrame, distance_km: float = 0.1
) -> DataFrame:
    """Cluster stations into physical sites by transitively linking neighbours within ``distance_km``."""
    clustered_df = proximity_clusters(
        get_station_positions(processed_df), distance_km
    ).select("id", "cluster")
    agg_exprs = [F.min("id").alias("site_id"), count("*").alias("site_size")]
    return with_group_totals(clustered_df, ["cluster"], *agg_exprs).drop("cluster")


def find_fuel_corridors(
    station_fact_df: DataFrame, fuel_types_df: DataFrame, range_km: float = 80
) -> DataFrame:
    """Cluster towns with open stations into corridors by transitively linking same-fuel stops within ``range_km``."""
    stops_df = (
        drop_null_keys(station_fact_df, ["location_key", "fuel_type_key"])
        .withColumnsRenamed(
            {
                "fuel_station_fact_key": "id",
                "avg_latitude": "latitude",
                "avg_longitude": "longitude",
            }
        )
        .filter((col("status_code") == OPEN) & valid_coordinates())
    )
    agg_exprs = {
        "corridor_id": F.min("location_key"),
        "corridor_stops": count("*"),
        "corridor_stations": F.sum("station_count"),
    }
    clustered_df = proximity_clusters(stops_df, range_km, ["fuel_type_key"])
    corridors_df = with_group_totals(
        clustered_df,
        ["cluster"],
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    return lookup(corridors_df, fuel_types_df, ["fuel_type_key"]).select(
        "fuel_type", "location_key", *agg_exprs
    )
