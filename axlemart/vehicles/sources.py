"""Schemas and file formats for the complaint, fuel economy and station sources."""

from __future__ import annotations

from axlemart.sources.spec import SourceSpec

# Complaint file fields are mapped by position.
COMPLAINT_SCHEMA = """
    record_id bigint, complaint_id bigint, manufacturer string, make string, model string, model_year string,
    crash_flag string, failure_date string, fire_flag string, injuries string, deaths string,
    component string, city string, state string, vin string, date_received string, date_added string,
    mileage string, occurrences string, complaint_description string, channel string
"""
ECONOMY_SCHEMA = """
    id bigint, make string, model string, year string, fueltype string, trany string, drive string,
    vclass string, cylinders bigint, displ double, city08 string, highway08 string, comb08 string,
    co2 double, fuelcost08 string
"""
STATION_SCHEMA = """
    id bigint, station_name string, fuel_type_code string, city string, state string, status_code string,
    access_code string, latitude string, longitude double, connectors array<string>, `network.id` bigint,
    `network.name` string, `network.site.code` string, open_date string, updated_at string
"""

# Sources loaded by the weekly refresh.
COMPLAINT_ARCHIVES = SourceSpec(
    "complaint_archives",
    "zip_txt",
    "complaints",
    has_header=False,
    field_delimiter="\t",
    text_encoding="latin1",
    inner_file="CASE_ROWS",
    columns=COMPLAINT_SCHEMA,
)
ECONOMY_CSV = SourceSpec("economy_csv", "csv", "fuel_economy", columns=ECONOMY_SCHEMA)
STATION_RESPONSES = SourceSpec(
    "station_responses",
    "json_api",
    "fuel_stations",
    json_record_path="fuel_stations",
    columns=STATION_SCHEMA,
)

# Additional sources loaded on demand.
ECONOMY_TXT = SourceSpec("economy_txt", "txt", "economy_txt", field_delimiter="|")
ECONOMY_XML = SourceSpec("economy_xml", "xml", "economy_xml", columns=ECONOMY_SCHEMA)
STATION_DUMPS = SourceSpec("station_dumps", "zip_csv", "station_dumps")
STATION_LOOKUPS = SourceSpec(
    "station_lookups", "json_api", "station_lookups", columns=STATION_SCHEMA
)
