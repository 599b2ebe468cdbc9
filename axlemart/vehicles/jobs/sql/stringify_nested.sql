-- Patching an empty object leaves out the null fields.
SELECT * REPLACE (
    to_json(connectors)::VARCHAR AS connectors,
    json_merge_patch('{}', to_json(network))::VARCHAR AS network
)
FROM fuel_stations
