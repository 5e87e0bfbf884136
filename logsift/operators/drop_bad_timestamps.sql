-- Lines whose event time parses.
WITH {{parsed_auth_events}}
SELECT line_id, event, timestamp_parsed FROM addressed WHERE timestamp_parsed IS NOT NULL
