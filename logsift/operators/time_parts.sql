-- Parsed event time and its UTC calendar parts.
WITH {{parsed_auth_events}}
SELECT line_id, timestamp_parsed, "date", hour, minute, weekday, is_weekend FROM addressed
