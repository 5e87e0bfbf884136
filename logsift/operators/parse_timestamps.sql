-- Raw event-time text and the parsed UTC time.
WITH {{parsed_auth_events}}
SELECT line_id, "timestamp", timestamp_parsed FROM addressed
