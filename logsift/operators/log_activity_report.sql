-- Event frequencies and per-UTC-minute counts of the cleaned log.
WITH {{clean_auth_events}},
{{parsed_auth_events}}
SELECT 'event' AS series, event AS key, count(*) AS count FROM auth_events_clean WHERE event IS NOT NULL GROUP BY event
UNION ALL
SELECT 'minute', strftime(timezone('UTC', timestamp_parsed), '%Y-%m-%d %H:%M'), count(event)
FROM addressed WHERE timestamp_parsed IS NOT NULL AND line_id IN (SELECT line_id FROM auth_events_clean)
GROUP BY 2
