-- Non-null events per UTC minute over lines with a parsed time.
WITH {{parsed_auth_events}}
SELECT date_trunc('minute', timezone('UTC', timestamp_parsed)) AT TIME ZONE 'UTC' AS minute,
  count(event) AS count
FROM addressed WHERE timestamp_parsed IS NOT NULL GROUP BY 1
