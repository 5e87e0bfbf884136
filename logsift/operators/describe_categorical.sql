-- Text summary of the log's string columns.
WITH long AS (
  SELECT 'source' AS column_name, source AS value FROM auth_events
  UNION ALL SELECT 'timestamp', "timestamp" FROM auth_events
  UNION ALL SELECT 'user', "user" FROM auth_events
  UNION ALL SELECT 'event', event FROM auth_events
  UNION ALL SELECT 'status', status FROM auth_events
  UNION ALL SELECT 'ip', ip FROM auth_events
  UNION ALL SELECT 'message', message FROM auth_events
), counts AS (
  SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), names AS (
  SELECT DISTINCT column_name FROM long
)
SELECT names.column_name, coalesce(sum(n), 0) AS count, count(value) AS "unique",
  arg_min(value, (-n, value)) AS top, max(n) AS freq
FROM names LEFT JOIN counts USING (column_name) GROUP BY names.column_name
