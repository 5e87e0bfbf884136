-- Per-column summary of auth_events (received_at aside).
WITH nums AS (
  SELECT 'line_id' AS col, CAST(line_id AS DOUBLE) AS v FROM auth_events WHERE line_id IS NOT NULL
  UNION ALL SELECT 'duration_ms', duration_ms FROM auth_events WHERE duration_ms IS NOT NULL AND NOT isnan(duration_ms)
  UNION ALL SELECT 'label', CAST(label AS DOUBLE) FROM auth_events WHERE label IS NOT NULL
), texts AS (
  SELECT 'source' AS col, source AS v FROM auth_events
  UNION ALL SELECT 'timestamp', "timestamp" FROM auth_events
  UNION ALL SELECT 'user', "user" FROM auth_events
  UNION ALL SELECT 'event', event FROM auth_events
  UNION ALL SELECT 'status', status FROM auth_events
  UNION ALL SELECT 'ip', ip FROM auth_events
  UNION ALL SELECT 'message', message FROM auth_events
), tcounts AS (SELECT col, v, count(*) AS n FROM texts WHERE v IS NOT NULL GROUP BY ALL),
tnames AS (SELECT DISTINCT col FROM texts)
SELECT t.col AS "column", coalesce(sum(n), 0) AS count, count(v) AS "unique", arg_min(v, (-n, v)) AS top,
  max(n) AS freq, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min,
  CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75, CAST(NULL AS DOUBLE) AS max
FROM tnames t LEFT JOIN tcounts c USING (col) GROUP BY t.col
UNION ALL
SELECT col, count(*), NULL, NULL, NULL, avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25),
  quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)
FROM nums GROUP BY col
