-- Per text column: each non-null value's count and rank (count desc, value asc).
WITH long AS (
  SELECT 'source' AS column_name, source AS value FROM auth_events WHERE source IS NOT NULL
  UNION ALL SELECT 'user', "user" FROM auth_events WHERE "user" IS NOT NULL
  UNION ALL SELECT 'event', event FROM auth_events WHERE event IS NOT NULL
  UNION ALL SELECT 'status', status FROM auth_events WHERE status IS NOT NULL
  UNION ALL SELECT 'ip', ip FROM auth_events WHERE ip IS NOT NULL
), counts AS (
  SELECT column_name, value, count(*) AS count FROM long GROUP BY column_name, value
)
SELECT column_name, value, count,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC) AS INTEGER) AS rank
FROM counts
