-- Per address, runs of parsed lines whose gap to the previous line is at most 600 s.
WITH {{address_features}},
g AS (
  SELECT ip_clean, line_id, "user", label, timestamp_parsed,
    CASE WHEN lag(_us) OVER w IS NULL OR _us - lag(_us) OVER w > 600000000 THEN 1 ELSE 0 END AS s
  FROM addressed WHERE _us IS NOT NULL
  WINDOW w AS (PARTITION BY ip_clean ORDER BY _us, line_id)
),
n AS (SELECT *, sum(s) OVER (PARTITION BY ip_clean ORDER BY timestamp_parsed, line_id) AS session FROM g)
SELECT ip_clean, CAST(session AS BIGINT) AS session, min(timestamp_parsed) AS start, max(timestamp_parsed) AS "end",
  count(*) AS lines, count(DISTINCT "user") AS users, CAST(sum(label) AS BIGINT) AS positives
FROM n GROUP BY ip_clean, session
