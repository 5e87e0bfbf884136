-- What is known of each line's address when the line arrives: only lines up to it, in the order of line_id, count.
WITH {{parsed_auth_events}},
firsts AS (
  SELECT min(line_id) AS line_id, 1 AS _new FROM addressed WHERE "user" IS NOT NULL GROUP BY ip_clean, "user"
),
earlier AS (
  SELECT a.line_id, max(b._us) AS _latest, count(b.line_id) FILTER (WHERE b._us >= a._us - 600000000) AS events_prev_10min
  FROM addressed a JOIN addressed b ON a.ip_clean = b.ip_clean AND b.line_id < a.line_id AND b._us <= a._us
  GROUP BY a.line_id
)
SELECT line_id, ip_clean, is_valid_ipv4, coalesce(hour, 0) AS hour, coalesce(weekday, 0) AS weekday, is_weekend,
  count(*) OVER (PARTITION BY ip_clean ORDER BY line_id) AS count_per_ip,
  CAST(coalesce(sum(_new) OVER (PARTITION BY ip_clean ORDER BY line_id), 0) AS BIGINT) AS unique_users_per_ip,
  CASE WHEN hour IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY ip_clean, hour ORDER BY line_id) END AS events_per_ip_hour,
  coalesce((_us - _latest) / 1e6, 0) AS secs_since_prev_event, coalesce(events_prev_10min, 0) AS events_prev_10min
FROM addressed LEFT JOIN firsts USING (line_id) LEFT JOIN earlier USING (line_id)
