-- Fragment: every address feature, unfilled, for each auth_events line.
-- Rolling counts are stated as a self-join: the other lines of the address
-- within ten minutes, plus lines at the same instant with a smaller line_id.
{{parsed_auth_events}},
per_ip AS (
  SELECT ip_clean, count(*) AS count_per_ip, count(DISTINCT "user") AS unique_users_per_ip
  FROM addressed GROUP BY ip_clean
),
per_ip_hour AS (
  SELECT ip_clean, hour, count(*) AS events_per_ip_hour
  FROM addressed WHERE _us IS NOT NULL GROUP BY ip_clean, hour
),
gaps AS (
  SELECT line_id,
    (_us - lag(_us) OVER w) / 1e6 AS secs_since_prev_event,
    (lead(_us) OVER w - _us) / 1e6 AS secs_to_next_event
  FROM addressed WHERE _us IS NOT NULL
  WINDOW w AS (PARTITION BY ip_clean ORDER BY _us, line_id)
),
rolling AS (
  SELECT a.line_id,
    count(b.line_id) FILTER (WHERE b._us < a._us OR (b._us = a._us AND b.line_id < a.line_id)) AS events_prev_10min,
    count(b.line_id) FILTER (WHERE b._us > a._us OR (b._us = a._us AND b.line_id < a.line_id)) AS events_next_10min
  FROM addressed a
  LEFT JOIN addressed b
    ON a.ip_clean = b.ip_clean AND b.line_id <> a.line_id
   AND b._us BETWEEN a._us - 600000000 AND a._us + 600000000
  WHERE a._us IS NOT NULL
  GROUP BY a.line_id
),
peak AS (
  SELECT hour FROM (
    SELECT hour, count(*) AS n FROM addressed WHERE hour IS NOT NULL GROUP BY hour
    ORDER BY n DESC, hour ASC LIMIT 3)
),
features AS (
  SELECT a.* EXCLUDE (_us),
    p.count_per_ip, p.unique_users_per_ip, h.events_per_ip_hour,
    g.secs_since_prev_event, g.secs_to_next_event,
    r.events_prev_10min, r.events_next_10min,
    CAST(CASE WHEN a.hour IN (SELECT hour FROM peak) THEN 1 ELSE 0 END AS INTEGER) AS is_peak_hour
  FROM addressed a
  JOIN per_ip p USING (ip_clean)
  LEFT JOIN per_ip_hour h ON h.ip_clean = a.ip_clean AND h.hour = a.hour AND a._us IS NOT NULL
  LEFT JOIN gaps g ON g.line_id = a.line_id
  LEFT JOIN rolling r ON r.line_id = a.line_id
)
