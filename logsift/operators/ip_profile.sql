-- One summary row per cleaned address.
WITH {{address_features}}
SELECT ip_clean, count(*) AS "rows", count(DISTINCT "user") AS users,
  max(is_valid_ipv4) AS is_valid_ipv4, min(timestamp_parsed) AS first_seen,
  max(timestamp_parsed) AS last_seen, max(events_prev_10min) AS peak_prev_10min,
  CAST(sum(label) AS BIGINT) AS positives
FROM features GROUP BY ip_clean
