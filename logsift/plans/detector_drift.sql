-- Per week and feature, how far the log lies from what the saved detector with the greatest folder name was trained on.
WITH {{address_features}},
filled AS (
  SELECT CAST(date_trunc('week', "date") AS DATE) AS week_start, coalesce(count_per_ip, 0)::DOUBLE AS count_per_ip, coalesce(unique_users_per_ip, 0)::DOUBLE AS unique_users_per_ip, coalesce(events_per_ip_hour, 0)::DOUBLE AS events_per_ip_hour, coalesce(is_valid_ipv4, 0)::DOUBLE AS is_valid_ipv4, coalesce(hour, 0)::DOUBLE AS hour, coalesce(weekday, 0)::DOUBLE AS weekday, coalesce(is_weekend, 0)::DOUBLE AS is_weekend, coalesce(secs_since_prev_event, 0)::DOUBLE AS secs_since_prev_event, coalesce(secs_to_next_event, 0)::DOUBLE AS secs_to_next_event, coalesce(events_prev_10min, 0)::DOUBLE AS events_prev_10min, coalesce(events_next_10min, 0)::DOUBLE AS events_next_10min
  FROM features WHERE "date" IS NOT NULL
),
long AS (UNPIVOT filled ON count_per_ip, unique_users_per_ip, events_per_ip_hour, is_valid_ipv4, hour, weekday, is_weekend, secs_since_prev_event, secs_to_next_event, events_prev_10min, events_next_10min INTO NAME term VALUE x)
SELECT l.week_start, d.term_id, d.term, count(*) AS "rows", avg(x) AS week_mean,
  (avg(x) - d.mean) / CASE WHEN d.scale = 0 THEN 1 ELSE d.scale END AS shift,
  stddev_pop(x) / CASE WHEN d.scale = 0 THEN 1 ELSE d.scale END AS spread
FROM long l JOIN saved_detectors d ON d.term = l.term AND d.folder = (SELECT max(folder) FROM saved_detectors)
GROUP BY l.week_start, d.term_id, d.term, d.mean, d.scale
