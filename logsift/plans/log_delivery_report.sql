-- Lines, repeats, unreadable times, late lines and the median delay, per host and UTC day of delivery.
WITH {{parsed_auth_events}},
delivered AS (
  SELECT source, CAST(timezone('UTC', received_at::TIMESTAMPTZ) AS DATE) AS day, "date" AS own_day, _us,
    (epoch_us(received_at) - _us) / 1e6 AS delay,
    row_number() OVER (PARTITION BY source, "timestamp", "user", event, status, ip, duration_ms, message, label ORDER BY line_id) > 1 AS again
  FROM addressed
)
SELECT s.source, d.day AS "date", count(x.source) AS lines, count(*) FILTER (WHERE x.again) AS repeats,
  count(*) FILTER (WHERE x.source IS NOT NULL AND x._us IS NULL) AS unreadable_times, count(*) FILTER (WHERE x.own_day < x.day) AS late_lines,
  quantile_cont(x.delay, 0.5) AS median_delay_secs
FROM (SELECT DISTINCT source FROM delivered) s CROSS JOIN (SELECT DISTINCT day FROM delivered) d
LEFT JOIN delivered x ON x.source = s.source AND x.day = d.day
GROUP BY s.source, d.day
