-- Lines with no null column and a non-NaN duration.
SELECT * FROM auth_events
WHERE line_id IS NOT NULL AND received_at IS NOT NULL AND source IS NOT NULL
  AND "timestamp" IS NOT NULL AND "user" IS NOT NULL AND event IS NOT NULL
  AND status IS NOT NULL AND ip IS NOT NULL AND duration_ms IS NOT NULL
  AND NOT isnan(duration_ms) AND message IS NOT NULL AND label IS NOT NULL
