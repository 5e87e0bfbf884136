-- Proxy label: 1 when the lower-cased event is 'error' or 'admin'.
SELECT line_id, event,
  CAST(CASE WHEN lower(event) IN ('error', 'admin') THEN 1 ELSE 0 END AS INTEGER) AS label_proxy
FROM auth_events
