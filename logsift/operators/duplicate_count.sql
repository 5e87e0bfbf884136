-- All lines, groups of equal log fields, and lines beyond each group's first.
SELECT count(*) AS "rows",
  (SELECT count(*) FROM (SELECT DISTINCT source, "timestamp", "user", event, status, ip,
                                duration_ms, message, label FROM auth_events)) AS groups,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT source, "timestamp", "user", event, status, ip,
                                duration_ms, message, label FROM auth_events)) AS duplicates
FROM auth_events
