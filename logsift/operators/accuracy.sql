-- Share of lines whose proxy label equals the verdict.
SELECT count(*) AS "rows",
  avg(CASE WHEN label = CASE WHEN lower(event) IN ('error', 'admin') THEN 1 ELSE 0 END THEN 1.0 ELSE 0.0 END) AS accuracy
FROM auth_events
