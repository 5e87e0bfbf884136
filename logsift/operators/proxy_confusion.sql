-- Fragment: confusion counts of the proxy label against the verdict.
conf AS (
  SELECT
    count(*) FILTER (WHERE label = 0 AND p = 0) AS tn, count(*) FILTER (WHERE label = 0 AND p = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND p = 0) AS fn, count(*) FILTER (WHERE label = 1 AND p = 1) AS tp
  FROM (SELECT label, CASE WHEN lower(event) IN ('error', 'admin') THEN 1 ELSE 0 END AS p FROM auth_events)
)
