-- ROC AUC of the burst count, from the rank sum of the positives (ties get mean ranks).
WITH {{burst_scores}},
ranked AS (SELECT label, avg(rn) OVER (PARTITION BY score) AS r FROM (
  SELECT label, score, row_number() OVER (ORDER BY score) AS rn FROM scored))
SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0 THEN
    (sum(r) FILTER (WHERE label = 1) - count(*) FILTER (WHERE label = 1) * (count(*) FILTER (WHERE label = 1) + 1) / 2.0)
    / (count(*) FILTER (WHERE label = 1) * CAST(count(*) FILTER (WHERE label <> 1) AS DOUBLE)) END AS roc_auc
FROM ranked
