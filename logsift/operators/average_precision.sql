-- Step-wise average precision of the burst count.
WITH {{score_points}}
SELECT (SELECT count(*) FROM scored WHERE label = 1) AS positives,
  CASE WHEN (SELECT count(*) FROM scored WHERE label = 1) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM steps
