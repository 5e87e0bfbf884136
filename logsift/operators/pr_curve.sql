-- Every precision-recall point of the burst count, plus the end (null, 0, 1).
WITH {{score_points}}
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS recall, 1.0 AS precision
UNION ALL SELECT score, tp / nullif(P, 0), tp / (tp + fp) FROM steps
