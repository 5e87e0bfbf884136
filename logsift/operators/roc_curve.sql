-- Every ROC point of the burst count, plus the start (null, 0, 0).
WITH {{score_points}}
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT score, fp / nullif(N, 0), tp / nullif(P, 0) FROM steps
