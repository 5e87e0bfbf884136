-- Per-class precision, recall, F1 and support, accuracy, macro and weighted means.
WITH {{proxy_confusion}},
per AS (
  SELECT '0' AS row_label, coalesce(tn / nullif(tn + fn, 0), 0) AS precision,
         coalesce(tn / nullif(tn + fp, 0), 0) AS recall, tn + fp AS support FROM conf
  UNION ALL
  SELECT '1', coalesce(tp / nullif(tp + fp, 0), 0), coalesce(tp / nullif(tp + fn, 0), 0), tp + fn FROM conf
),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score FROM per)
SELECT row_label, precision, recall, f1_score, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT (tn + tp) / (tn + fp + fn + tp) FROM conf), (SELECT sum(support) FROM f)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1_score * support) / sum(support), sum(support) FROM f
