-- Per class, the first n_train_c rows in md5('42:<line_id>') order train; the rest test.
WITH {{stratified_quota}},
ranked AS (
  SELECT line_id, label,
    row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(line_id AS VARCHAR)), CAST(line_id AS VARCHAR)) AS rn
  FROM auth_events)
SELECT line_id, label, CASE WHEN rn <= n_train_c THEN 'train' ELSE 'test' END AS split
FROM ranked JOIN quota USING (label)
