-- Classes, in label order, dealt round-robin over five folds in md5('42:<line_id>') order.
WITH classes AS (SELECT label, count(*) AS n_c FROM auth_events GROUP BY label),
offsets AS (SELECT label, coalesce(sum(n_c) OVER (ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM classes),
ranked AS (
  SELECT line_id, label,
    row_number() OVER (PARTITION BY label ORDER BY md5('42:' || CAST(line_id AS VARCHAR)), CAST(line_id AS VARCHAR)) - 1 AS r
  FROM auth_events)
SELECT line_id, label, CAST((r + off) % 5 AS INTEGER) AS fold FROM ranked JOIN offsets USING (label)
