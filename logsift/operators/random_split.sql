-- Seeded hold-out: the first ceil(0.25 * n) rows in md5('42:<point_id>') order are test.
WITH r AS (
  SELECT point_id, row_number() OVER (ORDER BY md5('42:' || CAST(point_id AS VARCHAR)), point_id) AS rn
  FROM labeled_points)
SELECT point_id,
  CASE WHEN rn <= (SELECT CAST(ceil(0.25 * count(*)) AS BIGINT) FROM labeled_points) THEN 'test' ELSE 'train' END AS split
FROM r
