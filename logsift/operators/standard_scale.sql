-- x0..x4 centred and divided by the population deviation (1 where it is 0).
WITH s AS (
  SELECT avg(x0) m0, coalesce(nullif(stddev_pop(x0), 0), 1) s0, avg(x1) m1, coalesce(nullif(stddev_pop(x1), 0), 1) s1,
         avg(x2) m2, coalesce(nullif(stddev_pop(x2), 0), 1) s2, avg(x3) m3, coalesce(nullif(stddev_pop(x3), 0), 1) s3,
         avg(x4) m4, coalesce(nullif(stddev_pop(x4), 0), 1) s4
  FROM labeled_points)
SELECT point_id, (x0 - m0) / s0 AS z0, (x1 - m1) / s1 AS z1, (x2 - m2) / s2 AS z2,
       (x3 - m3) / s3 AS z3, (x4 - m4) / s4 AS z4, label
FROM labeled_points, s
