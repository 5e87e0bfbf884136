-- Twenty equal-width bins of value_samples.value, empty bins included.
WITH v AS (SELECT value AS v FROM value_samples WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
edges AS (SELECT bin, lo + bin * ((hi - lo) / 20) AS lower,
                 CASE WHEN bin = 19 THEN hi ELSE lo + (bin + 1) * ((hi - lo) / 20) END AS upper FROM b, r),
placed AS (SELECT e.bin FROM v JOIN edges e ON v.v >= e.lower AND (v.v < e.upper OR (e.bin = 19 AND v.v <= e.upper)))
SELECT e.bin, e.lower, e.upper, count(p.bin) AS count
FROM edges e LEFT JOIN placed p USING (bin) GROUP BY e.bin, e.lower, e.upper
