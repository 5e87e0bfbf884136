-- Numeric summary of value_samples: NaN and null left out, exact quartiles.
WITH long AS (
  SELECT 'sample_id' AS column_name, CAST(sample_id AS DOUBLE) AS value FROM value_samples WHERE sample_id IS NOT NULL
  UNION ALL SELECT 'value', value FROM value_samples WHERE value IS NOT NULL AND NOT isnan(value)
)
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
  max(value) AS max
FROM long GROUP BY column_name
