-- Description of value and category beside the mean value per category.
WITH v AS (SELECT value FROM value_samples WHERE value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT category, count(*) AS n FROM value_samples WHERE category IS NOT NULL GROUP BY category)
SELECT 'describe' AS section, 'count' AS row_label, 'value' AS column_name, CAST(count(*) AS DOUBLE) AS num, CAST(NULL AS VARCHAR) AS text FROM v
UNION ALL SELECT 'describe', 'mean', 'value', avg(value), NULL FROM v
UNION ALL SELECT 'describe', 'std', 'value', stddev_samp(value), NULL FROM v
UNION ALL SELECT 'describe', 'min', 'value', min(value), NULL FROM v
UNION ALL SELECT 'describe', '25%', 'value', quantile_cont(value, 0.25), NULL FROM v
UNION ALL SELECT 'describe', '50%', 'value', quantile_cont(value, 0.5), NULL FROM v
UNION ALL SELECT 'describe', '75%', 'value', quantile_cont(value, 0.75), NULL FROM v
UNION ALL SELECT 'describe', 'max', 'value', max(value), NULL FROM v
UNION ALL SELECT 'describe', 'count', 'category', CAST(coalesce(sum(n), 0) AS DOUBLE), NULL FROM c
UNION ALL SELECT 'describe', 'unique', 'category', CAST(count(*) AS DOUBLE), NULL FROM c
UNION ALL SELECT 'describe', 'top', 'category', NULL, arg_min(category, (-n, category)) FROM c
UNION ALL SELECT 'describe', 'freq', 'category', CAST(max(n) AS DOUBLE), NULL FROM c
UNION ALL
SELECT 'mean_per_category', category, 'mean_value', avg(CASE WHEN NOT isnan(value) THEN value END), NULL
FROM value_samples WHERE category IS NOT NULL GROUP BY category
