-- Mean non-NaN value per raw category.
SELECT category, avg(CASE WHEN NOT isnan(value) THEN value END) AS mean_value
FROM value_samples WHERE category IS NOT NULL GROUP BY category
