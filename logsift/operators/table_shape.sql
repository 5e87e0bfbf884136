-- Rows and columns of each table.
SELECT 'auth_events' AS table_name, (SELECT count(*) FROM auth_events) AS "rows", 11 AS columns
UNION ALL SELECT 'csv_lines', (SELECT count(*) FROM csv_lines), 4
UNION ALL SELECT 'value_samples', (SELECT count(*) FROM value_samples), 3
UNION ALL SELECT 'labeled_points', (SELECT count(*) FROM labeled_points), 7
