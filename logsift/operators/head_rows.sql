-- The five lines with the smallest line_id, numbered from 1.
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position, *
FROM (SELECT * FROM auth_events ORDER BY line_id LIMIT 5)
