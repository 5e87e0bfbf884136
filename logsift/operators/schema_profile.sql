-- Log columns in schema order with SQL type names and non-missing counts.
WITH types AS (
  SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
    CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
      ELSE lower(data_type) END AS data_type
  FROM information_schema.columns WHERE table_name = 'auth_events'
), missing AS ({{null_counts}})
SELECT t.position, t.column_name, t.data_type, (SELECT count(*) FROM auth_events) - m.missing AS non_null
FROM types t JOIN missing m USING (column_name)
