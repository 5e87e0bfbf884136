-- Fragment: auth_events with the parsed event time (UTC), its calendar
-- parts and the cleaned address.  Used as a CTE body.
parsed_time AS (
  SELECT *,
    regexp_replace(regexp_replace("timestamp", '^[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+', ''),
                   '[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+$', '') AS _ts_text
  FROM auth_events
),
parsed AS (
  SELECT * EXCLUDE (_ts_text, _iso, _us_short),
    coalesce(_iso, _us_short) AS timestamp_parsed
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(_ts_text,
             '([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
             AND substr(_ts_text, 1, 4) <> '0000'
           THEN try_strptime(
             substr(_ts_text, 1, 10) || ' ' || substr(_ts_text, 12, 8) || '.' ||
             rpad(coalesce(nullif(regexp_extract(_ts_text, '\.([0-9]{1,6})', 1), ''), ''), 6, '0') ||
             CASE WHEN regexp_extract(_ts_text, '([+-][0-9]{2}:[0-9]{2})$', 1) = '' THEN '+00:00'
                  ELSE regexp_extract(_ts_text, '([+-][0-9]{2}:[0-9]{2})$', 1) END,
             '%Y-%m-%d %H:%M:%S.%f%z')
      END AS _iso,
      CASE WHEN regexp_full_match(_ts_text, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{2})')
           THEN try_strptime(
             '20' || regexp_extract(_ts_text, '^[0-9]+/[0-9]+/([0-9]{2})', 1) || '-' ||
             lpad(regexp_extract(_ts_text, '^([0-9]+)/', 1), 2, '0') || '-' ||
             lpad(regexp_extract(_ts_text, '^[0-9]+/([0-9]+)/', 1), 2, '0') || ' ' ||
             lpad(regexp_extract(_ts_text, ' ([0-9]+):', 1), 2, '0') || ':' ||
             regexp_extract(_ts_text, ':([0-9]{2})$', 1) || ':00+00:00',
             '%Y-%m-%d %H:%M:%S%z')
      END AS _us_short
    FROM parsed_time
  )
),
timed AS (
  SELECT *,
    CAST(timezone('UTC', timestamp_parsed) AS DATE) AS "date",
    CAST(hour(timezone('UTC', timestamp_parsed)) AS INTEGER) AS hour,
    CAST(minute(timezone('UTC', timestamp_parsed)) AS INTEGER) AS minute,
    CAST(isodow(timezone('UTC', timestamp_parsed)) - 1 AS INTEGER) AS weekday,
    CAST(CASE WHEN isodow(timezone('UTC', timestamp_parsed)) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
    regexp_replace(regexp_replace(coalesce(ip, 'nan'), '^[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+', ''),
                   '[\t\n\x0b\f\r\x1c-\x1f\x85\pZ]+$', '') AS ip_clean,
    epoch_us(timestamp_parsed) AS _us
  FROM parsed
),
addressed AS (
  SELECT *,
    CAST(CASE WHEN regexp_full_match(ip_clean,
      '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})')
      THEN 1 ELSE 0 END AS INTEGER) AS is_valid_ipv4
  FROM timed
)
