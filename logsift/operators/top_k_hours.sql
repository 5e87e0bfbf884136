-- The three busiest hours of day, ties to the earlier hour.
WITH {{parsed_auth_events}}
SELECT CAST(row_number() OVER (ORDER BY n DESC, hour) AS INTEGER) AS rank, hour, n AS count
FROM (SELECT hour, count(*) AS n FROM addressed WHERE hour IS NOT NULL GROUP BY hour)
QUALIFY rank <= 3
