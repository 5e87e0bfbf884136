-- Lines per cleaned address and hour of day.
WITH {{parsed_auth_events}}
SELECT ip_clean, hour, count(*) AS count FROM addressed WHERE hour IS NOT NULL GROUP BY ip_clean, hour
