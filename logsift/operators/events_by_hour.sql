-- Lines per hour of day over lines with a parsed time.
WITH {{parsed_auth_events}}
SELECT hour, count(*) AS count FROM addressed WHERE hour IS NOT NULL GROUP BY hour
