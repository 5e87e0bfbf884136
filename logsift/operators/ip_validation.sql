-- Every distinct raw address with its cleaned text, validity and line count.
WITH {{parsed_auth_events}}
SELECT ip, min(ip_clean) AS ip_clean, min(is_valid_ipv4) AS is_valid_ipv4, count(*) AS "rows"
FROM addressed GROUP BY ip
