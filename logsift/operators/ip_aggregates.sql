-- Per line: cleaned address, validity and the per-address counts.
WITH {{address_features}}
SELECT line_id, ip_clean, is_valid_ipv4, count_per_ip, unique_users_per_ip, events_per_ip_hour
FROM features
