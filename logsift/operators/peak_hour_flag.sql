-- Per line: 1 when its hour of day is one of the three busiest.
WITH {{address_features}}
SELECT line_id, is_peak_hour FROM features
