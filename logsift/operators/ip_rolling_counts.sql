-- Per line: other lines of its address in the ten minutes before and after.
WITH {{address_features}}
SELECT line_id, events_prev_10min, events_next_10min FROM features
