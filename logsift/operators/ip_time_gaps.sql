-- Per line: seconds since the previous and until the next line of its address.
WITH {{address_features}}
SELECT line_id, secs_since_prev_event, secs_to_next_event FROM features
