-- Fragment: the ten-minute burst count of every line as a score.
{{address_features}},
scored AS (SELECT label, CAST(coalesce(events_prev_10min, 0) AS DOUBLE) AS score FROM features)
