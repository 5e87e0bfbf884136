-- Balanced class weights n / (k * n_c).
WITH c AS (SELECT label, count(*) AS "rows" FROM auth_events GROUP BY label)
SELECT label, "rows", (SELECT sum("rows") FROM c) / ((SELECT count(*) FROM c) * "rows") AS weight FROM c
