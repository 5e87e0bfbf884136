-- Fragment: training rows per label for a 25% stratified hold-out.  Floor
-- shares first, then one more row for the largest remainders, ties to the
-- smaller label.
sizes AS (
  SELECT count(*) AS n, count(*) - CAST(ceil(0.25 * count(*)) AS BIGINT) AS n_train FROM auth_events
),
classes AS (SELECT label, count(*) AS n_c FROM auth_events GROUP BY label),
shares AS (
  SELECT label, n_c, (n_train * n_c) // n AS base, (n_train * n_c) % n AS rem, n_train FROM classes, sizes
),
quota AS (
  SELECT label, n_c, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label)
                                     <= n_train - (SELECT sum(base) FROM shares) THEN 1 ELSE 0 END AS n_train_c
  FROM shares
)
