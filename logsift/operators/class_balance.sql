-- Rows per split and class of the 25% stratified hold-out.
WITH {{stratified_quota}}
SELECT 'train' AS split, label, CAST(n_train_c AS BIGINT) AS "rows" FROM quota
UNION ALL SELECT 'test', label, CAST(n_c - n_train_c AS BIGINT) FROM quota WHERE n_c > n_train_c
