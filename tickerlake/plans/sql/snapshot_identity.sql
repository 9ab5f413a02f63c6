-- Each distinct quote snapshot path, its file name and the minute the name states.
WITH p AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS file_name FROM quote_snapshots)
SELECT file_path, file_name, CASE WHEN regexp_full_match(file_name, 'crypto_data_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.parquet') THEN try_strptime(regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.parquet$', 1), '%Y-%m-%d_%H-%M') END AS minute FROM p
