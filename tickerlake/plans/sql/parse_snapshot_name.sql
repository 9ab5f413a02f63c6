-- Kind, days, symbol and minute of each distinct history file path; null when off-pattern.
WITH paths AS (
  SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS name FROM snapshot_points
), m AS (
  SELECT *,
    CASE WHEN regexp_full_match(name, '(price|volume)_[0-9]+_days_.+_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.(parquet|csv)')
         THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.(parquet|csv)$', 1), '%Y-%m-%d_%H-%M') END AS ts
  FROM paths
)
SELECT file_path, name,
  CASE WHEN ts IS NOT NULL THEN regexp_extract(name, '^(price|volume)_', 1) END AS kind,
  CASE WHEN ts IS NOT NULL THEN TRY_CAST(regexp_extract(name, '^(price|volume)_([0-9]+)_days_', 2) AS INTEGER) END AS days,
  CASE WHEN ts IS NOT NULL THEN regexp_extract(name, '^(price|volume)_[0-9]+_days_(.+)_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.(parquet|csv)$', 2) END AS symbol,
  ts AS snapshot_ts
FROM m
