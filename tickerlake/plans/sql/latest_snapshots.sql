-- Newest snapshot per kind and symbol by the minute in its name, then days, then name.
WITH named AS (
  SELECT *, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS name FROM snapshot_points
), parsed AS (
  SELECT *,
    regexp_extract(name, '^(price|volume)_', 1) AS kind,
    TRY_CAST(regexp_extract(name, '^(price|volume)_([0-9]+)_days_', 2) AS INTEGER) AS days,
    regexp_extract(name, '^(price|volume)_[0-9]+_days_(.+)_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.parquet$', 2) AS symbol,
    CASE WHEN regexp_full_match(name, '(price|volume)_[0-9]+_days_.+_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}\.parquet')
         THEN try_strptime(regexp_extract(name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.parquet$', 1), '%Y-%m-%d_%H-%M') END AS snapshot_ts
  FROM named
), snap AS (
  SELECT * FROM parsed WHERE snapshot_ts IS NOT NULL
), pts AS (
  SELECT kind, days, symbol, snapshot_ts, "timestamp" AS ts_ms,
         min(CASE WHEN kind = 'price' THEN price ELSE volume END) AS value
  FROM snap GROUP BY kind, days, symbol, snapshot_ts, "timestamp"
)
, idx AS (
  SELECT kind, symbol, snapshot_ts, days, name, count(*) AS rows FROM snap GROUP BY ALL
)
SELECT kind, symbol, arg_max(snapshot_ts, (snapshot_ts, days, name)) AS snapshot_ts,
       arg_max(days, (snapshot_ts, days, name)) AS days, arg_max(name, (snapshot_ts, days, name)) AS name,
       arg_max(rows, (snapshot_ts, days, name)) AS rows
FROM idx GROUP BY kind, symbol
