-- Each run's expected, present and extra snapshots and the listed assets it missed.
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
, listed AS (SELECT DISTINCT symbol FROM assets WHERE symbol IS NOT NULL)
, runs AS (SELECT DISTINCT snapshot_ts, kind, symbol FROM snap)
, per_run AS (
  SELECT r.snapshot_ts,
    count(*) FILTER (WHERE l.symbol IS NOT NULL) AS present,
    count(*) FILTER (WHERE l.symbol IS NULL) AS extra
  FROM runs r LEFT JOIN listed l ON r.symbol = l.symbol GROUP BY r.snapshot_ts
)
, full_syms AS (
  SELECT snapshot_ts, symbol FROM runs WHERE symbol IN (SELECT symbol FROM listed)
  GROUP BY snapshot_ts, symbol HAVING count(DISTINCT kind) = 2
)
, missing AS (
  SELECT p.snapshot_ts, list_sort(list(l.symbol) FILTER (WHERE f.symbol IS NULL)) AS missing_symbols
  FROM per_run p CROSS JOIN listed l
  LEFT JOIN full_syms f ON f.snapshot_ts = p.snapshot_ts AND f.symbol = l.symbol
  GROUP BY p.snapshot_ts
)
SELECT p.snapshot_ts, (SELECT 2 * count(*) FROM listed) AS expected, p.present, p.extra,
  coalesce(m.missing_symbols, []) AS missing_symbols, p.present = (SELECT 2 * count(*) FROM listed) AS complete
FROM per_run p LEFT JOIN missing m USING (snapshot_ts)
