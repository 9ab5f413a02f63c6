-- Runs of neighbouring prices outside the 4-day bands of each symbol's newest snapshot.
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
, latest AS (
  SELECT p.* FROM pts p JOIN (
    SELECT symbol, max((snapshot_ts, days)) AS newest FROM pts WHERE kind = 'price' GROUP BY symbol
  ) b ON b.symbol = p.symbol AND b.newest = (p.snapshot_ts, p.days) WHERE kind = 'price'
), bands AS (
  SELECT symbol, ts_ms, value AS price, avg(value) OVER w AS ma, coalesce(stddev_samp(value) OVER w, 0) AS sd
  FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY ts_ms ROWS BETWEEN 96 PRECEDING AND CURRENT ROW)
), sided AS (
  SELECT *, CASE WHEN price - (ma + 2 * sd) > abs(price) * 1e-9 THEN 'above'
                 WHEN (ma - 2 * sd) - price > abs(price) * 1e-9 THEN 'below' ELSE 'inside' END AS side,
    row_number() OVER (PARTITION BY symbol ORDER BY ts_ms) AS n
  FROM bands
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY symbol, side ORDER BY ts_ms) AS run FROM sided
)
SELECT symbol, side, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS points,
  CASE WHEN side = 'above' THEN max(price) ELSE min(price) END AS extreme_price
FROM runs WHERE side <> 'inside' GROUP BY symbol, side, run
