-- Four-day and weekly means, deviations and bands for every price point of every snapshot.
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
, r AS (
  SELECT symbol, days, snapshot_ts, ts_ms, value AS price,
    avg(value) OVER w4 AS ma_4d, coalesce(stddev_samp(value) OVER w4, 0) AS sd_4d,
    avg(value) OVER ww AS ma_week, coalesce(stddev_samp(value) OVER ww, 0) AS sd_week
  FROM pts WHERE kind = 'price'
  WINDOW w4 AS (PARTITION BY symbol, days, snapshot_ts ORDER BY ts_ms ROWS BETWEEN 96 PRECEDING AND CURRENT ROW),
         ww AS (PARTITION BY symbol, days, snapshot_ts ORDER BY ts_ms ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
)
SELECT symbol, days, snapshot_ts, ts_ms, price,
  ma_4d, sd_4d, ma_4d + 2 * sd_4d AS upper_4d, ma_4d - 2 * sd_4d AS lower_4d,
  ma_week, sd_week, ma_week + 2 * sd_week AS upper_week, ma_week - 2 * sd_week AS lower_week
FROM r
