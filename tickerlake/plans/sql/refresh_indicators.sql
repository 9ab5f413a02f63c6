-- Price, volume, mean and band samples from each symbol's newest snapshots.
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
),
best AS (
  SELECT kind, symbol, arg_max(days, (snapshot_ts, days)) AS days, max(snapshot_ts) AS snapshot_ts FROM pts GROUP BY kind, symbol
), latest AS (
  SELECT p.* FROM pts p JOIN best b USING (kind, symbol, days, snapshot_ts)
),
prices AS (SELECT * FROM latest WHERE kind = 'price'),
volumes AS (SELECT * FROM latest WHERE kind = 'volume'),
ind AS (
  SELECT symbol, ts_ms, 0 AS o, value AS price,
    avg(value) OVER w4 AS ma4, coalesce(stddev_samp(value) OVER w4, 0) AS sd4,
    avg(value) OVER ww AS maw, coalesce(stddev_samp(value) OVER ww, 0) AS sdw
  FROM prices
  WINDOW w4 AS (PARTITION BY symbol ORDER BY ts_ms, 0 ROWS BETWEEN 96 PRECEDING AND CURRENT ROW),
         ww AS (PARTITION BY symbol ORDER BY ts_ms, 0 ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
), long AS (
  SELECT symbol, ts_ms, o, m.metric,
    CASE m.metric
      WHEN '90_DAYS_PRICE' THEN price
      WHEN '90_DAYS_MOVING_AVERAGE_4D' THEN ma4
      WHEN '90_DAYS_UP_BOLLINGER_BAND_4D' THEN ma4 + 2 * sd4
      WHEN '90_DAYS_LOW_BOLLINGER_BAND_4D' THEN ma4 - 2 * sd4
      WHEN '90_DAYS_MOVING_AVERAGE_WEEK' THEN maw
      WHEN '90_DAYS_UP_BOLLINGER_BAND_WEEK' THEN maw + 2 * sdw
      WHEN '90_DAYS_LOW_BOLLINGER_BAND_WEEK' THEN maw - 2 * sdw
    END AS value
  FROM ind CROSS JOIN (VALUES ('90_DAYS_PRICE'), ('90_DAYS_MOVING_AVERAGE_4D'), ('90_DAYS_UP_BOLLINGER_BAND_4D'),
    ('90_DAYS_LOW_BOLLINGER_BAND_4D'), ('90_DAYS_MOVING_AVERAGE_WEEK'), ('90_DAYS_UP_BOLLINGER_BAND_WEEK'),
    ('90_DAYS_LOW_BOLLINGER_BAND_WEEK')) m(metric)
  UNION ALL
  SELECT symbol, ts_ms, 0 AS o, '90_DAYS_VOLUME' AS metric, value FROM volumes
)
SELECT metric, symbol, CAST(floor(ts_ms / 1000.0) AS BIGINT) AS ts_s, arg_min(value, (ts_ms, o)) AS value
FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3
