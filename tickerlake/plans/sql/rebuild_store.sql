-- Every sample of the landed history snapshots and live quotes, the earliest snapshot or scrape winning.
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
ind AS (
  SELECT symbol, days, snapshot_ts, ts_ms, value AS price,
    avg(value) OVER w4 AS ma4, coalesce(stddev_samp(value) OVER w4, 0) AS sd4,
    avg(value) OVER ww AS maw, coalesce(stddev_samp(value) OVER ww, 0) AS sdw
  FROM pts WHERE kind = 'price'
  WINDOW w4 AS (PARTITION BY symbol, days, snapshot_ts ORDER BY ts_ms ROWS BETWEEN 96 PRECEDING AND CURRENT ROW),
         ww AS (PARTITION BY symbol, days, snapshot_ts ORDER BY ts_ms ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
), long AS (
  SELECT symbol, days, snapshot_ts, ts_ms, m.metric,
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
  SELECT symbol, days, snapshot_ts, ts_ms, '90_DAYS_VOLUME' AS metric, value FROM pts WHERE kind = 'volume'
)
-- live quotes of the landed scrapes
, quotes AS (
  SELECT acronym AS symbol, try_strptime(extraction_time, '%Y-%m-%d %H-%M-%S') AS ts,
    CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(price, ',', '') AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(volume, '[0-9]+(\.[0-9]+)?[MBT]')
         THEN CAST(CAST(substr(volume, 1, length(volume) - 1) AS DECIMAL(24,10)) * CAST(CASE right(volume, 1) WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1000000000000 END AS DECIMAL(13,0)) AS DOUBLE)
         WHEN regexp_full_match(replace(volume, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(volume, ',', '') AS DOUBLE) END AS volume
  FROM quote_snapshots
), live AS (
  SELECT 'LIVE_PRICE' AS metric, symbol, ts, price AS value FROM quotes UNION ALL SELECT 'LIVE_VOLUME', symbol, ts, volume FROM quotes
)
SELECT metric, symbol, CAST(floor(ts_ms / 1000.0) AS BIGINT) AS ts_s, arg_min(value, (snapshot_ts, -days, ts_ms)) AS value
FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT metric, symbol, CAST(epoch(date_trunc('minute', ts)) AS BIGINT), arg_min(value, (ts, value))
FROM live WHERE value IS NOT NULL AND ts IS NOT NULL AND symbol IS NOT NULL GROUP BY 1, 2, 3
