-- 90-day price samples of every listed asset over the whole time range.
WITH store AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), samples AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS symbol, ts_s, value
  FROM store WHERE strpos(key, ':') > 0
)
SELECT metric, symbol, ts_s, value FROM samples
WHERE metric = '90_DAYS_PRICE' AND symbol IN (SELECT symbol FROM assets WHERE symbol IS NOT NULL)
