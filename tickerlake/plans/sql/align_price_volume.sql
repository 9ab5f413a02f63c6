-- 90-day volumes on the price time axis, paired by exact time.
WITH store AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), samples AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS symbol, ts_s, value
  FROM store WHERE strpos(key, ':') > 0
)
SELECT p.symbol, p.ts_s, p.value AS price, v.value AS volume
FROM samples p LEFT JOIN samples v ON v.metric = '90_DAYS_VOLUME' AND v.symbol = p.symbol AND v.ts_s = p.ts_s
WHERE p.metric = '90_DAYS_PRICE'
