-- Mean and both 4-day bands on each symbol's 90-day price time axis.
WITH store AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), samples AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS symbol, ts_s, value
  FROM store WHERE strpos(key, ':') > 0
)
SELECT p.symbol, p.ts_s, p.value AS price, m.value AS moving_avg, u.value AS upper_band, l.value AS lower_band
FROM samples p
LEFT JOIN samples m ON m.metric = '90_DAYS_MOVING_AVERAGE_4D' AND m.symbol = p.symbol AND m.ts_s = p.ts_s
LEFT JOIN samples u ON u.metric = '90_DAYS_UP_BOLLINGER_BAND_4D' AND u.symbol = p.symbol AND u.ts_s = p.ts_s
LEFT JOIN samples l ON l.metric = '90_DAYS_LOW_BOLLINGER_BAND_4D' AND l.symbol = p.symbol AND l.ts_s = p.ts_s
WHERE p.metric = '90_DAYS_PRICE'
