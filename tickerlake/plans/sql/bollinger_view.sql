-- Dashboard read: per listed symbol, its sorted points of the named series.
WITH store AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), samples AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS symbol, ts_s, value
  FROM store WHERE strpos(key, ':') > 0
)
SELECT symbol, coalesce(list({'ts_s': ts_s, 'value': value} ORDER BY ts_s) FILTER (WHERE metric = '90_DAYS_UP_BOLLINGER_BAND_4D'), []) AS upper, coalesce(list({'ts_s': ts_s, 'value': value} ORDER BY ts_s) FILTER (WHERE metric = '90_DAYS_LOW_BOLLINGER_BAND_4D'), []) AS lower FROM samples
WHERE metric IN ('90_DAYS_UP_BOLLINGER_BAND_4D','90_DAYS_LOW_BOLLINGER_BAND_4D') AND symbol IN (SELECT symbol FROM assets WHERE symbol IS NOT NULL)
GROUP BY symbol
