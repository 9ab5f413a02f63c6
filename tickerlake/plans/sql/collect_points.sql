-- Every stored series as one list of points sorted by time.
WITH store AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), samples AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS symbol, ts_s, value
  FROM store WHERE strpos(key, ':') > 0
)
SELECT metric, symbol, count(*) AS n, list({'ts_s': ts_s, 'value': value} ORDER BY ts_s) AS points FROM samples GROUP BY metric, symbol
