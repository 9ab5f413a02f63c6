-- The store's write log reduced to the first non-null write per (key, ts_s).
SELECT key,
  CASE WHEN strpos(key, ':') > 0 THEN split_part(key, ':', 1) ELSE key END AS metric,
  CASE WHEN strpos(key, ':') > 0 THEN substr(key, strpos(key, ':') + 1) END AS symbol,
  ts_s, arg_min(value, (written_at, write_id)) AS value, count(*) AS writes
FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, ts_s
