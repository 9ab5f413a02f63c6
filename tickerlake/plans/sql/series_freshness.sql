-- Per registered series: stored sample count, last time, lag behind its metric's newest sample, and times after arrival.
WITH store AS (
  SELECT key, ts_s, ts_s <= floor(epoch(max(written_at))) AS sane FROM store_writes
  WHERE value IS NOT NULL AND strpos(key, ':') > 0
  GROUP BY key, ts_s
), per_key AS (
  SELECT key, count(*) AS samples, max(ts_s) FILTER (sane) AS last_ts_s, count(*) FILTER (NOT sane) AS future_samples FROM store GROUP BY key
), per_metric AS (
  SELECT split_part(key, ':', 1) AS prefix, max(last_ts_s) AS newest FROM per_key GROUP BY 1
)
SELECT c.key, c.metric, c.symbol, coalesce(k.samples, 0) AS samples, k.last_ts_s, m.newest - k.last_ts_s AS lag_s,
  coalesce(k.future_samples, 0) AS future_samples
FROM series_catalog c
LEFT JOIN per_key k ON k.key = c.key
LEFT JOIN per_metric m ON m.prefix = split_part(c.key, ':', 1)
