-- Stored history of each asset, continued by its live samples.
WITH w AS (
  SELECT split_part(key, ':', 1) AS metric, substr(key, strpos(key, ':') + 1) AS name, ts_s, value, written_at, write_id
  FROM store_writes
  WHERE key IS NOT NULL AND value IS NOT NULL AND strpos(key, ':') > 0 AND ts_s <= epoch(written_at)
), named AS (
  SELECT w.*, CASE WHEN metric LIKE '%PRICE' THEN 'price' ELSE 'volume' END AS kind,
    CASE WHEN metric LIKE 'LIVE%' THEN 'live' ELSE 'batch' END AS source,
    CASE WHEN metric LIKE 'LIVE%' THEN coalesce(t.symbol, w.name) ELSE w.name END AS symbol
  FROM w LEFT JOIN tickers t ON t.ticker = w.name || '-USD'
  WHERE metric IN ('90_DAYS_PRICE', '90_DAYS_VOLUME', 'LIVE_PRICE', 'LIVE_VOLUME')
), s AS (
  SELECT symbol, kind, source, ts_s, arg_min(value, (written_at, write_id)) AS value FROM named GROUP BY ALL
)
SELECT symbol, kind, ts_s, value, source FROM s
WHERE source = 'batch'
  OR ts_s > coalesce((SELECT max(ts_s) FROM s b WHERE b.source = 'batch' AND b.symbol = s.symbol AND b.kind = s.kind), -9223372036854775808)
