-- Symbols named in store keys, whether they are listed assets, and their write counts.
SELECT substr(key, strpos(key, ':') + 1) AS symbol,
  substr(key, strpos(key, ':') + 1) IN (SELECT symbol FROM assets WHERE symbol IS NOT NULL) AS known,
  count(*) AS writes
FROM store_writes WHERE key IS NOT NULL AND strpos(key, ':') > 0
GROUP BY 1
