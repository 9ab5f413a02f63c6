-- Trailing means of in-order quotes: files arrive by (file_modified, file_path); a row not after
-- its symbol's latest time in earlier files is late and dropped; means run over kept rows.
WITH d AS (SELECT DISTINCT * FROM quote_snapshots),
r AS (
  SELECT file_path, file_modified, acronym AS symbol, try_strptime(extraction_time, '%Y-%m-%d %H-%M-%S') AS ts,
         CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(price, ',', '') AS DOUBLE) END AS price, price AS price_text
  FROM d
), q AS (SELECT * FROM r WHERE ts IS NOT NULL),
f AS (SELECT symbol, file_modified, file_path, max(ts) AS fmax FROM q GROUP BY ALL),
p AS (
  SELECT symbol, file_modified, file_path,
    max(fmax) OVER (PARTITION BY symbol ORDER BY file_modified, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM f
), kept AS (
  SELECT q.* FROM q JOIN p USING (symbol, file_modified, file_path) WHERE prior_max IS NULL OR ts > prior_max
)
SELECT file_path, symbol, ts, price,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_modified, file_path, price_text ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_5,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_modified, file_path, price_text ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma_10,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_modified, file_path, price_text ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_30
FROM kept
