-- Fact rows of every snapshot missing from the ledger, with means over all landed rows.
WITH d AS (SELECT DISTINCT * FROM quote_snapshots),
f AS (
  SELECT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS file_name, acronym AS symbol, try_strptime(extraction_time, '%Y-%m-%d %H-%M-%S') AS ts, currency,
         CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(price, ',', '') AS DOUBLE) END AS price, CASE WHEN regexp_matches(volume, '[MBT]$') THEN CASE WHEN regexp_full_match(substr(volume, 1, length(volume) - 1), '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(substr(volume, 1, length(volume) - 1) AS DECIMAL(24,10)) * CAST(CASE right(volume, 1) WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1000000000000 END AS DECIMAL(13,0)) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(replace(volume, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(volume, ',', '') AS DOUBLE) END END AS volume, price AS price_text
  FROM d
),
m AS (
  SELECT file_name, symbol, ts, currency, price, volume,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_name, price_text ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS ma_5,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_name, price_text ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS ma_10,
  avg(price) OVER (PARTITION BY symbol ORDER BY ts, file_name, price_text ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma_30
  FROM f WHERE ts IS NOT NULL
)
SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = m.file_name)
