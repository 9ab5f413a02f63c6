-- Price, volume, mean and band samples from each symbol's latest payload.
WITH usable AS (
  SELECT c.asset_id, c.snapshot_ts, c.body, a.symbol FROM chart_payloads c JOIN assets a ON a.asset_id = c.asset_id
  WHERE json_valid(c.body) AND json_type(c.body) = 'OBJECT'
    AND json_type(c.body, '$.prices') = 'ARRAY' AND json_type(c.body, '$.total_volumes') = 'ARRAY'
), per_minute AS (
  SELECT symbol, date_trunc('minute', snapshot_ts) AS snapshot_ts, arg_max(body, (snapshot_ts, body)) AS body
  FROM usable GROUP BY 1, 2
),
latest AS (SELECT symbol, arg_max(body, snapshot_ts) AS body, max(snapshot_ts) AS snapshot_ts FROM per_minute GROUP BY symbol),
lists AS (
  SELECT symbol, snapshot_ts, k.kind, json_extract(body, '$.' || k.field) AS arr
  FROM latest CROSS JOIN (VALUES ('price', 'prices'), ('volume', 'total_volumes')) k(kind, field)
), items AS (
  SELECT symbol, snapshot_ts, kind, json_extract(arr, '$[*]') AS els FROM lists WHERE json_type(arr) = 'ARRAY'
), pairs AS (
  SELECT symbol, snapshot_ts, kind, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS seq FROM items
), rows AS (
  SELECT symbol, snapshot_ts, kind, CAST(seq AS BIGINT) AS seq,
    CAST(CAST(json_extract(el, '$[0]') AS DOUBLE) AS BIGINT) AS ts_ms,
    CAST(json_extract(el, '$[1]') AS DOUBLE) AS value
  FROM pairs WHERE json_type(el) = 'ARRAY' AND json_array_length(el) = 2 AND json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
),
prices AS (SELECT * FROM rows WHERE kind = 'price'),
volumes AS (SELECT * FROM rows WHERE kind = 'volume'),
ind AS (
  SELECT symbol, ts_ms, seq AS o, value AS price,
    avg(value) OVER w4 AS ma4, coalesce(stddev_samp(value) OVER w4, 0) AS sd4,
    avg(value) OVER ww AS maw, coalesce(stddev_samp(value) OVER ww, 0) AS sdw
  FROM prices
  WINDOW w4 AS (PARTITION BY symbol ORDER BY ts_ms, seq ROWS BETWEEN 96 PRECEDING AND CURRENT ROW),
         ww AS (PARTITION BY symbol ORDER BY ts_ms, seq ROWS BETWEEN 168 PRECEDING AND CURRENT ROW)
), long AS (
  SELECT symbol, ts_ms, o, m.metric,
    CASE m.metric
      WHEN '90_DAYS_PRICE' THEN price
      WHEN '90_DAYS_MOVING_AVERAGE_4D' THEN ma4
      WHEN '90_DAYS_UP_BOLLINGER_BAND_4D' THEN ma4 + 2 * sd4
      WHEN '90_DAYS_LOW_BOLLINGER_BAND_4D' THEN ma4 - 2 * sd4
      WHEN '90_DAYS_MOVING_AVERAGE_WEEK' THEN maw
      WHEN '90_DAYS_UP_BOLLINGER_BAND_WEEK' THEN maw + 2 * sdw
      WHEN '90_DAYS_LOW_BOLLINGER_BAND_WEEK' THEN maw - 2 * sdw
    END AS value
  FROM ind CROSS JOIN (VALUES ('90_DAYS_PRICE'), ('90_DAYS_MOVING_AVERAGE_4D'), ('90_DAYS_UP_BOLLINGER_BAND_4D'),
    ('90_DAYS_LOW_BOLLINGER_BAND_4D'), ('90_DAYS_MOVING_AVERAGE_WEEK'), ('90_DAYS_UP_BOLLINGER_BAND_WEEK'),
    ('90_DAYS_LOW_BOLLINGER_BAND_WEEK')) m(metric)
  UNION ALL
  SELECT symbol, ts_ms, seq AS o, '90_DAYS_VOLUME' AS metric, value FROM volumes
)
SELECT metric, symbol, CAST(floor(ts_ms / 1000.0) AS BIGINT) AS ts_s, arg_min(value, (ts_ms, o)) AS value
FROM long WHERE value IS NOT NULL GROUP BY 1, 2, 3
