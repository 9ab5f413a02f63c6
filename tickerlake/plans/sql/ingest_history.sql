-- Typed price and volume rows of the latest payload of each symbol and minute.
WITH usable AS (
  SELECT c.asset_id, c.snapshot_ts, c.body, a.symbol FROM chart_payloads c JOIN assets a ON a.asset_id = c.asset_id
  WHERE json_valid(c.body) AND json_type(c.body) = 'OBJECT'
    AND json_type(c.body, '$.prices') = 'ARRAY' AND json_type(c.body, '$.total_volumes') = 'ARRAY'
), per_minute AS (
  SELECT symbol, date_trunc('minute', snapshot_ts) AS snapshot_ts, arg_max(body, (snapshot_ts, body)) AS body
  FROM usable GROUP BY 1, 2
), lists AS (
  SELECT symbol, snapshot_ts, k.kind, json_extract(body, '$.' || k.field) AS arr
  FROM per_minute CROSS JOIN (VALUES ('price', 'prices'), ('volume', 'total_volumes')) k(kind, field)
), items AS (
  SELECT symbol, snapshot_ts, kind, json_extract(arr, '$[*]') AS els FROM lists WHERE json_type(arr) = 'ARRAY'
), pairs AS (
  SELECT symbol, snapshot_ts, kind, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS seq FROM items
), rows AS (
  SELECT symbol, snapshot_ts, kind, CAST(seq AS BIGINT) AS seq,
    CAST(CAST(json_extract(el, '$[0]') AS DOUBLE) AS BIGINT) AS ts_ms,
    CAST(json_extract(el, '$[1]') AS DOUBLE) AS value
  FROM pairs WHERE json_type(el) = 'ARRAY' AND json_array_length(el) = 2 AND json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
)
SELECT kind, symbol, snapshot_ts, seq, ts_ms, value FROM rows
