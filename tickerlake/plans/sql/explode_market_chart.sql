-- One row per price pair and volume pair of every distinct saved payload.
WITH d AS (
  SELECT DISTINCT asset_id, snapshot_ts, body FROM chart_payloads WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), lists AS (
  SELECT asset_id, snapshot_ts, k.kind, json_extract(body, '$.' || k.field) AS arr
  FROM d CROSS JOIN (VALUES ('price', 'prices'), ('volume', 'total_volumes')) k(kind, field)
), items AS (
  SELECT asset_id, snapshot_ts, kind, json_extract(arr, '$[*]') AS els FROM lists WHERE json_type(arr) = 'ARRAY'
), pairs AS (
  SELECT asset_id, snapshot_ts, kind, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS seq FROM items
), rows AS (
  SELECT asset_id, snapshot_ts, kind, CAST(seq AS BIGINT) AS seq,
    CAST(CAST(json_extract(el, '$[0]') AS DOUBLE) AS BIGINT) AS ts_ms,
    CAST(json_extract(el, '$[1]') AS DOUBLE) AS value
  FROM pairs WHERE json_type(el) = 'ARRAY' AND json_array_length(el) = 2 AND json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NULL')
)
SELECT asset_id, snapshot_ts, kind, seq, ts_ms, value FROM rows
