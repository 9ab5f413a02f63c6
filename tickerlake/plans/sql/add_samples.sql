-- The store merged with the feed: stored values win, new feed samples are added.
WITH arr AS (
  SELECT packet_id, received_at, json_extract(line, '$[*]') AS els FROM quote_packets
  WHERE json_valid(line) AND json_type(line) = 'ARRAY'
), el AS (
  SELECT packet_id, received_at, unnest(els) AS e, generate_subscripts(els, 1) - 1 AS position FROM arr
), quotes AS (
  SELECT packet_id, CAST(position AS INTEGER) AS position, received_at,
    CASE json_type(e, '$.acronym') WHEN 'VARCHAR' THEN json_extract_string(e, '$.acronym') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.acronym') AS VARCHAR) END AS acronym,
    CASE json_type(e, '$.name') WHEN 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.name') AS VARCHAR) END AS name,
    CASE json_type(e, '$.price') WHEN 'VARCHAR' THEN json_extract_string(e, '$.price') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.price') AS VARCHAR) END AS price,
    CASE json_type(e, '$.volume') WHEN 'VARCHAR' THEN json_extract_string(e, '$.volume') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.volume') AS VARCHAR) END AS volume,
    CASE json_type(e, '$.extraction_time') WHEN 'VARCHAR' THEN json_extract_string(e, '$.extraction_time') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.extraction_time') AS VARCHAR) END AS extraction_time
  FROM el WHERE json_type(e) = 'OBJECT'
), samples AS (
  SELECT packet_id, position, received_at, m.metric, acronym AS symbol,
    CAST(epoch(date_trunc('minute', try_strptime(extraction_time, '%Y-%m-%d %H-%M-%S'))) AS BIGINT) AS ts_s,
    CASE m.metric WHEN 'LIVE_PRICE' THEN CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(price, ',', '') AS DOUBLE) END ELSE CASE WHEN regexp_matches(volume, '[MBT]$') THEN CASE WHEN regexp_full_match(substr(volume, 1, length(volume) - 1), '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(substr(volume, 1, length(volume) - 1) AS DECIMAL(24,10)) * CAST(CASE right(volume, 1) WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1000000000000 END AS DECIMAL(13,0)) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(replace(volume, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(volume, ',', '') AS DOUBLE) END END END AS value
  FROM quotes CROSS JOIN (VALUES ('LIVE_PRICE'), ('LIVE_VOLUME')) m(metric)
), good AS (
  SELECT * FROM samples WHERE symbol IS NOT NULL AND ts_s IS NOT NULL AND value IS NOT NULL
),
existing AS (
  SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
  FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key, ts_s
), feed AS (
  SELECT metric || ':' || symbol AS key, ts_s, arg_min(value, (received_at, packet_id, position)) AS value
  FROM good GROUP BY 1, 2
)
SELECT key, ts_s, value, 'store' AS source FROM existing
UNION ALL
SELECT key, ts_s, value, 'feed' AS source FROM feed f
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.key = f.key AND e.ts_s = f.ts_s)
