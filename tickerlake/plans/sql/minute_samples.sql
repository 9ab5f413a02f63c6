-- Per symbol and event minute the first kept quote, behind a two-minute watermark.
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
),
q AS (
  SELECT *, try_strptime(extraction_time, '%Y-%m-%d %H-%M-%S') AS ts FROM quotes
), kept0 AS (
  SELECT * FROM q WHERE ts IS NOT NULL AND acronym IS NOT NULL
), pk AS (
  SELECT packet_id, received_at, max(ts) AS pmax FROM kept0 GROUP BY packet_id, received_at
), wm AS (
  SELECT packet_id,
    max(pmax) OVER (ORDER BY received_at, packet_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 MINUTE AS watermark
  FROM pk
), kept AS (
  SELECT k.* FROM kept0 k JOIN wm USING (packet_id) WHERE watermark IS NULL OR ts >= watermark
), firsts AS (
  SELECT acronym AS symbol, date_trunc('minute', ts) AS minute_start,
    arg_min({'p': CASE WHEN regexp_full_match(replace(price, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(price, ',', '') AS DOUBLE) END, 'v': CASE WHEN regexp_matches(volume, '[MBT]$') THEN CASE WHEN regexp_full_match(substr(volume, 1, length(volume) - 1), '[0-9]+(\.[0-9]+)?') THEN CAST(CAST(substr(volume, 1, length(volume) - 1) AS DECIMAL(24,10)) * CAST(CASE right(volume, 1) WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1000000000000 END AS DECIMAL(13,0)) AS DOUBLE) END ELSE CASE WHEN regexp_full_match(replace(volume, ',', ''), '[0-9]+(\.[0-9]+)?') THEN CAST(replace(volume, ',', '') AS DOUBLE) END END}, (received_at, packet_id, position)) AS s
  FROM kept GROUP BY 1, 2
)
SELECT symbol, minute_start, s.p AS price, s.v AS volume FROM firsts
